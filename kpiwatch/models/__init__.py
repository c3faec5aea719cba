"""Models trained on logs and time series."""
