"""End-to-end batch jobs, from sources to output tables. Scheduler-agnostic and safe to retry."""
