"""Input schemas and readers for files, catalog tables, databases and text dumps."""
