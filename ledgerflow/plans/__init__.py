"""Named end-to-end queries. Each takes a session and the folder holding the
tables (one parquet dataset per table) and returns a DataFrame."""
