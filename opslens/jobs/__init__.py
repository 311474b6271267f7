"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``<data_dir>/<table>.parquet``) and returns the result DataFrame at the
job's default parameters."""
