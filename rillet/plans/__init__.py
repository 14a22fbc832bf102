"""End-to-end jobs.  Each module holds DataFrame functions and ``run_*`` jobs that
read a folder of Parquet tables, plus result SQL (DuckDB dialect) for the jobs
whose result SQL can state."""
