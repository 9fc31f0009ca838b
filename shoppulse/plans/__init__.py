"""Named jobs: each takes (spark, data_dir) and returns the result DataFrame.

Expected-result SQL constants (DuckDB dialect, over the raw tables registered as
views under their own names) sit beside the jobs they state; the tests compare
each job with its SQL.
"""
