"""Every job and analysis, exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a directory of exported Parquet tables, as described in `lakewarden.sources.export`.
If a job needs stored data, its query first sets up a scratch lake from that directory, runs the
job against it, and returns the job's output.

A `.sql` file next to a query computes the same result in DuckDB SQL as an independent check.
"""
