"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs with their declared schemas, runs one operator with the
job's parameters, and returns the result. Where a job's result can be stated
in plain SQL, the SQL sits beside it as a constant named for what it computes;
the tests run it on DuckDB over the same tables and compare.
"""
