"""Single-call entry points for the jobs: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Any files a job writes go to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module defines the expected results of the
matching query module in DuckDB SQL, and the tests compare the two.
"""
