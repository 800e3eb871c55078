"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that use the latest predictor also accept ``model_dir``, to load the
model saved in that directory instead.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries for its jobs. The
tests compare the job output with the query results.
"""
