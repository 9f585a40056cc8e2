"""Entry points to run each job and report on a folder of exported tables: ``query(spark, data_dir)``.

The input folder is never modified. Jobs write to a temporary lake under ``spark.checkpoint.dir``,
and the query reads the output back from there. Ages are computed as of 2024, so that results
do not depend on the current date.

Where a result can be expressed in plain SQL, a constant next to the query holds the DuckDB
equivalent. Tests use it as the reference for the Spark implementation.
"""
