"""Whole jobs of the form ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables it needs from ``tables_dir`` (one Parquet file per table),
runs the operators and, where the job has a file output, writes it below the session's shared
work folder (``spark.checkpoint.dir``) before returning the result as a DataFrame.
"""
