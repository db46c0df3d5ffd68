"""Named analytics jobs over the tables in one folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet``) and composes the
operators. Jobs that must persist a result write it under the session's
shared folder (``spark.checkpoint.dir``).
"""
