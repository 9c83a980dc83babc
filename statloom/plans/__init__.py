"""End-to-end jobs over a folder of tables.

Every job is a function ``job(spark, tables)`` where ``tables`` is the folder holding the
input Parquet tables (``<tables>/<name>.parquet``). Jobs that produce a table for others to
use write it below the session's shared folder (``spark.checkpoint.dir``), in a new
sub-folder per run, and return the stored table.

``text``          word, token and letter statistics, pooled moments.
``transactions``  moments, key sampling, CSV ingest, de-duplication.
``sets``          set difference, sparse matrices, user-function operators.
``associations``  JSON ingest and word-rating association tests.
``ratings``       latest ratings and rating completion.
"""
