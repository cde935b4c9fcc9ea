"""End-to-end jobs and named queries over a folder of raw tables.

Every query function takes ``(spark, tables_dir)`` and returns a DataFrame.
Tables reused by many queries (the order table, the trained model bundle) are
materialised once under the session's checkpoint folder, keyed by a digest of
their input files, and read back by later queries.
"""
