"""End-to-end batch jobs.

Each public job function takes ``(spark, tables_dir, ...)``, reads the stored
tables it needs from ``tables_dir`` and returns a DataFrame; parameters have
keyword defaults.  The ``*_df`` style helpers beside them work on DataFrames
that the caller already has.
"""
