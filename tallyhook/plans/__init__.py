"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns its result DataFrame.  Parameters have documented
defaults; the SQL constants beside some jobs state the same result for
DuckDB over the same tables and serve as executable specifications in tests.
"""
