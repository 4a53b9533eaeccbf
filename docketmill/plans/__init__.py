"""Named, ready-to-run queries over a dataset directory.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds one ``NAME.parquet`` per table, and
returns a DataFrame. Queries that write output use a new scratch directory, so the dataset is never
modified. Where a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent,
and the tests compare the two results.
"""
