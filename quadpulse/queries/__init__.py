"""Predefined queries over a folder of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Time-dependent queries also take
`now`. Queries that write data use a scratch folder and return the data read back from it. Where
a query can be expressed in SQL, the DuckDB equivalent is in the corresponding `_sql` module.
"""
