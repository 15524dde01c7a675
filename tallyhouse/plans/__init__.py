"""Jobs and reports, one package per domain.

Each package has DataFrame transformations and a ``queries`` module whose functions take ``(spark, data_dir)`` and
run them on a directory of raw Parquet tables. Where a result can be expressed in plain SQL, the equivalent query
is in the package's ``sql`` directory and the tests compare the two.
"""
