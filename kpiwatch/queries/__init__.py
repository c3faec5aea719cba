"""Built-in queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. Queries that depend on the time of the
run also take a ``clock``. Queries that write output use a new directory under
``spark.checkpoint.dir``; to choose the destination, call the job in ``plans`` or ``streaming``.

Each module has a companion ``<module>_sql`` with reference implementations in DuckDB SQL. The tests
compare the results of the two.
"""
