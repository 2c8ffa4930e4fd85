"""Built-in queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. If the result can be expressed in
plain SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests
verify that both return the same rows.
"""
