"""Predefined queries over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables use a temporary database and return the rows read back from it. Where a result can be
expressed in SQL, an equivalent DuckDB query follows the function, and the tests compare the two.
"""
