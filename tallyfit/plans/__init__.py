"""Named queries over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Each
module has a companion ``*_sql`` module with equivalent DuckDB SQL queries, used by the tests.
"""
