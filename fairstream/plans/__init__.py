"""Predefined queries over the standard tables, as functions that take ``(spark, data_dir)``.

Each ``*_sql`` module holds the equivalent DuckDB SQL for the corresponding PySpark module. The
tests compare their results.
"""
