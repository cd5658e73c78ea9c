"""Predefined queries over a data folder containing the tables in ``sources.tables``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs run from here write their
tables to scratch space; call ``jobs`` or ``streaming`` directly to choose an output folder.
The ``*_sql`` modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""
