"""Batch jobs: functions that take a Spark session, a table source and parameters and return a DataFrame.

Jobs that write data take ``output``, a directory that receives one version per run. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module,
written for clarity rather than speed. The tests compare the two.
"""
