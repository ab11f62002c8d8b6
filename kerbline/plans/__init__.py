"""The batch jobs.

A job takes a session and the folder of the source tables and returns its result. A job that stores
tables also takes ``out_dir``. Each ``*_sql`` module states the results of the module beside it in
DuckDB SQL, which the tests compare them with.
"""
