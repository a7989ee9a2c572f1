"""Predefined plans that run each job against the tables in a data directory.

Each plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write output use a new
scratch directory and return the data read back from it. The accompanying ``*_sql`` modules are
reference implementations in plain DuckDB SQL, not designed to scale; the tests compare the two.
"""
