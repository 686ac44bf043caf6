"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

Queries that store results also take an ``output_dir``, by default a new scratch folder.

A module named ``*_sql`` states the results of its neighbour a second time, in plain DuckDB SQL.
The tests hold the two against each other.
"""
