"""Predefined queries over a data folder, using the default settings.

Every query takes ``(spark, folder)``, reads whole tables of :mod:`kithgraph.sources.tables` and returns a DataFrame.
Queries that write output use a new workspace under the checkpoint folder. Each ``<module>_sql`` module provides
reference implementations in DuckDB SQL, written for clarity rather than scale; the tests compare the queries with them.
"""
