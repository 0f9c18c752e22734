"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds the Parquet tables defined in ``footfall.sources.tables``. Queries that produce
reports, tables or models write them to the scratch folder and return the written data. Each
``*_sql`` module has the equivalent DuckDB SQL for its sibling module, and the tests compare results.
"""
