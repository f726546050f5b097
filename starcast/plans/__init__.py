"""Batch jobs.

Each job takes a SparkSession and the input data directory (see ``sources.tables``) and returns a DataFrame. Jobs
that write results also take an ``output`` directory and publish them there as one snapshot (see
``sources.editions``). Ratings are never deduplicated, since the table has no primary key.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module, used by the tests.
"""
