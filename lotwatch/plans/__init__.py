"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write a store, an outbox or a report use a new scratch directory and never modify
their input; to choose the output directory, call the underlying job. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
