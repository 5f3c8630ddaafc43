"""Pipeline jobs, organized into one package per domain.

A job takes DataFrames, paths and topics. An accompanying ``(spark, data_dir)`` entry point runs the
job on the raw tables in a data folder, writes under the shared scratch folder and returns the result.
Each package's ``sql`` module has the equivalent DuckDB queries, and the tests compare the results.
"""
