"""Operators for preparing large text corpora, each one a Spark job.

Every module holds one operator as a function of DataFrames, and a ``*_job``
function ``(spark, tables_dir)`` that runs it over a folder of Parquet tables.
"""
