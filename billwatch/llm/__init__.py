"""Preparing a text corpus for language-model training with Spark.

Every module holds one operation as a function from DataFrames to a DataFrame,
and at its end a query ``(spark, folder)`` that applies it to a folder of
tables.  Nothing outside this package imports it.
"""
