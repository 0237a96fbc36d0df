"""Operators that turn raw web text into training data, as Spark jobs.

Each module holds one operator with a general interface and a job function
``(spark, data_dir)`` that applies it to a whole table.
"""
