"""Operators that prepare documents for language-model training.

Each module holds one operator with a general interface over DataFrames and a
``*_job(spark, base_dir)`` that applies it to the tables under ``base_dir``.
"""
