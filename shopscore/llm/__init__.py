"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a
``*_job(spark, base_dir)`` function that applies it to the landed tables.
"""
