"""Preparation of text corpora for training language models.

Each module holds one operator, working on any table with an id and a text
column, and a job ``(spark, data_dir)`` that applies it to a stored corpus.
"""
