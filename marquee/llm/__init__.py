"""Preparing text corpora for training language models.

One module per operator.  Each offers a general function on DataFrames and a
thin ``run_<job>(spark, root)`` that reads the tables stored under ``root``
(``documents``, ``benchmark``, ``labels``, ``pages``: one ``<table>.parquet``
each) and returns one row per document or page.
"""
