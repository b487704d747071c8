"""Preparation of text corpora for training language models.

Each module holds one operator with a DataFrame interface and a ready-made job
taking ``(spark, base)``. Nothing outside this package imports it.
"""
