"""Preparation of training text: filters, duplicate removal, packing, tokenising and search.

Every module holds one operator that takes and returns DataFrames.  Its job functions of
``(spark, data_dir)`` read the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""
