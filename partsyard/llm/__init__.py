"""Preparing text corpora for language-model training: filters, de-duplication,
secret scans, mixing, packing, sharding and web archives.

Each module holds one operator with a general interface and one job taking
``(spark, folder)`` that applies it to a whole table of the folder.
"""
