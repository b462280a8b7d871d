"""Marketplace listing pipeline on Spark.

Turns vehicle-part catalog options, a combined link table and landed
marketplace pages into clean listing tables, run metrics and operational
views.  Every job is a function ``(spark, folder, **params) -> DataFrame``
over Parquet tables found in ``folder``; see README.md for the list.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
