"""shopfloor: retail analytics on Spark.

A library of DataFrame operators and jobs for a skewed retail star schema
(one order fact, customer and product dimensions) plus a few small HR and
grading tables. Raw order rows are cleaned and validated, joined to their
dimensions with broadcast, shuffle or salted joins, and turned into daily
revenue and top-customer reports. Layout jobs compact small files, write
partitioned or Z-ordered tables, and profile key and partition skew.
Streaming jobs ingest, de-duplicate, validate, upsert and summarise orders
as they land.

Every operator is a function of DataFrames or Columns that composes with
``DataFrame.transform``; callers own the session and the paths.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
