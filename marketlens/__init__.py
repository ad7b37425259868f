"""marketlens: marketplace data jobs on Spark.

Catalog search, seller and platform reports, cart pricing, bulk checkout with
first-come-first-served stock allocation, role and permission analysis, data
validation, bulk table changes and sign-in throttling, written as functions
from DataFrames to DataFrames that run over whole tables and event streams.

Layout:

- ``sources``: declared table schemas, typed readers and atomic publishing.
- ``functions``: column expressions shared by the operators (trimming,
  accent folding, money and date text, labels).
- ``operators``: the data work itself, each taking DataFrames and returning
  DataFrames.
- ``plans``: ready-made jobs ``(spark, source_dir) -> DataFrame`` that read
  the marketplace tables, apply operators with their standard parameters and,
  for whole jobs, write and publish their outputs.
- ``streaming``: Structured Streaming versions of the event-driven jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
