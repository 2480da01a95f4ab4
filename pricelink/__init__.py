"""Index-linked price forecasting and change-driven extracts on Spark.

The package is organised by role:

- ``functions``: Column-level helpers (period labels, unit labels, JSON bodies,
  the formula compiler).
- ``operators``: DataFrame-to-DataFrame steps of the forecast and of the
  change feed.
- ``sources``: table loading, HTML and workbook cell extraction, remote
  paging, and the sinks that publish results.
- ``plans``: end-to-end jobs that chain operators (the price forecast, the
  feed ingests, the extracts).
- ``streaming``: Structured Streaming jobs over the change feed.
- ``jobs``: one ``(spark, root)`` function per published job, reading the
  standard tables from a folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
