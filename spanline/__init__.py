"""spanline: interval and as-of analytics for crew schedules on Spark DataFrames.

The package is layered:

* ``spanline.sources``   - declared table schemas, Parquet/JDBC/JSON readers and the
  publishing sinks (history tables, CSV feeds, JSON reports).
* ``spanline.functions`` - column expressions: period bounds, time zones, code rules,
  arrays and profile documents.
* ``spanline.operators`` - DataFrame operators: valid-time snapshots, latest-version
  ranking, period coalescing, gaps, containment and skew-aware overlap joins.
* ``spanline.plans``     - the daily short-call availability pipeline and its audits,
  each stage a function from DataFrames and rules to a DataFrame.
* ``spanline.streaming`` - incremental versions of the status timeline and demand counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
