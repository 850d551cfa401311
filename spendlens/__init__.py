"""spendlens: advertising and web-shop reporting on Spark.

Raw advertising exports (performance facts and daily entity snapshots), a daily
euro rate feed, web-shop item events and competitor auction shares become
currency-normalised report marts; reports, audits, alerts and data checks are
DataFrame functions over those marts.

Layout:

* ``functions`` - Column builders: safe ratios, the shared measures, scope
  filters, channel grouping and date helpers.
* ``sources`` - declared-schema readers for the raw tables and a versioned
  table store for the marts and run state.
* ``operators`` - reusable DataFrame operators: newest row per key, keyed
  merges, validity expansion, date-by-hour grids, data checks and report-table
  operators.
* ``plans`` - the jobs: rate refresh and calendar, dimensions, marts, reports,
  commerce, auction, freshness, entitlements and the daily build.
* ``streaming`` - the rate refresh as a Structured Streaming job over arriving
  feed files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
