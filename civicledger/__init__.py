"""civicledger: Spark jobs for a city's budget, staffing and performance-measure data.

The package turns raw ledger, roster, appropriation, target-snapshot and stored
API-response tables into the summaries a budget office publishes: dollars and
positions by program and fund class, target comparisons between snapshots,
per-measure results and per-service report pages.

Layout:

- ``config``      fiscal calendar, fund rules, sub-service rules, reportable types
- ``session``     session builder and the shared working folder
- ``functions``   column expressions (fund class, recodes, parsing, formatting)
- ``operators``   generic table operations (null-safe joins, pivots, subtotals)
- ``sources``     table readers with declared schemas, API responses, CSV, workbooks
- ``sinks``       bundles, per-group extracts, partitioned publish, keyed upserts
- ``plans``       the jobs themselves, one module per subject area
- ``streaming``   Structured Streaming versions of the incremental jobs
"""

__all__ = ["config", "session"]
