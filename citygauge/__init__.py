"""citygauge: urban environment indicators computed with Spark DataFrames.

The package turns raw open-data exports about street trees, green spaces,
cooling sites, district boundaries and air quality into per-district and
per-year indicators, publishes them as validated tables, and derives the
dashboard figures and chart series from them.

Layout:

* ``functions``  - Column -> Column building blocks (keys, geometry, measures).
* ``sources``    - readers for the raw tables, landed API pages and bulk exports.
* ``operators``  - reusable DataFrame -> DataFrame steps (densify, latest row,
  key validation, spatial assignment).
* ``plans``      - the indicator transforms, reports, audits and ingest checks.
* ``streaming``  - restartable Structured Streaming versions of the jobs.
* ``jobs``       - runnable entry points taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
