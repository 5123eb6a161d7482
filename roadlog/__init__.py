"""roadlog: a PySpark engine for landing, refining, validating and publishing
traffic-incident records delivered as JSON feeds.

The package is organised by role:

* ``functions``  - column expressions (lenient parsing, casing, calendar fields)
* ``sources``    - the raw layer: landed lines, snapshots, paged API responses
* ``operators``  - DataFrame-in, DataFrame-out building blocks (refine, quality
  rules, warehouse publish, incident state, reports, sketches, grouping)
* ``plans``      - whole jobs: the daily run, backfills, layer rebuilds, and the
  named queries that read a folder of tables
* ``streaming``  - Structured Streaming versions of the refine, state and rule jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
