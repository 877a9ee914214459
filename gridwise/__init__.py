"""Power-generation analytics on Spark.

Operators are pure ``DataFrame -> DataFrame`` functions keyed by grid, so one
plan answers every grid, plant and outage case at once.  Subpackages:

* ``functions`` - column expressions (date parsing, value cleaning, JSON).
* ``sources``   - table loading, CSV uploads and exports, the table store.
* ``operators`` - readings, generation reports, forecasting, outages,
  disruptions and credential matching.
* ``plans``     - multi-step jobs (import, refresh, reports) and the
  ready-to-run queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the import and rollups.
"""

__version__ = "0.1.0"
