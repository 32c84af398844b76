"""farebox: weighted transit rider survey analytics on Spark DataFrames.

The package turns raw survey exports (response sheets kept as text, a route
network export and a data dictionary) into clean topic tables and weighted
frequency reports.  Every step is an ordinary DataFrame transformation, so the
same code runs on one survey wave on a laptop or on a multi-year archive on a
cluster.

Layout:

* ``farebox.functions``  column expressions (parsing, recoding, banding, display)
* ``farebox.sources``    loading, staging, publishing and workbook ingest
* ``farebox.operators``  lookups, decoding, frequency tables, charts, checks
* ``farebox.plans``      wave specifications, topic tables, reports and jobs
* ``farebox.streaming``  continuous staging and a continuously updated report
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
