"""shoplens: e-commerce clickstream and ad-click analytics on Spark.

Batch reports over the shop's action log (top categories, their most active
sessions, page-to-page conversion, top products per area with city shares) and
real-time ad-click jobs (click-fraud blacklist, daily ad totals, top ads per
area) expressed as DataFrame and Structured Streaming plans.

Layout:

* ``sources``   - table and stream readers with declared schemas, and sinks.
* ``functions`` - column expressions (id-list parsing, percent text, ad-log
  parsing, JSON packing).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (dedupe,
  per-group top-n, session ordering, fraud gate, PageRank, funnels).
* ``plans``     - the reports and jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - the streaming forms of the ad jobs and the text-stream demos.
"""

__version__ = "0.1.0"
