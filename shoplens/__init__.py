"""shoplens: product and business analytics for an online shop, on Apache Spark.

The library reads the shop's raw tables (user profiles, order versions, tracked
events and experiment logs), cleans them into current tables and computes the
usual product metrics -- active users, conversion, GMV, order value, revenue per
user, attribution, funnels, retention, cohorts, sessions and A/B tests -- as
lazy DataFrame plans that Catalyst optimises and Spark runs at any scale.

Layout:

* ``shoplens.sources``   -- table schemas, readers, quarantining loaders and sinks
* ``shoplens.functions`` -- small column helpers shared by the operators
* ``shoplens.operators`` -- DataFrame-in, DataFrame-out analytics
* ``shoplens.plans``     -- jobs that read tables from a folder and run operators
* ``shoplens.streaming`` -- Structured Streaming versions of the ingest and metrics
"""

__version__ = "0.1.0"
