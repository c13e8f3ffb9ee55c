"""cartwheel: e-commerce behaviour analytics and product recommendation on Apache Spark.

The library turns raw user, product and event tables into typed staging views, marts,
point-in-time user features, an implicit-feedback ALS model and batch top-N
recommendations.  Every step is a DataFrame (or Structured Streaming) job that Spark
plans and distributes; the package layout is

* ``sources``   – table schemas, readers, writers, the catalog and model bundles
* ``functions`` – reusable column expressions (exact matching, seeded draws, rounding)
* ``operators`` – DataFrame-in, DataFrame-out building blocks
* ``plans``     – whole jobs that read a data folder and return a result DataFrame
* ``streaming`` – incremental ingestion and continuously maintained aggregates
"""

__version__ = "0.1.0"
