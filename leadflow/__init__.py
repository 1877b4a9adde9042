"""leadflow: sales-funnel analytics on Spark.

The library follows leads through calls and demos to conversion and scores the
junior and senior sales managers who work them. Every report is a lazy
DataFrame built from a few reusable funnel operators and built-in Spark
functions, so the same code runs on a laptop and on a cluster.

Layout:

* ``leadflow.sources``   - table schemas, loaders, validation and ingest jobs
* ``leadflow.functions`` - the funnel vocabulary and column-level arithmetic
* ``leadflow.operators`` - reusable funnel operators (conversion, latest state,
  team counts, aging, consecutive changes, latest version per key)
* ``leadflow.plans``     - the reports, grouped by audience
* ``leadflow.streaming`` - Structured Streaming jobs over the call log and lead
  change stream
* ``leadflow.jobs``      - one ``(spark, tables_dir)`` entry point per report
"""

__version__ = "0.1.0"
