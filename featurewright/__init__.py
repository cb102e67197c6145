"""featurewright: feature engineering, model evaluation and ensembling on Spark.

The package turns raw relational tables into model-ready feature tables and
runs the validation and ensembling steps around them, all as lazy Spark
DataFrame plans:

* ``sources``   - typed readers and writers (parquet, CSV, delimited text,
  image files and archives, partitioned sinks).
* ``functions`` - ``Column`` builders: safe arithmetic, row statistics,
  geographic distances, calendar parts, string pieces and stable hashes.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning,
  encoding, binning, spec-driven aggregation, distributed ranking, metrics,
  fold assignment, out-of-fold fitting, blending, text and image operators.
* ``plans``     - complete jobs for the credit, taxi, passenger, clinical-text
  and image workloads, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingestion of trip feeds.
"""

__version__ = "0.1.0"
