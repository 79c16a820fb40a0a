"""rollcast: point-in-time loan-collections risk features, model training and daily scoring on Spark.

The package answers one question at scale: of the loans that are 3 days past due (DPD) today, which will be
4 or more days past due tomorrow?  It is organised as

* ``sources``   – declared schemas, table readers and writers (Parquet, CSV, tables, daily partitions);
* ``functions`` – column-expression helpers: lookback bands, division policies, JSON paths, phone keys;
* ``operators`` – DataFrame-in / DataFrame-out building blocks (cohorts, range and as-of joins, band
  aggregates, sequence windows, nested flattening, derived ratios);
* ``plans``     – the named jobs, each a function of ``(spark, source_dir)`` returning a DataFrame;
* ``model``     – matrix preparation, feature selection, boosted-tree fitting, evaluation and scoring;
* ``streaming`` – incremental processing of daily cohort partitions with Structured Streaming.
"""

__version__ = "0.1.0"
