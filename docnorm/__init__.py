"""Turn collections of nested documents into normalized relational tables with Spark.

The package is organised as:

* ``docnorm.functions`` - column expressions (time parsing, stable keys, text keys);
* ``docnorm.sources`` - readers for document collections and the change feed;
* ``docnorm.operators`` - DataFrame operators (normalization, conformance, latest
  versions, time-window, as-of and proximity joins, connected components, ...);
* ``docnorm.sinks`` - JDBC and Parquet-folder writers that write and read back;
* ``docnorm.plans`` - the migration jobs and the toll-domain reports built on them;
* ``docnorm.streaming`` - Structured Streaming ingest of the passage change feed.

Every function takes its SparkSession and its paths from the caller.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
