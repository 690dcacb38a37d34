"""lakeform: contract-driven ingestion of delimited landing files on Spark.

Raw delimited files land in an object store. Each file is routed by folder and
name to one of a fixed set of column contracts, conformed with one Spark
``select`` (trim, decimal-comma repair, lenient casts, run-date stamp) and
published: source datasets are appended to a dated CSV lake and to an
operational table; warehouse facts and dimensions replace their tables.
Importing the package starts no Spark session and changes no setting.
"""

__all__ = ["functions", "plans", "sources", "sinks", "operators", "streaming", "jobs"]
