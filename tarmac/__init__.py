"""tarmac: Spark-native daily warehouse builds and the catalog around them.

The package loads source tables (Parquet, JDBC or plain SQL dumps), stages
flight records, aggregates them into daily delay statistics, checks the
results for missing and duplicate keys, and keeps a catalog of tables,
descriptions, tags and lineage as ordinary Spark tables.

Every transformation is a function from DataFrames (or Columns) to a
DataFrame (or Column), so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
