"""tidemark: batch and streaming analytics on Spark DataFrames.

Workloads: current stock levels and amount statistics from a log of warehouse
readings, retweet cascades (first and second waves and deeper), customer spend,
friend counts by age, degree analysis of adjacency-list graphs, and typed
loading / conversion of CSV, text, JSON and Avro files.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans it and it runs unchanged on a
cluster.
"""

__version__ = "0.1.0"
