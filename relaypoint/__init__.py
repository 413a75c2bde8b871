"""relaypoint: record ingestion on Spark.

Poll JSON APIs, publish records to topics as keyed JSON messages, decode and
cast those messages with Structured Streaming, land them as checkpointed CSV
files or tables, and expose the results to Spark SQL.  Every step is a plain
function over DataFrames or Columns, the same for batch and stream.
"""

__version__ = "0.1.0"
