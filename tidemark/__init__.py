"""tidemark: real-time market warehouse jobs on Spark.

Batch and streaming jobs over tick, quote, snapshot, message, order and
report-request tables, written with the DataFrame, Spark SQL and Structured
Streaming APIs only.
"""

__version__ = "0.1.0"
