"""kegstack: layered (landing, clean, report) batch and streaming analytics on Spark.

The library turns paged JSON replies of a listing directory into raw landed lines,
a clean one-row-per-id listing table and grouped-count reports, and answers
questions about ingest runs, the listing change feed and Spark event logs.
Every operator is a plain DataFrame function; Spark plans and runs the work.
"""

__version__ = "0.1.0"
