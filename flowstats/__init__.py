"""Network-flow traffic analytics on Spark.

Turns comma-separated flow logs into typed DataFrames, audits malformed
lines, and computes daily traffic per source, totals per source, per host
pair and per day, two-way counters between hosts, rankings, graph views and
approximate summaries.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions.
"""

__version__ = "0.1.0"
