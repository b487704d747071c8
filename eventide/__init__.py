"""eventide: event-log analytics on Spark DataFrames.

Keyed running aggregates, event-time and count windows, top-N ranking, window
and interval joins, late-data handling, timed alerts, event-sequence matching,
user functions, file / message-log / key-value / database connectors, and
ready-made jobs for traffic metrics, hot items, click fraud, login attacks,
order timeouts and payment reconciliation.

Every operator takes and returns DataFrames and is expressed with Spark's
public DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
