"""Market signal analytics on Spark.

Turns ticks, broker bar polls and a historical bar file into indicators,
expert votes, weighted consensus and entry signals; tracks positions and
profit; builds labelled window datasets; trains and scores classifiers; and
ranks strategy parameters. Every public function takes and returns Spark
DataFrames, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
