"""clickledger: click-log analytics and keyed-store replays on Apache Spark.

Batch and Structured Streaming jobs that clean raw web access logs, count clicks per day by
content category and by referring host, keep stored totals exact across replays and restarts,
and rebuild keyed stores (cells, sets, leaderboards, attributes, values, lists) from their
command logs as DataFrames.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
