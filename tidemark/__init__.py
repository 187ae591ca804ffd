"""tidemark: keyed event analytics for sensor readings on Spark tables and streams.

Operators are plain functions from DataFrame to DataFrame.  Keys, arrival order
and time are column arguments, so every operator composes with ``df.transform``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
