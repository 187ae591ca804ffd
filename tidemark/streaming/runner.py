"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything.

    Raises the query's own error if it failed.  With ``timeout_s`` a query that
    runs longer is stopped and ``TimeoutError`` is raised.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
