"""Running streaming queries to completion or until idle.

Structured Streaming queries run until stopped.  Jobs here process a fixed
backlog (``trigger(availableNow=True)``), finish what a producer that has ended
left behind (:func:`finish`), or consume until nothing has arrived for a while
and then stop the query itself (:func:`stop_when_idle`).  None has a deadline
unless the caller sets one.
"""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.timekeys import IDLE_SECONDS


def await_backlog(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish its backlog; stop it on timeout, if there is one."""
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def finish(query: StreamingQuery) -> None:
    """Let ``query`` consume everything that its source holds, then stop it.

    For a consumer whose producer has ended: however late the consumer
    starts, nothing is left behind.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stop_when_idle(query: StreamingQuery, idle_s: float = IDLE_SECONDS, poll_s: float = 0.5,
                   timeout_s: float | None = None) -> int:
    """Stop ``query`` once no input has arrived for ``idle_s`` seconds; returns rows consumed.

    The query itself stops, not only its output.  The clock starts with the
    first progress report, not while the query still starts up.  Before it
    stops, the query finishes the micro-batch at work and all that its source
    holds by then; if that was anything, it goes on.
    """
    consumed: dict[int, int] = {}

    def arrived() -> int:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        for report in query.recentProgress:
            consumed[report["batchId"]] = max(consumed.get(report["batchId"], 0), int(report["numInputRows"] or 0))
        return sum(consumed.values())

    start = last_input = time.monotonic()
    total, begun = 0, False
    while True:
        now, rows = time.monotonic(), arrived()
        if rows > total or not begun:
            total, last_input, begun = rows, now, bool(consumed)
        elif now - last_input >= idle_s:
            query.processAllAvailable()
            if arrived() == total:
                query.stop()
                return total
            continue
        if timeout_s is not None and now - start > timeout_s:
            query.stop()
            raise TimeoutError("stream did not become idle in time")
        time.sleep(poll_s)
