"""Console sink: print every row in full.

Rows are printed where they are, on the executors, one line per row as JSON
with every value in full (no truncation, no row limit), so printing a large
table never funnels it through one process.  A streaming DataFrame prints
each micro-batch the same way.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import sys

from pyspark.sql import DataFrame

from streamtally.session import ship_package


# The tasks of an executor print through one pipe, which never mixes up writes of at most so many bytes.
_WHOLE_BYTES = 4096


def _plain(v):
    """What JSON has no type for, as text."""
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    raise TypeError(f"a value of type {type(v).__name__} can't be printed as JSON")


_encode = json.JSONEncoder(ensure_ascii=False, default=_plain).encode


def format_row(row) -> str:
    """One row as a JSON line, keys in column order, values in full."""
    return _encode(row.asDict())


def _print_partition(rows) -> None:
    """Prints several lines with each write, since a worker's output has no buffer."""
    lines, size = [], 0
    for row in rows:
        line = format_row(row) + "\n"
        length = len(line.encode("utf-8", "surrogatepass"))
        if lines and size + length > _WHOLE_BYTES:
            sys.stdout.write("".join(lines))
            lines, size = [], 0
        lines.append(line)
        size += length
    sys.stdout.write("".join(lines))
    sys.stdout.flush()


def console_sink(df: DataFrame, checkpoint: str | None = None):
    """Print every row of ``df``.

    A batch DataFrame is printed at once.  A streaming DataFrame starts a
    query that prints each micro-batch; it is returned so that the caller
    can wait for it or stop it.
    """
    ship_package(df.sparkSession)
    if df.isStreaming:
        writer = df.writeStream.foreachBatch(lambda batch, _bid: batch.foreachPartition(_print_partition))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.foreachPartition(_print_partition)
    return None
