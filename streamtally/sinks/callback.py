"""Callback sink: call a user function on every row, with its batch id.

The user supplies either a plain function ``fn(row, batch_id)`` or an object
with Spark's ``open(partition_id, epoch_id) / process(row) / close(error)``
protocol.  Calls happen on the executors, one task per partition.  Delivery
is at least once: a retried task or micro-batch calls the function again with
the same batch id, so a callback can recognise and overwrite its earlier
output.  :class:`JsonLinesRecorder` is such a callback; it writes one file per
(batch, partition) and so stays exact under retries.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame

from streamtally.session import ship_package


class _FunctionWriter:
    def __init__(self, fn: Callable):
        self.fn = fn
        self.batch_id = None

    def open(self, partition_id, epoch_id):
        self.batch_id = epoch_id
        return True

    def process(self, row):
        self.fn(row, self.batch_id)

    def close(self, error):
        if error is not None:
            raise error


def _as_writer(callback):
    return callback if hasattr(callback, "process") else _FunctionWriter(callback)


def _run_partition(writer, batch_id):
    from pyspark import TaskContext

    def run(rows):
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        error = None
        if writer.open(pid, batch_id):
            try:
                for row in rows:
                    writer.process(row)
            except Exception as e:
                error = e
        writer.close(error)
    return run


def callback_sink(df: DataFrame, callback, batch_id: int = 0, checkpoint: str | None = None,
                  available_now: bool = False):
    """Call ``callback`` for every row of ``df``.

    A batch DataFrame is delivered as one batch, ``batch_id``.  A streaming
    DataFrame starts a query that delivers every micro-batch under its own
    id (only the data available now, with ``available_now``); the query is
    returned.
    """
    ship_package(df.sparkSession)
    writer = _as_writer(callback)
    if df.isStreaming:
        def each_batch(batch: DataFrame, bid: int) -> None:
            batch.foreachPartition(_run_partition(writer, bid))
        w = df.writeStream.foreachBatch(each_batch)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
    df.foreachPartition(_run_partition(writer, batch_id))
    return None


_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _json_value(v):
    if isinstance(v, _dt.datetime):
        # Python rows carry naive local times; astimezone() reads them as local.
        return (v.astimezone(_dt.timezone.utc) - _EPOCH) // _dt.timedelta(microseconds=1)
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


class JsonLinesRecorder:
    """Callback that records every row it receives, with its batch id.

    Rows go to ``<folder>/batch_id=<id>/part-<partition>.jsonl``; timestamps
    are written as epoch microseconds.  Re-delivering a batch rewrites the
    same files, so the folder holds every row once per successful delivery.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._fh = None
        self._path = None
        self._batch_id = None

    def open(self, partition_id, epoch_id):
        d = os.path.join(self.folder, f"batch_id={epoch_id}")
        os.makedirs(d, exist_ok=True)
        self._path = os.path.join(d, f"part-{partition_id:05d}.jsonl")
        self._tmp = os.path.join(d, f".part-{partition_id:05d}.jsonl.tmp")
        self._fh = open(self._tmp, "w", encoding="utf-8")
        self._batch_id = epoch_id
        return True

    def process(self, row):
        rec = {k: _json_value(v) for k, v in row.asDict().items()}
        rec["batch_id"] = self._batch_id
        self._fh.write(json.dumps(rec, ensure_ascii=False) + "\n")

    def close(self, error):
        if self._fh is not None:
            self._fh.close()
            if error is None:
                os.replace(self._tmp, self._path)
        if error is not None:
            raise error
