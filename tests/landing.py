"""Writing small landing folders for streaming tests: one Parquet file per micro-batch."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq


def land_batches(batches: list[list[dict]], schema: pa.Schema, folder: str | None = None,
                 first: int = 0) -> str:
    """Write each batch as its own file with rising modification times; returns the folder.

    ``first`` numbers the files, so later calls land files after earlier ones.
    """
    folder = folder or tempfile.mkdtemp(prefix="run-landing-")
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 100 * len(batches) if first == 0 else time.time()
    for j, rows in enumerate(batches):
        i = first + j
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (base + i, base + i))
    return folder


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-work-")
