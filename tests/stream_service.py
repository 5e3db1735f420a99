"""A sharded stream service in a local folder, so that tests have one to publish to and read from.

Records get their numbers as they arrive.  A repeated call, known by its batch,
task and chunk, adds nothing.
"""

from __future__ import annotations

import fcntl
import json
import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors don't have this module


def shard_dicts(shards) -> list[dict]:
    """The shards of one stream's shard map, as a client gives them."""
    return [{"shard_id": r.shard_id, "parent_shard_id": r.parent_shard_id, "adjacent_parent_shard_id": r.adjacent_parent_shard_id,
             "closed": r.closed_at is not None} for r in shards.distinct().orderBy("shard_id").collect()]


class FolderStream:
    def __init__(self, root: str):
        self.root = root

    def create_stream(self, stream: str, shards: list[dict], status: str = "ACTIVE") -> None:
        for shard in shards:
            os.makedirs(os.path.join(self.root, stream, shard["shard_id"]), exist_ok=True)
        self._write(os.path.join(self.root, stream, "shards.json"), json.dumps(shards))
        self.set_status(stream, status)

    def set_status(self, stream: str, status: str) -> None:
        self._write(os.path.join(self.root, stream, "status"), status)

    def status(self, stream: str) -> str:
        with open(os.path.join(self.root, stream, "status"), encoding="utf-8") as file:
            return file.read()

    def shards(self, stream: str) -> list[dict]:
        with open(os.path.join(self.root, stream, "shards.json"), encoding="utf-8") as file:
            return json.load(file)

    def put_records(self, stream: str, shard_id: str, records: list[dict], batch_id: int, task: int, chunk: int) -> list[str]:
        folder, call = os.path.join(self.root, stream, shard_id), f"{batch_id}-{task}-{chunk}"
        with self._locked(folder):
            files = self._files(folder)
            known = [f for f in files if f.split(".")[2] == call]
            if known:
                first, size = int(known[0].split(".")[0]), int(known[0].split(".")[1])
            else:
                first = sum(int(x) for x in files[-1].split(".")[:2]) if files else 10 ** 36
                size, now = len(records), datetime.now(timezone.utc).timestamp()
                self._write(os.path.join(folder, f"{first}.{size}.{call}.jsonl"), "".join(
                    json.dumps({"sequence_number": str(first + k), "arrived": now, **r}) + "\n" for k, r in enumerate(records)))
            return [str(first + k) for k in range(size)]

    def latest(self, stream: str, shard_id: str) -> str | None:
        files = self._files(os.path.join(self.root, stream, shard_id))
        return str(sum(int(x) for x in files[-1].split(".")[:2]) - 1) if files else None

    def read(self, stream: str, shard_id: str, after: str | None, upto: str | None) -> Iterator[dict]:
        folder = os.path.join(self.root, stream, shard_id)
        for name in self._files(folder):
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                for record in map(json.loads, file):
                    number = int(record["sequence_number"])
                    if (after is None or number > int(after)) and (upto is None or number <= int(upto)):
                        yield record | {"arrived_at": datetime.fromtimestamp(record["arrived"], timezone.utc)}

    @staticmethod
    def _files(folder: str) -> list[str]:
        return sorted(f for f in os.listdir(folder) if f.endswith(".jsonl"))

    @staticmethod
    @contextmanager
    def _locked(folder: str) -> Iterator[None]:
        with open(os.path.join(folder, "lock"), "w", encoding="utf-8") as file:
            fcntl.flock(file, fcntl.LOCK_EX)
            yield

    @staticmethod
    def _write(path: str, text: str) -> None:
        with open(f"{path}.{os.getpid()}", "w", encoding="utf-8") as file:
            file.write(text)
        os.replace(file.name, path)
