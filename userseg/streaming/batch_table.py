"""A table that a stream keeps up to date, batch by batch.

Each micro-batch writes its rows to a folder of its own, and every so many
batches a snapshot merges all rows so far. A reader takes the newest snapshot
and the batches after it, so reads do not grow with the age of the stream.

A folder counts once it holds Spark's ``_SUCCESS`` marker. A replayed batch
that is already complete is skipped; after an attempt that died half-way it is
written to a new folder and the old one is ignored. Folders that a snapshot has
replaced are no longer read and may be removed whenever convenient.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from userseg import runtime

_NAME = re.compile(r"^(batch|snapshot)=(\d+)-[0-9a-f]+$")


class BatchTable:
    """Foreach-batch writer and reader of a table under ``path``.

    ``merge`` turns the rows of several batches into the current table; merging
    its own result again with later batches must be allowed. ``every`` is the
    number of batches between snapshots.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 20):
        self.path, self.schema, self.merge, self.every = path, schema, merge, every

    def _complete(self, spark: SparkSession) -> dict[str, dict[int, str]]:
        """Folders of complete batches and snapshots by batch number."""
        fs, root = runtime.hadoop_path(spark, self.path)
        found: dict[str, dict[int, str]] = {"batch": {}, "snapshot": {}}
        for entry in fs.listStatus(root) if fs.exists(root) else []:
            name = entry.getPath().getName()
            match = _NAME.match(name)
            if match and fs.exists(runtime.hadoop_path(spark, f"{self.path}/{name}/_SUCCESS")[1]):
                found[match[1]][int(match[2])] = f"{self.path}/{name}"
        return found

    def current_folders(self, spark: SparkSession) -> list[str]:
        """What a reader needs: the newest snapshot and the batches after it."""
        found = self._complete(spark)
        newest = max(found["snapshot"], default=-1)
        later = [folder for n, folder in sorted(found["batch"].items()) if n > newest]
        return ([found["snapshot"][newest]] if found["snapshot"] else []) + later

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add one micro-batch, once."""
        spark = rows.sparkSession
        found = self._complete(spark)
        if batch_id not in found["batch"]:
            rows.write.parquet(f"{self.path}/batch={batch_id}-{uuid.uuid4().hex}")
        if (batch_id + 1) % self.every == 0 and batch_id not in found["snapshot"]:
            self.read(spark).write.parquet(f"{self.path}/snapshot={batch_id}-{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        schema = T._parse_datatype_string(self.schema)
        parts = [spark.read.schema(schema).parquet(folder) for folder in self.current_folders(spark)]
        return self.merge(reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)))
