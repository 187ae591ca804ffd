"""A keyed Parquet table updated once per micro-batch, safe to replay.

Each micro-batch writes the new rows of the keys it changed into its own
folder ``deltas/batch=<id>/attempt=<uuid>``.  A batch is applied at most once:
a batch whose folder already holds a committed attempt (``_SUCCESS``) is
skipped, which is what happens when Spark replays a micro-batch after a
failure.  Nothing is ever deleted.  The current table is, for every key, the
row of the latest batch that touched it.

Every ``compact_every`` batches the current table is also written whole as a
snapshot; readers start from the latest committed snapshot and read only the
deltas after it, so reading the state does not grow with the number of
batches.  A ``retire`` predicate leaves rows that can no longer change out of
the snapshot.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [str(s.getPath().toString()) for s in found] if found is not None else []


def committed(spark: SparkSession, batch_dir: str) -> bool:
    """True when ``batch_dir`` holds an attempt whose write committed."""
    return len(_glob(spark, f"{batch_dir}/attempt=*/_SUCCESS")) > 0


def committed_attempts(spark: SparkSession, batches: str) -> list[str]:
    """Folders of all attempts that committed below the batch folders that match ``batches``."""
    return [path.rpartition("/")[0] for path in _glob(spark, f"{batches}/attempt=*/_SUCCESS")]


def read_committed(spark: SparkSession, batches: str, schema: T.StructType | str) -> DataFrame:
    """Rows of all attempts that committed below the batch folders that match ``batches``; there may be none."""
    done = committed_attempts(spark, batches)
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        columns: Sequence[str],
        compact_every: int = 50,
        retire: Column | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self.values = [c for c in self.columns if c not in self.keys]
        self.compact_every = compact_every
        self.retire = retire

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def applied(self, batch_id: int) -> bool:
        return committed(self.spark, f"{self.deltas}/batch={batch_id}")

    def _latest_snapshot(self, before: int | None = None) -> tuple[int, str] | None:
        best = None
        for marker in _glob(self.spark, f"{self.snapshots}/batch=*/attempt=*/_SUCCESS"):
            m = re.search(r"/batch=(\d+)/", marker)
            if not m or (before is not None and int(m.group(1)) >= before):
                continue
            if best is None or int(m.group(1)) > best[0]:
                best = (int(m.group(1)), marker.rsplit("/", 1)[0])
        return best

    def current(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame | None:
        """Latest row per key, or None while nothing has been committed; with ``of``, only keys that it holds.

        With ``before``, the table as it was before batch ``before``: a
        replayed batch then sees the same state as its first attempt, whatever
        that attempt managed to write.
        """
        snap = self._latest_snapshot(before)
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(snap[1]).select(*self.keys, *self.values, F.lit(snap[0]).alias("batch")))
        number = lambda path: int(re.search(r"/batch=(\d+)/", path)[1])
        new = [p for p in committed_attempts(self.spark, f"{self.deltas}/batch=*") if (snap is None or number(p) > snap[0]) and (before is None or number(p) < before)]
        if new:
            d = self.spark.read.option("basePath", self.deltas).parquet(*new)
            parts.append(d.select(*self.keys, *self.values, F.col("batch").cast("int").alias("batch")))
        if not parts:
            return None
        raw = parts[0]
        for p in parts[1:]:
            raw = raw.unionByName(p)
        if of is not None:
            raw = raw.join(of.select(*self.keys), self.keys, "left_semi")
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return raw.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(*self.keys, *self.values)

    def apply(self, rows: DataFrame, batch_id: int) -> bool:
        """Write ``rows`` (new values of changed keys) as batch ``batch_id``.

        Returns False when the batch was already applied.
        """
        if self.applied(batch_id):
            return False
        folder = f"{self.deltas}/batch={batch_id}"
        rows.select(*self.keys, *self.values).write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.snapshot(batch_id)
        return True

    def snapshot(self, batch_id: int) -> None:
        """Write the whole current table as of ``batch_id``, without retired rows."""
        folder = f"{self.snapshots}/batch={batch_id}"
        if committed(self.spark, folder):
            return
        cur = self.current(before=batch_id + 1)
        if cur is None:
            return
        if self.retire is not None:
            cur = cur.where(~self.retire)
        cur.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
