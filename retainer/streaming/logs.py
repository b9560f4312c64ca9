"""Activity logs read as file streams, and the tables that streams write to.

Sink design. Parquet has no in-place upsert, so each micro-batch writes its
changed rows to ``<sink>/batch_id=<n>``, overwriting that folder. Re-running a
batch after a failure therefore rewrites the same folder instead of adding a
second copy, and together with the query's checkpoint (which records
committed source offsets and operator state) a restart neither loses nor
double counts rows. A merged table folds the batches to one row per key; the
folds used here (min and max) give the same result however the input was split
into batches, also if a batch is folded twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.sources.schemas import LOG_TIME_COLUMN, PROBLEM_LOGS, SCHEMAS
from retainer.sources.workspace import input_key, publish, published, remove_folders, state_root


def stream_glob(root: str, name: str) -> str:
    """A glob matching the table ``<root>/<name>.parquet``, file or folder.

    File stream sources only accept folders or globs; a one-character class
    makes the exact table path a glob.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_log_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(root, name))


def activity_stream(
    spark: SparkSession, root: str, sources: Iterable[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """``(user_id, ts, item_id)`` rows of the given logs as one stream."""
    parts = []
    for s in sources:
        item = F.col("problem_id") if s in PROBLEM_LOGS else F.lit(None).cast("long")
        parts.append(
            read_log_stream(spark, root, s, max_files_per_trigger).select(
                "user_id", F.col(LOG_TIME_COLUMN[s]).alias("ts"), item.alias("item_id")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def state_dir(spark: SparkSession, root: str, name: str) -> str:
    """Default home of a streaming or incremental job's state, kept across sessions."""
    return f"{state_root(spark)}/{input_key(root)}/{name}"


class ChangeTable:
    """A sink whose micro-batches each write their own ``batch_id=<n>`` folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")


MERGE_EVERY = 50  # batches


class MergedTable(ChangeTable):
    """A sink with one current row per key.

    Changed rows are written batch by batch, so a batch costs what it changes
    and not the size of the table. After ``MERGE_EVERY`` batches, and when the
    merged table is asked for, those since the last merge are folded into a new
    copy of the table, and the batches that this object wrote are removed. The
    new copy counts once it is published, so a stop at any time loses nothing.

    ``folds`` gives for each column how values of one key combine, such as ``F.min``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Iterable[str], folds: Mapping[str, Callable[[str], Column]]):
        super().__init__(spark, path)
        self.keys, self.folds = list(keys), dict(folds)
        self._batches: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        # Only earlier batches are merged: this one may be written again after a stop.
        if batch_id - self._current()[1] > MERGE_EVERY:
            self.merged()
        super().write(df, batch_id)
        self._batches.append(batch_id)

    def _current(self) -> tuple[str | None, int]:
        """The latest merged copy and the last batch in it."""
        current = published(self.spark, f"{self.path}/merged")
        return current, int(current.rpartition("/through-")[2].partition("-")[0]) if current else -1

    def _with_copy(self, fresh: DataFrame, current: str | None) -> DataFrame:
        rows = fresh.select(*self.keys, *self.folds)
        return rows.unionByName(self.spark.read.schema(rows.schema).parquet(current)) if current else rows

    def before(self, batch_id: int) -> DataFrame:
        """Rows of all earlier batches, several for a key that changed since the last merge."""
        current, through = self._current()
        return self._with_copy(self.read().where((F.col("batch_id") > through) & (F.col("batch_id") < batch_id)), current)

    def folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[fold(name).alias(name) for name, fold in self.folds.items()])

    def merged(self) -> DataFrame:
        """The table with one row per key, all batches written so far included."""
        current, through = self._current()
        fresh = self.read().where(F.col("batch_id") > through)
        newest = fresh.agg(F.max("batch_id")).first()[0]
        if newest is not None or current is None:
            rows = self._with_copy(fresh, current)
            current = f"{self.path}/merged/through-{-1 if newest is None else newest}-{uuid.uuid4().hex}"
            self.folded(rows).write.parquet(current)
            publish(self.spark, current)
        # The newest batch stays: if the stream stopped before it was committed, it is written again.
        remove_folders(self.spark, [f"{self.path}/batch_id={n}" for n in self._batches[:-1]])
        self._batches = self._batches[-1:]
        return self.spark.read.parquet(current)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
