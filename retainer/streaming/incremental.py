"""Incremental per-user cohort table: merge new log rows instead of recomputing history.

The store holds one row per user, staff and unknown accounts included, with
the times of the first and last activity. The audience is applied on reading,
so an account row may arrive after its log rows. Merging takes minima and
maxima: the table equals the one computed over the whole input at once,
whatever the split or order of the batches, and merging a row twice is harmless.

Each merge writes the table to a folder of its own and then names it in the
ledger, so a stop in between leaves the old table in place, and results read
earlier stay readable.

Catching up: the store also lists the log files merged so far, by path, length
and time. A run reads only files that are new or were rewritten, so its cost
follows what arrived, not the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retainer.operators.activity import COHORT_COLUMNS, COHORT_SOURCES, restrict_to_audience, user_bounds, with_cohort
from retainer.sources.tables import check_schema, table_path

_LEDGER = "version long, folder string, batch string"
_FILES = "log string, path string, length long, modificationTime timestamp"


class CohortStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def applied(self, batch_id: str) -> bool:
        return not self._read("ledger", _LEDGER).where(F.col("batch") == batch_id).isEmpty()

    def bounds(self) -> DataFrame:
        """The stored table: one ``(user_id, first_activity, last_activity)`` row per user seen in the logs."""
        last = self._read("ledger", _LEDGER).orderBy(F.desc("version")).first()
        schema = "user_id bigint, first_activity timestamp_ntz, last_activity timestamp_ntz"
        return self._read(f"users/{last.folder}", schema) if last else self.spark.createDataFrame([], schema)

    def apply(self, batch_id: str, logs: Mapping[str, DataFrame], sources=COHORT_SOURCES) -> bool:
        """Merge one batch of log rows; return False when it was already applied."""
        if self.applied(batch_id):
            return False
        incoming = user_bounds(logs, [s for s in sources if s in logs]).where("first_activity is not null")
        merged = (
            self.bounds()
            .unionByName(incoming.select("user_id", "first_activity", "last_activity"))
            .groupBy("user_id")
            .agg(F.min("first_activity").alias("first_activity"), F.max("last_activity").alias("last_activity"))
        )
        folder = uuid.uuid4().hex
        merged.write.parquet(f"{self.path}/users/{folder}")
        version = (self._read("ledger", _LEDGER).agg(F.max("version")).first()[0] or 0) + 1
        row = self.spark.createDataFrame([(version, folder, batch_id)], _LEDGER)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        return True

    def current(self, audience: DataFrame) -> DataFrame:
        """The cohort table: one row per user of the audience with cohort activity so far."""
        return with_cohort(restrict_to_audience(self.bounds(), audience)).select(*COHORT_COLUMNS)

    def new_files(self, root: str, sources: Iterable[str] = COHORT_SOURCES) -> DataFrame:
        """Files of the logs under ``root`` that are not merged yet; only lists files."""
        every = self.spark.createDataFrame([], _FILES)
        for log in sources:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(table_path(root, log))
            every = every.union(files.select(F.lit(log), "path", "length", "modificationTime"))
        return every.join(self._read("files", _FILES), ["log", "path", "length", "modificationTime"], "left_anti")


def catch_up(store: CohortStore, root: str, audience: DataFrame) -> DataFrame:
    """Merge the log files under ``root`` that arrived since the last run; return the cohort table.

    A run that stopped before it listed its files merges them again, which changes nothing.
    """
    fresh = store.new_files(root).collect()
    if fresh:
        paths = {log: [f["path"] for f in fresh if f["log"] == log] for log in {f["log"] for f in fresh}}
        store.apply(uuid.uuid4().hex, {log: check_schema(log, store.spark.read.parquet(*files)) for log, files in paths.items()})
        store.spark.createDataFrame(fresh, _FILES).coalesce(1).write.mode("append").parquet(f"{store.path}/files")
    return store.current(audience)
