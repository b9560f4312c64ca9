"""Where jobs keep reusable stages and write their report tables.

All output goes under one shared folder: ``spark.retainer.workspace`` if set,
else the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage that survives the loss of any executor. Only a
local-mode session with neither setting gets a fresh temporary folder of its
own; a cluster session without one is an error, since a machine-local folder
would not be visible to every executor.

Every run writes to a folder of its own, so results returned earlier stay
readable; a small list beside the runs names the complete ones, the latest of which is current.

Stages are the per-user tables many reports share (the audience, the cohort
table, the segment table). A stage is written once per session and state of
the input files as a Parquet table and registered as a temp view; later reports
read the written table, which also cuts their lineage back to the raw logs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_WORKSPACE_CONF = "spark.retainer.workspace"


def workspace_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(_WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/retainer"
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="retainer-")
        spark.conf.set(_WORKSPACE_CONF, folder)
        return folder
    raise RuntimeError(
        "no shared folder for stages and reports: set spark.checkpoint.dir "
        f"or {_WORKSPACE_CONF} to a location every executor can reach"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, its lineage cut by a reliable checkpoint.

    It lies in the session's checkpoint folder; when the session names none,
    one is set inside the shared workspace.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


_STATE_CONF = "spark.retainer.stateDir"


def state_root(spark: SparkSession) -> str:
    """Folder for state that must outlive a session: stream checkpoints, incremental stores.

    ``spark.retainer.stateDir`` if set, else ``<spark.checkpoint.dir>/retainer-state``
    (the configured base, not the per-application folder Spark creates inside
    it), else the session's workspace.
    """
    configured = spark.conf.get(_STATE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/retainer-state"
    return workspace_dir(spark) + "/state"


def input_key(root: str) -> str:
    """Short stable name for an input root, used to keep outputs of different inputs apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def _view_name(kind: str, name: str, root: str) -> str:
    return f"retainer_{kind}_{name}_{input_key(root)}"


def input_version(spark: SparkSession, root: str) -> str:
    """Changes whenever a table file under ``root`` is added, removed or rewritten; lists files only."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("h")).agg(F.count("h"), F.sum("h"))
    return hashlib.sha1(str(tuple(state.first())).encode()).hexdigest()[:12]


_stages_written: dict[str, str] = {}  # folder to view, of this process


def stage(spark: SparkSession, name: str, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise ``build()`` once per session and state of the input, and reuse it.

    The first call writes the frame to a new folder under
    ``<workspace>/stages/<root key>/<name>`` and registers it as a temp view;
    later calls read the view, until a file of the input changes.
    """
    view = _view_name(f"stage_{input_version(spark, root)}", name, root)
    if spark.catalog.tableExists(view):
        return spark.table(view)
    path = new_output(spark, "stages", name, root)
    frame = build()
    frame.write.parquet(path)
    _stages_written[path] = view
    spark.read.schema(frame.schema).parquet(path).createOrReplaceTempView(view)
    return spark.table(view)


def release_stages(spark: SparkSession, root: str | None = None, files: bool = False) -> None:
    """Drop the stage views of one input root (or of all roots) from the session.

    The next ``stage`` call for the same name writes a new copy. With ``files``
    the folders that this process wrote for these stages are removed too;
    results that are still to be computed from them then fail.
    """
    suffix = f"_{input_key(root)}" if root else ""
    for t in spark.catalog.listTables():
        if t.isTemporary and t.name.startswith("retainer_stage_") and t.name.endswith(suffix):
            spark.catalog.dropTempView(t.name)
    if files:
        gone = [path for path, view in _stages_written.items() if view.endswith(suffix)]
        remove_folders(spark, gone)
        for path in gone:
            del _stages_written[path]


def remove_folders(spark: SparkSession, made: Iterable[str]) -> None:
    """Remove folders of tables; callers pass only those that they wrote themselves in this run."""
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _home(spark: SparkSession, kind: str, name: str, root: str) -> str:
    """``<workspace>/<kind>/<root key>/<name>``: where a job keeps the runs of one output table."""
    return f"{workspace_dir(spark)}/{kind}/{input_key(root)}/{name}"


def new_output(spark: SparkSession, kind: str, name: str, root: str) -> str:
    """A folder for one run of an output table; ``publish`` makes it the current one."""
    return f"{_home(spark, kind, name, root)}/run-{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str) -> None:
    """Make a complete run the current one of its table, by adding it to the list beside the runs."""
    row = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published"))
    row.coalesce(1).write.mode("append").parquet(f"{path.rpartition('/')[0]}/published")


def published(spark: SparkSession, home: str) -> str | None:
    """The latest run published under ``home``; None before the first."""
    try:
        runs = spark.read.schema("path string, published timestamp").parquet(f"{home}/published")
    except AnalysisException:
        return None
    return runs.agg(F.max_by("path", "published")).first()[0]


def output_path(spark: SparkSession, kind: str, name: str, root: str) -> str | None:
    """The latest complete run of an output table; None before the first."""
    return published(spark, _home(spark, kind, name, root))


def write_table(spark: SparkSession, df: DataFrame, kind: str, name: str, root: str) -> str:
    """Write ``df`` as the current run of an output table; return its folder."""
    path = new_output(spark, kind, name, root)
    df.write.parquet(path)
    publish(spark, path)
    return path


_REPORT_FORMAT_CONF = "spark.retainer.reportFormat"


def write_report(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write a report table as its current run and return it read back.

    Reports are Parquet; with ``spark.retainer.reportFormat=csv`` a CSV copy
    with a header row is written beside it for tools that want text.
    """
    path = write_table(spark, df, "reports", name, root)
    report = spark.read.parquet(path)
    if spark.conf.get(_REPORT_FORMAT_CONF, "parquet").lower() == "csv":
        report.coalesce(1).write.mode("overwrite").option("header", True).csv(path + "_csv")
    return report


def run_concurrently(actions: Iterable[Callable[[], object]], max_jobs: int = 8) -> list:
    """Run independent Spark actions (such as writes of separate tables) as concurrent jobs.

    Each action is submitted from its own thread, so the scheduler can run
    narrow jobs side by side instead of leaving executors idle between them.
    Results come back in the order given; the first failure is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(1, min(max_jobs, len(actions)))) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one computation, each in a new folder of the workspace.

    Writing a table and reading it back cuts the lineage: a lost executor costs
    a reread, not a recomputation. Shuffle files of the write are freed at once,
    not when the driver's garbage is collected.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name
        self._made: list[str] = []

    def written(self, df: DataFrame) -> DataFrame:
        path = f"{workspace_dir(self._spark)}/scratch/{uuid.uuid4().hex}-{self._name}"
        before = self._spark.conf.get(_FREE_SHUFFLES)
        self._spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_FREE_SHUFFLES, before)
        self._made.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_last(self) -> None:
        """Remove all tables that this object wrote, but for the latest one."""
        remove_folders(self._spark, self._made[:-1])
        self._made = self._made[-1:]
