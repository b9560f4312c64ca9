"""Live reports of problems that users gave up on.

A user gives up a problem at a run of its code that is followed, for an hour, by neither another run nor a
submission. Help can only be offered if the report comes once the hour is over, so each batch also judges the
cases that were still open before it; none waits for the user's next row.

Time is that of the logs: it has come as far as the log that lags behind. Late rows of any age count. One
that disproves an earlier report, or adds to its number of runs, makes the stream correct that report.

Only the last run of a clock hour can be the one where a user gave up, and only rows of that hour and the next
can disprove it. So a table keeps one row per user, problem and hour with activity, and a batch judges only the
users and problems that it has rows of or that had an open case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainer.streaming.logs import ChangeTable, MergedTable, read_log_stream, run_to_end, state_dir

_HOUR = 3_600_000_000
_PAIR = ["user_id", "problem_id"]
_NOT_BEGUN = -(1 << 62)


def _all_ids(name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(name)))


_FOLDS = {"run_ids": _all_ids, "first_run": F.min, "last_run": F.max, "first_submit": F.min, "last_submit": F.max}


def summed_by_hour(attempts: DataFrame) -> DataFrame:
    """Rows ``(id, user_id, problem_id, is_run, at)`` as one per user, problem and clock hour; ``at`` in microseconds.

    The ids of runs are kept, so that a run delivered again, in whatever batch, counts once.
    """
    run, submit = F.when(F.col("is_run"), F.col("at")), F.when(~F.col("is_run"), F.col("at"))
    return attempts.groupBy(*_PAIR, (F.col("at") - F.pmod("at", F.lit(_HOUR))).alias("hour")).agg(
        F.collect_set(F.when(F.col("is_run"), F.col("id"))).alias("run_ids"),
        F.min(run).alias("first_run"),
        F.max(run).alias("last_run"),
        F.min(submit).alias("first_submit"),
        F.max(submit).alias("last_submit"),
    )


def reached(hours: DataFrame) -> int:
    """The time that both logs have come to."""
    latest = tuple(hours.agg(F.max("last_run"), F.max("last_submit")).first())
    return _NOT_BEGUN if None in latest else min(latest)


def given_up(hours: DataFrame, until: int) -> DataFrame:
    """The runs after which an hour without another run or a submission was over before ``until``.

    ``hours`` holds all hours of its users and problems. ``runs`` is their number up to the run given.
    """
    in_order = Window.partitionBy(*_PAIR).orderBy("hour")
    over = F.col("last_run") + _HOUR
    judged = hours.withColumn("runs", F.sum(F.size("run_ids")).over(in_order)).withColumn(
        "next", F.lead(F.least("first_run", "first_submit")).over(in_order)
    )
    followed = F.coalesce(F.col("last_submit") >= F.col("last_run"), F.lit(False)) | F.coalesce(F.col("next") <= over, F.lit(False))
    return judged.where((over < until) & ~followed).select(*_PAIR, F.col("last_run").alias("given_up_at"), "runs")


class GivenUpReports:
    """Reports each case once, in the batch in which its hour is over; null ``runs`` take an earlier report back."""

    def __init__(self, spark: SparkSession, home: str):
        self.reports = ChangeTable(spark, f"{home}/reports")
        self.hours = MergedTable(spark, f"{home}/hours", [*_PAIR, "hour"], _FOLDS)

    def write(self, attempts: DataFrame, batch_id: int) -> None:
        self.hours.write(summed_by_hour(attempts), batch_id)
        new = self.hours.read().where(F.col("batch_id") == batch_id).drop("batch_id")
        if batch_id == 0:
            self.reports.write(given_up(new, reached(new)), batch_id)
            return
        before = self.hours.before(batch_id)
        until = reached(before)
        still_open = before.where(F.col("last_run") + _HOUR >= until)
        judged = new.select(*_PAIR).union(still_open.select(*_PAIR)).distinct()
        hours = self.hours.folded(before.join(judged, _PAIR, "left_semi").unionByName(new))
        found = given_up(hours, max(until, reached(before.unionByName(new))))
        made = latest_reports(self.reports.read().where(F.col("batch_id") < batch_id)).join(judged, _PAIR, "left_semi")
        both = found.join(made.withColumnRenamed("runs", "reported"), [*_PAIR, "given_up_at"], "full")
        self.reports.write(both.where(~F.col("runs").eqNullSafe(F.col("reported"))).drop("reported"), batch_id)


def attempts_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(id, user_id, problem_id, is_run, at)`` rows of a log; ``at`` in microseconds."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', created_at)")
    log = read_log_stream(spark, root, name, max_files_per_trigger)
    return log.select("id", *_PAIR, F.lit(name == "coderun").alias("is_run"), micros.alias("at"))


def maintain_given_up_problems(spark: SparkSession, root: str, home: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report what was given up in the rows that arrived since the last run; return all reports that stand.

    Each batch writes its new reports and corrections to a folder of its own under ``home``, which a restart
    writes anew, so none is made twice.
    """
    found = GivenUpReports(spark, home)
    attempts = attempts_stream(spark, root, "coderun", max_files_per_trigger).unionByName(
        attempts_stream(spark, root, "codesubmit", max_files_per_trigger)
    )
    run_to_end(attempts.writeStream.foreachBatch(found.write), f"{home}/checkpoint")
    return standing_reports(found.reports)


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest word on each case, without those taken back."""
    return reports.groupBy(*_PAIR, "given_up_at").agg(F.max_by("runs", "batch_id").alias("runs")).where("runs is not null")


def standing_reports(reports: ChangeTable) -> DataFrame:
    at = F.expr("timestampadd(MICROSECOND, given_up_at, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return latest_reports(reports.read()).select(*_PAIR, at.alias("given_up_at"), "runs")


def streaming_given_up_problems(spark: SparkSession, root: str) -> DataFrame:
    return maintain_given_up_problems(spark, root, state_dir(spark, root, "given_up_problems"))
