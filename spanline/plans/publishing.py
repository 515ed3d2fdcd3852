"""The daily run and the multi-date backfill: stages, enrichment, histories, feeds, reports.

Every date is published on its own: its history partitions are replaced, its feeds
and reports go under a folder named for its target day, and a completion marker is
written last. A stopped backfill resumes from the markers; because each date's
writes are idempotent replacements, the final outputs equal an uninterrupted run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.frames import stack_runs
from spanline.plans.daily import DailyRun
from spanline.plans.rules import Rules
from spanline.sources import publish
from spanline.sources.tables import CrewTables

# Display labels of the availability report, in column order.
AVAILABILITY_LABELS = (
    "Data As Of", "Bid Perd Cd", "Empl ID", "Empl Role", "Seat", "Base", "Fleet", "Seniority",
    "Available Date", "Start Availability (Lcl)", "End Availability (Lcl)", "Start Availability SC (Lcl)",
    "End Availability SC (Lcl)", "Availability Length", "SC Scheduled", "Expire Count", "30/168 Violation",
    "Last Update (GMT)", "Max SC Allowed", "Pick Up Limit", "Guarantee Due", "SC Remaining",
)
# Display labels of the preferences report, in column order.
PREFERENCE_LABELS = (
    "Crew Bid Perd Cd", "Empl ID", "Availability Date", "Empl Role", "Seat", "Base", "Fleet",
    "Start Availability", "End Availability", "Preference Number", "If Needed", "Expire Count", "Last Update",
)
# Display labels of the open-demand report, in column order.
OPEN_DEMAND_LABELS = (
    "Run Date", "plt_sc_opn_tm_dbms_id", "plt_sc_opn_tm_dbms_gdttm", "dbms_int_sq_nb", "rec_stt", "Empl Role",
    "Seat", "Base", "Fleet", "sc_beg_dttm", "sc_end_dttm", "trgtd_dys_avbl", "invs_dys_avbl", "pri", "frms_ind",
    "dbms_crtn_dttm", "dbms_crtn_usr_id", "empl_id", "empl_dys_avbl", "awd_dttm", "awd_usr_id", "snty_insrt",
    "pfrn_nb", "pfrn_ind", "prcdg_rst_mnt_ct", "dy_aftr_off_dy", "hst_typ", "crtn_gdttm", "lst_updt_gdttm",
    "sc_still_assigned",
)


@dataclasses.dataclass(frozen=True)
class Output:
    """One published result: its history table, CSV feed and JSON report names, and the
    order of its rows in both."""
    key: str
    history: str
    feed: str
    report: str
    title: str
    labels: tuple[str, ...]
    order: tuple[str, ...]
    renames: tuple[tuple[str, str], ...] = ()
    drops: tuple[str, ...] = ()


AVAILABILITY = Output("availability", "sc_availability_hist", "pilot-reserves/reserve-availability.csv",
                      "sc_availability.json", "Short Call Availability", AVAILABILITY_LABELS,
                      ("crew_bs_cd", "crew_fleet_cd", "crew_seat_cd", "empl_id", "start_availability_ldttm"),
                      renames=(("_30_168_violation", "violation_30_168"),),
                      drops=("expire_cnt", "grte_due_min_ct", "sc_remaining"))
PREFERENCES = Output("preferences", "sc_preferences_hist", "pilot-preferences/reserve-preference.csv",
                     "sc_preferences.json", "Short Call Preferences", PREFERENCE_LABELS,
                     ("crew_bid_perd_cd", "empl_id", "availability_dt", "pfrn_nb"))
OPEN_DEMAND = Output("open_demand", "sc_opn_tm_hist", "early-posted-demand/sc-opn-tm.csv",
                     "sc_opn_tm.json", "Short Call Open Time", OPEN_DEMAND_LABELS,
                     ("plt_sc_opn_tm_dbms_gdttm", "plt_sc_opn_tm_dbms_id"))
OUTPUTS = (AVAILABILITY, PREFERENCES, OPEN_DEMAND)


def day_result(run: DailyRun, key: str) -> DataFrame:
    """One result of a run date keyed by ``run_date`` (first column); only the stages
    that result needs are built."""
    df = {AVAILABILITY.key: lambda: run.availability_quota, PREFERENCES.key: lambda: run.shift_preferences,
          OPEN_DEMAND.key: lambda: run.open_demand}[key]()
    if "run_date" in df.columns:
        return df
    return df.select(F.lit(run.rules.run_date).alias("run_date"), *df.columns)


def day_results(run: DailyRun) -> dict[str, DataFrame]:
    """The three results of one run date, each keyed by ``run_date``."""
    return {o.key: day_result(run, o.key) for o in OUTPUTS}


def history_path(out_dir: str, output: Output) -> str:
    return f"{out_dir.rstrip('/')}/history/{output.history}"


def feed_folder(out_dir: str, target_day: dt.date) -> str:
    return f"{out_dir.rstrip('/')}/feeds/{target_day.isoformat()}"


def report_folder(out_dir: str, target_day: dt.date) -> str:
    return f"{out_dir.rstrip('/')}/reports/{target_day.isoformat()}"


def load_history(spark: SparkSession, out_dir: str, output: Output, results: DataFrame,
                 run_dates: Sequence[dt.date]) -> DataFrame:
    return publish.history_load(spark, results, history_path(out_dir, output), "run_date", run_dates)


def write_feed(spark: SparkSession, out_dir: str, output: Output, rows: DataFrame, target_day: dt.date,
               keep_run_date: bool) -> DataFrame:
    body = rows if keep_run_date else rows.drop("run_date")
    frame = publish.feed_frame(body.orderBy(*output.order), dict(output.renames), output.drops)
    return publish.csv_feed(spark, frame, feed_folder(out_dir, target_day), output.feed)


def write_report(spark: SparkSession, out_dir: str, output: Output, rows: DataFrame, target_day: dt.date,
                 keep_run_date: bool) -> DataFrame:
    body = rows if keep_run_date else rows.drop("run_date")
    return publish.json_report(spark, body.orderBy(*output.order), report_folder(out_dir, target_day), output.report,
                               output.title, output.labels, dt.datetime.now(dt.UTC))


def publish_day(spark: SparkSession, run: DailyRun, out_dir: str) -> dict[str, DataFrame]:
    """Load the three histories for the run date, then write its feeds and reports
    from the loaded history (read back, so the stages are not recomputed)."""
    rules = run.rules
    loaded: dict[str, DataFrame] = {}
    for output, rows in zip(OUTPUTS, day_results(run).values()):
        hist = load_history(spark, out_dir, output, rows, [rules.run_date])
        keep = output is OPEN_DEMAND
        write_feed(spark, out_dir, output, hist, rules.target_day, keep)
        write_report(spark, out_dir, output, hist, rules.target_day, keep)
        loaded[output.key] = hist
    return loaded


def run_daily(spark: SparkSession, base_dir: str, out_dir: str, rules: Rules) -> dict[str, DataFrame]:
    """The daily entry point for one run date: quarantine unusable status rows into a
    side table, build the stages from the clean rows, publish, and let the stages go."""
    quarantine = f"{out_dir.rstrip('/')}/quarantine/status/run_date={rules.run_date.isoformat()}"
    run = DailyRun(spark, CrewTables(spark, base_dir), rules, materialize=True, quarantine_path=quarantine)
    published = publish_day(spark, run, out_dir)
    run.discard_stages()
    return published


class BackfillStopped(RuntimeError):
    """Raised when a backfill is asked to stop after a number of dates."""


def _progress_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_progress"


def completed_dates(spark: SparkSession, out_dir: str) -> set[dt.date]:
    try:
        marks = spark.read.parquet(_progress_path(out_dir))
    except AnalysisException:
        return set()
    return {r[0] for r in marks.select("run_date").distinct().collect()}


def _mark_done(spark: SparkSession, out_dir: str, day: dt.date, finished_at: dt.datetime) -> None:
    mark = spark.createDataFrame([(day, finished_at)], "run_date date, finished_at timestamp_ntz")
    mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
        _progress_path(out_dir))


def backfill(spark: SparkSession, base_dir: str, out_dir: str, run_dates: Sequence[dt.date], rules: Rules,
             stop_after: int | None = None) -> dict[str, DataFrame]:
    """Run and publish each run date not yet completed, then return the three histories
    stacked over ``run_dates``. ``stop_after`` stops the run after that many newly
    completed dates (used to exercise a restart)."""
    done = completed_dates(spark, out_dir)
    newly = 0
    for day in sorted(set(run_dates)):
        if day in done:
            continue
        run_daily(spark, base_dir, out_dir, rules.for_date(day))
        _mark_done(spark, out_dir, day, rules.stamp)
        newly += 1
        if stop_after is not None and newly >= stop_after:
            raise BackfillStopped(f"stopped after {newly} date(s)")
    return stacked_histories(spark, out_dir, run_dates)


def stacked_results(histories: dict[str, DataFrame]) -> DataFrame:
    """All results in one table keyed by ``run_date`` and ``result``; columns that a result
    lacks are null."""
    return stack_runs([df.select("run_date", F.lit(key).alias("result"), *[c for c in df.columns if c != "run_date"])
                       for key, df in histories.items()])


def stacked_histories(spark: SparkSession, out_dir: str, run_dates: Sequence[dt.date]) -> dict[str, DataFrame]:
    out = {}
    for output in OUTPUTS:
        hist = spark.read.parquet(history_path(out_dir, output))
        hist = hist.select("run_date", *[c for c in hist.columns if c != "run_date"])
        out[output.key] = hist.where(F.col("run_date").isin(sorted(set(run_dates))))
    return out
