"""When reserve pilots can take a short call in the coming weeks, and why some can't tomorrow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.codes import RESERVE_CODE, base_zones
from spanline.functions.periods import intersect_begin, intersect_end, overlaps, seconds_between, to_local
from spanline.operators.intervals import coalesce_periods, overlap_join, period_gaps
from spanline.plans.availability import CATEGORY_KEYS
from spanline.plans.rules import Rules

#: Why a reserve pilot is or isn't available, in the order in which the reasons are looked at.
REASONS = ("available", "no_employee", "unknown_base", "no_window", "too_short", "rest_rule")


def assignable_windows(spark: SparkSession, protected: DataFrame, prospective_rest: DataFrame, rules: Rules) -> DataFrame:
    """All periods in which a reserve pilot has free time within reserve time, in UTC and in the base's zone.

    A window breaks the rest rule when no cover that overlaps the free time lasts until the window's end.
    Covers are looked up once per free period: of those that overlap it, the latest end decides.
    """
    reserve_row = F.col("atvy_stt_cd") == RESERVE_CODE
    free = period_gaps(protected.where(~reserve_row), CATEGORY_KEYS, **rules.scan)
    free = free.select("empl_id", F.col("begin_ts").alias("free_begin"), F.col("end_ts").alias("free_end")).distinct()
    free = free.withColumn("free_id", F.struct("empl_id", "free_begin", "free_end"))
    cover = coalesce_periods(prospective_rest.where("cover_begin_ts is not null").select(
        "empl_id", F.col("cover_begin_ts").alias("begin_ts"), F.col("cover_end_ts").alias("end_ts")), ["empl_id"], **rules.scan)
    cover = cover.select("empl_id", F.col("begin_ts").alias("cover_begin"), F.col("end_ts").alias("cover_end"))
    covered = overlap_join(free, cover, ["empl_id"], ("free_begin", "free_end"), ("cover_begin", "cover_end"), "left", "free_id", rules.join_days)
    free = covered.groupBy("empl_id", "free_begin", "free_end").agg(F.max("cover_end").alias("cover_end"))

    reserve = coalesce_periods(protected.where(reserve_row), CATEGORY_KEYS, **rules.scan)
    reserve = reserve.withColumnsRenamed({"begin_ts": "reserve_begin", "end_ts": "reserve_end"})
    rows = overlap_join(reserve, free, ["empl_id"], ("reserve_begin", "reserve_end"), ("free_begin", "free_end"), bucket_days=rules.join_days)
    rows = rows.select("base", "fleet", "seat", "empl_id", intersect_begin("reserve_begin", "free_begin").alias("begin_ts"),
                       intersect_end("reserve_end", "free_end").alias("end_ts"), "cover_end")
    zones = base_zones(spark).withColumnRenamed("base", "zone_base")
    breaks = F.when(F.col("cover_end") >= F.col("end_ts"), 0).otherwise(1)
    return rows.join(zones, F.upper("base") == F.col("zone_base")).select(
        "base", "fleet", "seat", "empl_id", "begin_ts", "end_ts", to_local("begin_ts", F.col("tz")).alias("begin_ldttm"),
        to_local("end_ts", F.col("tz")).alias("end_ldttm"), breaks.alias("violation_30_168")).distinct()


def availability_reasons(spark: SparkSession, full_schedule: DataFrame, protected: DataFrame, windows: DataFrame,
                         availability: DataFrame, employee: DataFrame, rules: Rules) -> DataFrame:
    """For every pilot on reserve in the 24 hours from the horizon on, why the pilot is or isn't available tomorrow.

    Each condition becomes a flag per pilot, and the first that fails is the reason. ``blocked_by`` lists
    the codes of other items, with their buffers, that take up time in those hours.
    """
    begin, end = (F.lit(t).cast("timestamp_ntz") for t in (rules.horizon, rules.horizon + dt.timedelta(days=1)))
    near = overlaps("begin_ts", "end_ts", begin, end)
    zones = base_zones(spark).withColumnRenamed("base", "zone_base")
    on_reserve = (full_schedule.where((F.col("atvy_stt_cd") == RESERVE_CODE) & near)
                  .join(zones, F.upper("base") == F.col("zone_base"), "left")
                  .groupBy("empl_id").agg(F.count("tz").alias("bases")))
    tomorrow = windows.where(F.to_date("begin_ldttm") == F.lit(rules.target_day)).groupBy("empl_id").agg(
        F.max(seconds_between("begin_ts", "end_ts")).alias("longest"))
    blocked = protected.where((F.col("atvy_stt_cd") != RESERVE_CODE) & near).groupBy("empl_id").agg(
        F.array_sort(F.collect_set("atvy_stt_cd")).alias("blocked_by"))
    rows = (on_reserve.join(availability.select("empl_id", F.lit(True).alias("listed")).distinct(), "empl_id", "left")
            .join(employee.select("empl_id", F.lit(True).alias("employed")).distinct(), "empl_id", "left")
            .join(tomorrow, "empl_id", "left").join(blocked, "empl_id", "left"))
    holds = (F.col("listed"), F.col("employed").isNull(), F.col("bases") == 0, F.col("longest").isNull(), F.col("longest") < rules.min_window_seconds)
    reason = F.coalesce(*[F.when(condition, name) for condition, name in zip(holds, REASONS)], F.lit(REASONS[-1]))
    return rows.select("empl_id", reason.alias("reason"), F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"))
