"""Tomorrow's assignable short-call window per reserve pilot, and its quota enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.functions.codes import RESERVE_CODE, SHORT_CALL_CODE, base_zones
from spanline.functions.periods import (
    add_minutes, end_inclusive, intersect_begin, intersect_end, overlaps, seconds_between, to_local,
)
from spanline.operators.intervals import coalesce_periods, condense_outside, period_gaps
from spanline.plans.rules import Rules
from spanline.plans.statuses import bid_periods_holding

CATEGORY_KEYS = ["base", "fleet", "seat", "empl_id"]

AVAILABILITY_COLUMNS = [
    "data_as_of", "crew_bid_perd_cd", "empl_id", "empl_role_cd", "crew_seat_cd", "crew_bs_cd",
    "crew_fleet_cd", "seniority_level", "availability_dt", "start_availability_ldttm",
    "end_availability_ldttm", "start_availability_sc_ldttm", "end_availability_sc_ldttm",
    "availability_length", "max_sc_allowed", "sc_scheduled", "expire_cnt", "_30_168_violation",
    "last_updt_gdttm",
]

QUOTA_COLUMNS = [
    "data_as_of", "crew_bid_perd_cd", "empl_id", "empl_role_cd", "crew_seat_cd", "crew_bs_cd",
    "crew_fleet_cd", "seniority_level", "availability_dt", "start_availability_ldttm",
    "end_availability_ldttm", "start_availability_sc_ldttm", "end_availability_sc_ldttm",
    "availability_length", "sc_scheduled", "expire_cnt", "_30_168_violation", "last_updt_gdttm",
    "max_sc_alwd_ct", "max_pick_up_tm_min_ct", "grte_due_min_ct", "sc_remaining",
]

DEFAULT_MAX_SC = 6  # placeholder cap before the monthly quota replaces it


def short_call_summary(protected: DataFrame, bid_period: DataFrame, rules: Rules) -> DataFrame:
    """Per pilot, short-call rows in the bid period holding tomorrow: count, latest
    begin and latest end (each maximum taken on its own)."""
    bids = bid_periods_holding(bid_period, rules.target_day, rules.role).select("crew_bid_perd_cd")
    return (protected.where(F.col("atvy_stt_cd") == SHORT_CALL_CODE)
            .join(F.broadcast(bids), "crew_bid_perd_cd", "left_semi")
            .groupBy("empl_id")
            .agg(F.count(F.lit(1)).alias("sc_count"), F.max("begin_ts").alias("sc_begin_ts"),
                 F.max("end_ts").alias("sc_end_ts")))


def reserve_availability(spark: SparkSession, protected: DataFrame, prospective_rest: DataFrame,
                         bid_period: DataFrame, employee: DataFrame, rules: Rules) -> DataFrame:
    """Tomorrow's assignable window per reserve pilot.

    Free time is the gaps between protected non-reserve items; it is intersected with
    merged reserve (LC) time. A window must start on the target day in the base's own
    zone, last at least 18 h, and the earliest-ending, least-violating window per
    pilot is kept. The rest-rule flag is 1 when no prospective-rest cover overlapping
    the free time reaches the window's end.

    Periods that cannot touch the target day in any zone are left out before the joins,
    so a pilot's whole timeline is never paired with itself.
    """
    t = F.lit(rules.as_of).cast("timestamp_ntz")
    horizon = F.lit(rules.horizon).cast("timestamp_ntz")
    day = dt.datetime.combine(rules.target_day, dt.time())
    earliest = F.lit(day - dt.timedelta(days=1)).cast("timestamp_ntz")
    latest = F.lit(day + dt.timedelta(days=2)).cast("timestamp_ntz")
    busy = condense_outside(protected.where(F.col("atvy_stt_cd") != RESERVE_CODE), CATEGORY_KEYS, earliest, latest)
    # Few periods are left of each pilot, so they are read once and not split by day.
    free = period_gaps(busy, CATEGORY_KEYS, split_days=None).select(
        F.col("empl_id").alias("n_empl_id"), F.col("begin_ts").alias("n_begin"),
        F.col("end_ts").alias("n_end")).where(overlaps("n_begin", "n_end", earliest, latest))
    reserve = coalesce_periods(protected.where(F.col("atvy_stt_cd") == RESERVE_CODE), CATEGORY_KEYS,
                               **rules.scan).select(
        "base", "fleet", "seat", "empl_id", F.col("begin_ts").alias("l_begin"),
        F.col("end_ts").alias("l_end")).where(overlaps("l_begin", "l_end", earliest, latest))
    cover = coalesce_periods(
        prospective_rest.where(F.col("cover_end_ts") > earliest).select(
            "empl_id", F.col("cover_begin_ts").alias("begin_ts"), F.col("cover_end_ts").alias("end_ts")),
        ["empl_id"], **rules.scan).select(
        F.col("empl_id").alias("r_empl_id"), F.col("begin_ts").alias("r_begin"),
        F.col("end_ts").alias("r_end"))
    sc = short_call_summary(protected, bid_period, rules).withColumnRenamed("empl_id", "s_empl_id")
    bids = bid_periods_holding(bid_period, rules.target_day, rules.role).select("crew_bid_perd_cd")

    rows = (free.join(reserve, (F.col("n_empl_id") == F.col("empl_id"))
                      & overlaps("n_begin", "n_end", "l_begin", "l_end"))
            .join(base_zones(spark), "base")
            .crossJoin(F.broadcast(bids))
            .join(sc, F.col("empl_id") == F.col("s_empl_id"), "left")
            .join(cover, (F.col("n_empl_id") == F.col("r_empl_id"))
                  & overlaps("n_begin", "n_end", "r_begin", "r_end"), "left"))
    p_begin, p_end = intersect_begin("n_begin", "l_begin"), intersect_end("n_end", "l_end")
    rows = rows.select("*", p_begin.alias("p_begin"), p_end.alias("p_end"))
    local_begin, local_end = to_local("p_begin", F.col("tz")), to_local("p_end", F.col("tz"))
    first_day = F.to_date(to_local(F.greatest(F.col("p_begin"), horizon), F.col("tz")))
    last_day = F.to_date(add_minutes(local_end, -1))
    tomorrow = F.date_add(F.to_date(to_local(t, F.col("tz"))), 1)
    rows = (rows.select("*", local_begin.alias("p_begin_l"), local_end.alias("p_end_l"),
                        first_day.alias("first_day"), last_day.alias("last_day"),
                        tomorrow.alias("tomorrow"))
            .where((F.col("first_day") <= F.date_add("tomorrow", 1)) & (F.col("last_day") >= F.col("tomorrow"))))
    rows = rows.join(employee.select("empl_id", "empl_adjd_snty_dt", "empl_hre_dt"), "empl_id")
    rows = rows.where((F.col("first_day") == F.col("tomorrow"))
                      & (seconds_between("p_begin", "p_end") >= rules.min_window_seconds))
    violation = F.when(F.col("r_end").isNull() | (F.col("r_end") < F.col("p_end")), 1).otherwise(0)
    rows = rows.withColumn("_30_168_violation", violation)
    per_pilot = Window.partitionBy("empl_id")
    rows = (rows.withColumn("_min_end", F.min("p_end").over(per_pilot))
            .withColumn("_min_flag", F.min("_30_168_violation").over(per_pilot))
            .where((F.col("p_end") == F.col("_min_end")) & (F.col("_30_168_violation") == F.col("_min_flag"))))
    out = rows.select(
        F.lit(rules.as_of_label).alias("data_as_of"),
        "crew_bid_perd_cd", "empl_id", F.lit(rules.role).alias("empl_role_cd"),
        F.col("seat").alias("crew_seat_cd"), F.col("base").alias("crew_bs_cd"),
        F.col("fleet").alias("crew_fleet_cd"),
        F.datediff(F.to_date("p_begin"), F.coalesce("empl_adjd_snty_dt", "empl_hre_dt")).alias("seniority_level"),
        F.col("first_day").alias("availability_dt"),
        F.col("p_begin_l").alias("start_availability_ldttm"),
        end_inclusive("p_end_l").alias("end_availability_ldttm"),
        to_local("sc_begin_ts", F.col("tz")).alias("start_availability_sc_ldttm"),
        end_inclusive(to_local("sc_end_ts", F.col("tz"))).alias("end_availability_sc_ldttm"),
        F.greatest(F.lit(1), F.datediff(F.to_date("p_end_l"), F.col("first_day"))).alias("availability_length"),
        F.lit(DEFAULT_MAX_SC).alias("max_sc_allowed"),
        F.coalesce(F.col("sc_count"), F.lit(0)).cast("long").alias("sc_scheduled"),
        F.lit(None).cast("int").alias("expire_cnt"),
        "_30_168_violation",
        F.lit(rules.stamp).cast("timestamp_ntz").alias("last_updt_gdttm"))
    return out.distinct()


def availability_quota(availability: DataFrame, quota_seniority: DataFrame) -> DataFrame:
    """Replace the placeholder cap and counts with the monthly quota, used and
    remaining short calls, pick-up limit, guarantee and seniority number.

    A pilot without a quota or seniority row keeps its window with zero counts and a
    null seniority; several seniority rows give several rows (then deduplicated).
    """
    q = quota_seniority.select(
        F.col("crew_bid_perd_cd").alias("q_bid"), F.col("empnbr").alias("q_empl_id"),
        "mthly_sc_ct", "max_sc_alwd_ct", "max_pick_up_tm_min_ct", "empl_snty_nb", "grte_due_min_ct")
    rows = availability.drop("max_sc_allowed").join(
        q, (F.col("crew_bid_perd_cd") == F.col("q_bid")) & (F.col("empl_id") == F.col("q_empl_id")), "left")
    used = F.coalesce(F.col("mthly_sc_ct"), F.lit(0)).cast("long")
    cap = F.coalesce(F.col("max_sc_alwd_ct"), F.lit(0)).cast("long")
    rows = rows.select(
        *[c for c in availability.columns if c not in ("max_sc_allowed", "sc_scheduled", "seniority_level")],
        F.col("empl_snty_nb").cast("int").alias("seniority_level"), used.alias("sc_scheduled"),
        cap.alias("max_sc_alwd_ct"), "max_pick_up_tm_min_ct", "grte_due_min_ct",
        (cap - used).alias("sc_remaining"))
    return rows.select(*QUOTA_COLUMNS).distinct()
