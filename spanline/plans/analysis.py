"""Analyses composed from the daily stages: rest-rule audit, candidates for open
shifts, reserve/demand balance and the fit of preferences to availability windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.periods import (
    add_hours, add_minutes, intersect_begin, intersect_end, seconds_between,
)
from spanline.operators.intervals import coalesce_periods, contain_join


def rest_30_168_audit(rest_pieces: DataFrame, pilots: DataFrame, first_day: dt.date, last_day: dt.date,
                      rules_min_seconds: int = 108000, window_hours: int = 168, split_days: int = 1) -> DataFrame:
    """Every pilot-day of a range checked against the 30-hours-rest-in-168 rule.

    Rest is what was recorded - rest statuses, blank days and layovers - merged per
    pilot, whatever its creation time. A merged rest can only fall inside the 168
    hours ending at day d's end (UTC) for the days from its begin to a week after its
    end, so each rest is expanded over those days only and joined to pilot-days on
    (pilot, day). ``longest_rest_hours`` is the longest rest inside the window, and
    the day complies when it reaches 30 hours.
    """
    rests = coalesce_periods(rest_pieces, ["empl_id"], split_days=split_days)
    lo = F.greatest(F.to_date("begin_ts"), F.lit(first_day))
    hi = F.least(F.to_date(add_hours("end_ts", window_hours)), F.lit(last_day))
    per_day = rests.where(lo <= hi).select("empl_id", "begin_ts", "end_ts", F.explode(F.sequence(lo, hi)).alias("day"))
    day_end = F.to_timestamp(F.date_add("day", 1)).cast("timestamp_ntz")
    win_begin = add_hours(day_end, -window_hours)
    inside = seconds_between(F.greatest("begin_ts", win_begin), F.least("end_ts", day_end)) / F.lit(3600.0)
    per_day = per_day.select("empl_id", "day", inside.alias("hours")).where(F.col("hours") > 0)
    best = per_day.groupBy("empl_id", "day").agg(F.max("hours").alias("longest_rest_hours"))
    days = pilots.select("empl_id").distinct().select(
        "empl_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    out = days.join(best, ["empl_id", "day"], "left")
    longest = F.coalesce(F.col("longest_rest_hours"), F.lit(0.0))
    return out.select("empl_id", "day", longest.alias("longest_rest_hours"),
                      F.when(longest >= rules_min_seconds / 3600.0, 1).otherwise(0).alias("rest_30_168_ok"))


def open_shift_candidates(open_demand: DataFrame, availability: DataFrame) -> DataFrame:
    """Open, unassigned shifts with each available reserve pilot of the same base,
    fleet and seat whose local window contains the shift, ranked by seniority number.

    Windows are stored with an inclusive last minute; the exclusive end adds it back.
    The join key is (base, fleet, seat) plus a day bucket, so a large category is
    spread over days instead of pairing every shift with every pilot in one task.
    """
    shifts = (open_demand.where((F.col("rec_stt") == "O") & (F.col("sc_still_assigned") == 0))
              .select("run_date", "plt_sc_opn_tm_dbms_id", F.col("crew_bs_cd").alias("base"),
                      F.col("crew_fleet_cd").alias("fleet"), F.col("crew_seat_cd").alias("seat"),
                      "sc_beg_dttm", "sc_end_dttm"))
    windows = availability.select(
        F.col("crew_bs_cd").alias("base"), F.col("crew_fleet_cd").alias("fleet"),
        F.col("crew_seat_cd").alias("seat"), "empl_id", "seniority_level", "sc_remaining",
        "_30_168_violation", F.col("start_availability_ldttm").alias("w_begin"),
        F.when(F.minute("end_availability_ldttm") == 59, add_minutes("end_availability_ldttm", 1))
        .otherwise(F.col("end_availability_ldttm")).alias("w_end"))
    pairs = contain_join(windows, shifts, ["base", "fleet", "seat"], ("w_begin", "w_end"),
                         ("sc_beg_dttm", "sc_end_dttm"))
    rank = F.rank().over(Window.partitionBy("plt_sc_opn_tm_dbms_id").orderBy(
        F.col("seniority_level").asc_nulls_last(), "empl_id"))
    return pairs.select("run_date", "plt_sc_opn_tm_dbms_id", "base", "fleet", "seat", "sc_beg_dttm",
                        "sc_end_dttm", "empl_id", "seniority_level", "sc_remaining", "_30_168_violation",
                        rank.alias("seniority_rank"))


def reserve_demand_balance(availability: DataFrame, open_demand: DataFrame) -> DataFrame:
    """Per base, fleet, seat and day: distinct available reserve pilots against open,
    unassigned short-call shifts starting that day (both already keyed by run date).
    Aggregates are computed on each side before the outer join, so the join sees one
    row per group."""
    keys = ["run_date", "crew_bs_cd", "crew_fleet_cd", "crew_seat_cd", "day"]
    supply = (availability.select("run_date", "crew_bs_cd", "crew_fleet_cd", "crew_seat_cd",
                                  F.col("availability_dt").alias("day"), "empl_id")
              .groupBy(*keys).agg(F.countDistinct("empl_id").alias("reserves")))
    demand = (open_demand.where((F.col("rec_stt") == "O") & (F.col("sc_still_assigned") == 0))
              .select("run_date", "crew_bs_cd", "crew_fleet_cd", "crew_seat_cd",
                      F.to_date("sc_beg_dttm").alias("day"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("open_shifts")))
    both = supply.join(demand, keys, "full")
    reserves = F.coalesce(F.col("reserves"), F.lit(0)).cast("long")
    shifts = F.coalesce(F.col("open_shifts"), F.lit(0)).cast("long")
    return both.select(*keys, reserves.alias("reserves"), shifts.alias("open_shifts"),
                       (reserves - shifts).alias("balance"))


def preference_window_match(preferences: DataFrame, availability: DataFrame) -> DataFrame:
    """Each preference with the pilot's availability window(s): overlap in minutes and
    whether the requested time fits inside the window. Pilots reach preferences only
    through availability, so every preference has at least one window."""
    windows = availability.select(
        F.col("empl_id").alias("a_empl_id"), F.col("start_availability_ldttm").alias("w_begin"),
        F.when(F.minute("end_availability_ldttm") == 59, add_minutes("end_availability_ldttm", 1))
        .otherwise(F.col("end_availability_ldttm")).alias("w_end"))
    rows = preferences.join(windows, F.col("empl_id") == F.col("a_empl_id"), "left")
    ob, oe = intersect_begin("sc_beg_ldttm", "w_begin"), intersect_end("sc_end_ldttm", "w_end")
    minutes = F.when(ob < oe, seconds_between(ob, oe) / 60).otherwise(F.lit(0)).cast("long")
    fits = ((F.col("w_begin") <= F.col("sc_beg_ldttm")) & (F.col("sc_end_ldttm") <= F.col("w_end")))
    return rows.select("crew_bid_perd_cd", "empl_id", "availability_dt", "sc_beg_ldttm", "sc_end_ldttm",
                       "pfrn_nb", "pref_type", F.col("w_begin").alias("window_begin"),
                       F.col("w_end").alias("window_end"), minutes.alias("overlap_minutes"),
                       F.when(fits, 1).otherwise(0).alias("fits_window"))


