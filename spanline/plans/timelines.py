"""Analytics over the per-pilot status timeline built from usable statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import RESERVE_CODE, SHORT_CALL_CODE
from spanline.functions.periods import intersect_begin, intersect_end, seconds_between
from spanline.operators.intervals import (
    coalesce_periods, contain_join, drop_contained, overlap_join, overlapping_pair_counts, period_gaps,
)
from spanline.plans.statuses import (
    CATEGORY_ON_DAY_CTE, CLEAN_STATUSES_CTE, TARGET_DAY_SQL, bid_periods_holding, islands_sql,
)

def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def status_coalesce(usable: DataFrame, split_days: int = 1) -> DataFrame:
    return coalesce_periods(usable, ["empl_id", "atvy_stt_cd"], split_days=split_days)


def status_gaps(usable: DataFrame, split_days: int = 1) -> DataFrame:
    gaps = period_gaps(usable, ["empl_id"], split_days=split_days)
    return gaps.withColumn("gap_seconds", seconds_between("begin_ts", "end_ts"))


def maximal_periods(usable: DataFrame, split_days: int = 1) -> DataFrame:
    return drop_contained(usable, ["empl_id"], split_days=split_days)


def status_overlap_pair_counts(usable: DataFrame, split_days: int = 1) -> DataFrame:
    return overlapping_pair_counts(usable, "empl_id", split_days=split_days)


def requests_overlapping_reserve(sc_request: DataFrame, usable: DataFrame, join_days: int = 1) -> DataFrame:
    """Each request with the requester's reserve statuses it overlaps in local time
    (strictly); a request with no match appears once with nulls."""
    reqs = sc_request.select("plt_sc_req_dbms_id", "empl_id", "sc_beg_dttm", "sc_end_dttm")
    lc = usable.where(F.col("atvy_stt_cd") == RESERVE_CODE).select(
        "empl_id", "empl_atvy_stt_id", "begin_ldttm", "end_ldttm")
    pairs = overlap_join(reqs, lc, ["empl_id"], ("sc_beg_dttm", "sc_end_dttm"), ("begin_ldttm", "end_ldttm"),
                         how="left", left_id="plt_sc_req_dbms_id", bucket_days=join_days)
    matched = F.col("empl_atvy_stt_id").isNotNull()
    return pairs.select(
        "plt_sc_req_dbms_id", "empl_atvy_stt_id",
        F.when(matched, intersect_begin("sc_beg_dttm", "begin_ldttm")).alias("overlap_begin"),
        F.when(matched, intersect_end("sc_end_dttm", "end_ldttm")).alias("overlap_end"))


def shifts_within_reserve(open_shift: DataFrame, usable: DataFrame, join_days: int = 1) -> DataFrame:
    """Awarded shifts with the awardee's reserve statuses containing them in local time."""
    shifts = open_shift.where(F.col("empl_id").isNotNull()).select(
        "plt_sc_opn_tm_dbms_id", "empl_id", "sc_beg_dttm", "sc_end_dttm")
    lc = usable.where(F.col("atvy_stt_cd") == RESERVE_CODE).select(
        "empl_id", "empl_atvy_stt_id", "begin_ldttm", "end_ldttm")
    pairs = contain_join(lc, shifts, ["empl_id"], ("begin_ldttm", "end_ldttm"), ("sc_beg_dttm", "sc_end_dttm"),
                         bucket_days=join_days)
    return pairs.select("plt_sc_opn_tm_dbms_id", "empl_atvy_stt_id", "empl_id")


def sc_summary_in_bid_period(clean: DataFrame, bid_period: DataFrame, day: dt.date) -> DataFrame:
    """Per pilot, short-call statuses in the bid period holding ``day``: count, latest
    begin and latest end (independent maxima). Partial aggregation keeps a hot pilot
    from reaching one reducer with all its rows."""
    bids = bid_periods_holding(bid_period, day).select("crew_bid_perd_cd")
    return (clean.where(F.col("atvy_stt_cd") == SHORT_CALL_CODE)
            .join(F.broadcast(bids), "crew_bid_perd_cd", "left_semi")
            .groupBy("empl_id")
            .agg(F.count(F.lit(1)).alias("sc_count"), F.max("begin_ts").alias("latest_begin"),
                 F.max("end_ts").alias("latest_end")))


def hourly_reserve_headcount(usable: DataFrame, categories: DataFrame, month_start: dt.date,
                             split_days: int = 1) -> DataFrame:
    """Distinct reserve pilots per base for every hour of a month.

    A pilot's reserve periods are widened to whole hours and then merged. So each hour of
    a pilot comes from one period only, and hours are counted without listing pilots.
    """
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    m0 = F.lit(dt.datetime(month_start.year, month_start.month, 1)).cast("timestamp_ntz")
    m1 = F.lit(dt.datetime(nxt.year, nxt.month, 1)).cast("timestamp_ntz")
    lc = usable.where((F.col("atvy_stt_cd") == RESERVE_CODE) & (F.col("begin_ts") < F.col("end_ts")) & (F.col("begin_ts") < m1) & (F.col("end_ts") > m0))
    first = F.date_trunc("hour", F.greatest("begin_ts", m0)).cast("timestamp_ntz")
    last = F.date_trunc("hour", F.least("end_ts", m1) - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    whole = lc.select("empl_id", first.alias("begin_ts"), (last + _one_hour()).alias("end_ts"))
    held = coalesce_periods(whole, ["empl_id"], split_days=split_days)
    held = held.join(categories.select("empl_id", "base").distinct(), "empl_id", "left")
    hours = held.select("base", F.explode(F.sequence(F.col("begin_ts"), F.col("end_ts") - _one_hour(), _one_hour())).alias("hour_ts"))
    return hours.groupBy("hour_ts", "base").agg(F.count(F.lit(1)).alias("pilots"))


def approx_distinct_pilots_per_day(usable: DataFrame, split_days: int = 1) -> DataFrame:
    """Distinct pilots with a status on each UTC day, within 2% of the exact count.

    Periods are merged per pilot before being expanded into days. The count is taken
    from distinct (day, pilot) pairs, deduplicated map-side before the shuffle: their
    number is bounded by days x pilots, and a HyperLogLog sketch at a practical
    precision misses small daily counts by more than the 2% allowed.
    """
    merged = coalesce_periods(usable, ["empl_id"], split_days=split_days)
    last = F.to_date(merged.end_ts - F.expr("INTERVAL 1 MICROSECOND"))
    days = merged.select("empl_id", F.explode(F.sequence(F.to_date("begin_ts"), last)).alias("day"))
    return (days.distinct().groupBy("day")
            .agg(F.count(F.lit(1)).cast("double").alias("approx_pilots")))


def approx_status_duration_quantiles(usable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per code: rows and approximate 50th, 90th and 99th percentile duration in hours.
    ``percentile_approx`` is a mergeable sketch, so a dominant code is no hot spot."""
    hours = seconds_between("begin_ts", "end_ts") / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (usable.groupBy("atvy_stt_cd")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("atvy_stt_cd", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters. Where the jobs use a sweep or
# a bucketed join, the SQL states the plain definition (self-joins, NOT EXISTS).
# ---------------------------------------------------------------------------

STATUS_COALESCE_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, {islands_sql("empl_id, atvy_stt_cd")}
SELECT * FROM merged
"""

STATUS_GAPS_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, {islands_sql("empl_id")},
g AS (SELECT empl_id, end_ts AS begin_ts, lead(begin_ts) OVER (PARTITION BY empl_id ORDER BY begin_ts) AS end_ts
      FROM merged)
SELECT empl_id, begin_ts, end_ts, CAST(epoch(end_ts) - epoch(begin_ts) AS BIGINT) AS gap_seconds
FROM g WHERE end_ts IS NOT NULL
"""

MAXIMAL_PERIODS_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, p AS (SELECT DISTINCT empl_id, begin_ts, end_ts FROM usable)
SELECT * FROM p a WHERE NOT EXISTS (
  SELECT 1 FROM p b WHERE b.empl_id = a.empl_id AND (b.begin_ts <> a.begin_ts OR b.end_ts <> a.end_ts)
    AND b.begin_ts <= a.begin_ts AND a.end_ts <= b.end_ts)
"""

STATUS_OVERLAP_PAIR_COUNTS_SQL = f"""
WITH {CLEAN_STATUSES_CTE},
u AS (SELECT empl_id, begin_ts, end_ts, row_number() OVER () AS rn FROM usable),
n AS (SELECT empl_id, count(*) AS statuses FROM u GROUP BY empl_id),
p AS (SELECT a.empl_id, count(*) AS c FROM u a JOIN u b ON a.empl_id = b.empl_id AND a.rn < b.rn
        AND a.begin_ts < b.end_ts AND b.begin_ts < a.end_ts GROUP BY a.empl_id)
SELECT n.empl_id, n.statuses, coalesce(p.c, 0) AS overlapping_pairs FROM n LEFT JOIN p USING (empl_id)
"""

REQUESTS_OVERLAPPING_RESERVE_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, lc AS (SELECT * FROM usable WHERE atvy_stt_cd = 'LC')
SELECT r.plt_sc_req_dbms_id, lc.empl_atvy_stt_id,
  CASE WHEN lc.empl_atvy_stt_id IS NOT NULL THEN greatest(r.sc_beg_dttm, lc.begin_ldttm) END AS overlap_begin,
  CASE WHEN lc.empl_atvy_stt_id IS NOT NULL THEN least(r.sc_end_dttm, lc.end_ldttm) END AS overlap_end
FROM sc_request r LEFT JOIN lc ON r.empl_id = lc.empl_id
  AND r.sc_beg_dttm < lc.end_ldttm AND lc.begin_ldttm < r.sc_end_dttm
"""

SHIFTS_WITHIN_RESERVE_SQL = f"""
WITH {CLEAN_STATUSES_CTE}
SELECT o.plt_sc_opn_tm_dbms_id, u.empl_atvy_stt_id, u.empl_id
FROM open_shift o JOIN usable u ON o.empl_id = u.empl_id AND u.atvy_stt_cd = 'LC'
  AND u.begin_ldttm <= o.sc_beg_dttm AND o.sc_end_dttm <= u.end_ldttm
"""

SC_SUMMARY_IN_BID_PERIOD_SQL = f"""
WITH {CLEAN_STATUSES_CTE}
SELECT empl_id, count(*) AS sc_count, max(begin_ts) AS latest_begin, max(end_ts) AS latest_end
FROM clean WHERE begin_ts < end_ts AND atvy_stt_cd = 'SC' AND crew_bid_perd_cd IN (
  SELECT crew_bid_perd_cd FROM bid_period WHERE empl_role_cd = 'P'
    AND {TARGET_DAY_SQL} BETWEEN crew_bid_perd_strt_dt AND crew_bid_perd_end_dt)
GROUP BY empl_id
"""

HOURLY_RESERVE_HEADCOUNT_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, {CATEGORY_ON_DAY_CTE},
h AS (SELECT generate_series AS hour_ts
      FROM generate_series(TIMESTAMP '2026-04-01 00:00:00', TIMESTAMP '2026-04-30 23:00:00', INTERVAL 1 HOUR)),
x AS (SELECT DISTINCT h.hour_ts, u.empl_id FROM h JOIN usable u ON u.atvy_stt_cd = 'LC'
        AND u.begin_ts < h.hour_ts + INTERVAL 1 HOUR AND h.hour_ts < u.end_ts),
c AS (SELECT DISTINCT empl_id, base FROM category_on_day)
SELECT x.hour_ts, c.base, count(DISTINCT x.empl_id) AS pilots FROM x LEFT JOIN c USING (empl_id)
GROUP BY x.hour_ts, c.base
"""
