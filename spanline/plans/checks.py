"""Data checks and audits that run before or beside the daily stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.functions.codes import (
    BASE_ZONES, RESERVE_CODE, REST_PATTERNS, base_zones, category_parts, is_rest_code, norm_code,
)
from spanline.functions.periods import (
    add_days, add_hours, add_minutes, from_local, intersect_begin, intersect_end, to_local, to_second,
)
from spanline.operators.intervals import overlap_join
from spanline.operators.temporal import snapshot
from spanline.plans.statuses import (
    CATEGORY_ON_DAY_CTE, CLEAN_STATUSES_CTE, TARGET_DAY_SQL, categories_on_day, valid_at_sql,
)

STATUS_COLUMNS = ["empl_atvy_stt_id", "empl_id", "empl_role_cd", "crew_bid_perd_cd", "atvy_stt_id",
                  "atvy_stt_atve_ind", "crtn_gdttm", "atvy_stt_beg_gdttm", "atvy_stt_end_gdttm",
                  "atvy_stt_beg_ldttm", "atvy_stt_end_ldttm", "valid_from", "valid_to"]
VERSIONED_COLUMNS = STATUS_COLUMNS[1:11]


def status_dedup(crew_status: DataFrame) -> DataFrame:
    """One row per distinct status row (nulls equal)."""
    return crew_status.select(*STATUS_COLUMNS).distinct()


def status_quarantine(crew_status: DataFrame, status_code: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows valid at ``as_of`` that no stage can use, once per (id, version, reason):
    unknown status code, empty or inverted period, exact repeated row."""
    rows = snapshot(crew_status, as_of).select(*STATUS_COLUMNS)
    keys = ["empl_atvy_stt_id", "valid_from"]
    unknown = (rows.join(F.broadcast(status_code.select("atvy_stt_id")), "atvy_stt_id", "left_anti")
               .select(*keys, F.lit("unknown_code").alias("reason")))
    empty = (rows.where(F.col("atvy_stt_beg_gdttm") >= F.col("atvy_stt_end_gdttm"))
             .select(*keys, F.lit("empty_period").alias("reason")))
    repeated = (rows.groupBy(*STATUS_COLUMNS).count().where(F.col("count") > 1)
                .select(*keys, F.lit("repeated_row").alias("reason")))
    return unknown.unionByName(empty).unionByName(repeated).distinct()


def clean_status_rows(crew_status: DataFrame, status_code: DataFrame) -> DataFrame:
    """The rows the stages may use: one copy of each distinct row with a known code and
    a non-empty period (the counterpart of :func:`status_quarantine`)."""
    return (status_dedup(crew_status)
            .join(F.broadcast(status_code.select("atvy_stt_id")), "atvy_stt_id", "left_semi")
            .where(F.col("atvy_stt_beg_gdttm") < F.col("atvy_stt_end_gdttm"))
            .select(*STATUS_COLUMNS))


def trip_quarantine(trip: DataFrame, trip_duty: DataFrame, trip_leg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Duty and leg rows valid at ``as_of`` that cannot form a valid duty period."""
    trips = snapshot(trip, as_of).select("empl_rotn_id").distinct()
    duties = snapshot(trip_duty, as_of)
    legs = snapshot(trip_leg, as_of)
    begin = to_second("sch_duty_rpt_gdttm")
    end = add_minutes(to_second("actl_duty_rls_gdttm"), 1)
    end = F.when(end < begin, add_days(end, 1)).otherwise(end)

    def duty_rows(df: DataFrame, reason: str) -> DataFrame:
        return df.select(F.lit("trip_duty").alias("source"), "empl_rotn_id", "empl_rotn_duty_sq_nb",
                         F.lit(None).cast("int").alias("rotn_flt_leg_sq_nb"), F.lit(reason).alias("reason"))

    def leg_rows(df: DataFrame, reason: str) -> DataFrame:
        return df.select(F.lit("trip_leg").alias("source"), "empl_rotn_id", "empl_rotn_duty_sq_nb",
                         "rotn_flt_leg_sq_nb", F.lit(reason).alias("reason"))

    parts = [
        duty_rows(duties.where(F.col("actl_duty_rls_gdttm").isNull()), "null_release"),
        duty_rows(duties.where(F.col("actl_duty_rls_gdttm").isNotNull() & (begin >= end)), "empty_period"),
        duty_rows(duties.join(trips, "empl_rotn_id", "left_anti"), "orphan_duty"),
        leg_rows(legs.where(F.col("empl_id").isNull()), "no_pilot"),
        leg_rows(legs.join(duties.select("empl_rotn_id", "empl_rotn_duty_sq_nb").distinct(),
                           ["empl_rotn_id", "empl_rotn_duty_sq_nb"], "left_anti"), "orphan_leg"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def status_version_changes(crew_status: DataFrame) -> DataFrame:
    """For each version after the first of a status: the columns whose values changed
    (null-safe), ascending by name."""
    rows = status_dedup(crew_status)
    w = Window.partitionBy("empl_atvy_stt_id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in VERSIONED_COLUMNS + ["valid_from"]}
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in VERSIONED_COLUMNS])))
    return (rows.select("empl_atvy_stt_id", "valid_from", prev["valid_from"].alias("prev_valid_from"),
                        changed.alias("changed_columns"))
            .where(F.col("prev_valid_from").isNotNull()))


def classify_rest_codes(status_code: DataFrame) -> DataFrame:
    return status_code.select("atvy_stt_id", norm_code("atvy_stt_cd").alias("atvy_stt_cd"),
                              is_rest_code("atvy_stt_cd").alias("rst_stt_ind"))


def category_tie_check(pilot_category: DataFrame, day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Pilots with several first-ranked category rows on ``day``."""
    return (categories_on_day(pilot_category, day, as_of).groupBy("empl_id")
            .agg(F.count(F.lit(1)).alias("tied_rows"),
                 F.array_sort(F.collect_set("plt_catg_cd")).alias("codes"))
            .where(F.col("tied_rows") > 1))


def seniority_on_day(seniority: DataFrame, day: dt.date) -> DataFrame:
    return seniority.where(F.lit(day).between(F.col("empl_snty_eff_dt"), F.col("exp_dt"))).select(
        "empl_id", "empl_snty_nb")


def seniority_overlap_check(seniority: DataFrame) -> DataFrame:
    """Each unordered pair of a pilot's distinct seniority rows whose closed ranges overlap."""
    rows = seniority.select("empl_id", "empl_snty_nb", "empl_snty_eff_dt", "exp_dt").distinct()
    a = rows.select("empl_id", F.col("empl_snty_eff_dt").alias("eff_dt_a"), F.col("exp_dt").alias("exp_a"),
                    F.col("empl_snty_nb").alias("snty_nb_a"))
    b = rows.select(F.col("empl_id").alias("b_empl_id"), F.col("empl_snty_eff_dt").alias("eff_dt_b"),
                    F.col("exp_dt").alias("exp_b"), F.col("empl_snty_nb").alias("snty_nb_b"))
    earlier = (F.col("eff_dt_a") < F.col("eff_dt_b")) | (
        (F.col("eff_dt_a") == F.col("eff_dt_b")) & (F.struct("exp_a", "snty_nb_a") < F.struct("exp_b", "snty_nb_b")))
    pairs = a.join(b, (F.col("empl_id") == F.col("b_empl_id")) & earlier
                   & (F.col("eff_dt_a") <= F.col("exp_b")) & (F.col("eff_dt_b") <= F.col("exp_a")))
    return pairs.select("empl_id", "eff_dt_a", "eff_dt_b", "snty_nb_a", "snty_nb_b")


def local_time_check(spark: SparkSession, usable: DataFrame, pilot_category: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Statuses whose stored local times differ from their UTC times shown in the zone
    of the base of any category row holding the status's UTC begin date."""
    cats = snapshot(pilot_category, as_of).select(
        F.col("empl_id").alias("c_empl_id"), category_parts("plt_catg_cd")[0].alias("base"),
        F.col("empl_plt_pstn_catg_eff_dt").alias("c_eff"), F.col("exp_dt").alias("c_exp"))
    rows = usable.join(cats, (F.col("empl_id") == F.col("c_empl_id"))
                       & F.to_date("begin_ts").between(F.col("c_eff"), F.col("c_exp")))
    rows = rows.join(base_zones(spark), "base")
    out = rows.select("empl_atvy_stt_id", "base", to_local("begin_ts", F.col("tz")).alias("expected_begin"),
                      "begin_ldttm", to_local("end_ts", F.col("tz")).alias("expected_end"), "end_ldttm")
    return out.where((F.col("expected_begin") != F.col("begin_ldttm"))
                     | (F.col("expected_end") != F.col("end_ldttm"))).distinct()


def pilots_without_employee(usable: DataFrame, employee: DataFrame) -> DataFrame:
    """Pilots with usable statuses but no employee row (counted before the anti-join)."""
    counts = usable.groupBy("empl_id").agg(F.count(F.lit(1)).alias("statuses"))
    return counts.join(employee.select("empl_id"), "empl_id", "left_anti")


def late_status_rerun_dates(spark: SparkSession, crew_status: DataFrame, first: dt.date, last: dt.date,
                            hour: int = 11, zone: str = "America/New_York", window_hours: int = 48) -> DataFrame:
    """Run dates whose snapshot missed versions recorded later that touch the 48 h
    after the snapshot. Each row is matched only with the few run dates its period can
    touch (a bounded range), never with the whole calendar."""
    days = (first - last).days
    if days > 0:
        return spark.createDataFrame([], "run_date date, late_rows bigint, pilots bigint")
    lo = F.date_sub(F.to_date(add_hours("atvy_stt_beg_gdttm", -window_hours)), 1)
    hi = F.date_add(F.to_date(F.least("atvy_stt_end_gdttm", "valid_from")), 1)
    lo = F.greatest(lo, F.lit(first))
    hi = F.least(hi, F.lit(last))
    cands = crew_status.where(lo <= hi).select("empl_id", "atvy_stt_beg_gdttm", "atvy_stt_end_gdttm", "valid_from",
                               F.explode(F.sequence(lo, hi)).alias("run_date"))
    local_snap = F.make_timestamp_ntz(F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"),
                                      F.lit(hour), F.lit(0), F.lit(0))
    cands = cands.withColumn("t", from_local(local_snap, zone))
    late = cands.where((F.col("valid_from") > F.col("t")) & (F.col("atvy_stt_beg_gdttm") < add_hours("t", window_hours))
                       & (F.col("t") < F.col("atvy_stt_end_gdttm")))
    return late.groupBy("run_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                        F.countDistinct("empl_id").alias("pilots"))


def status_trip_conflicts(usable: DataFrame, envelopes: DataFrame, trip_leg: DataFrame, as_of: dt.datetime,
                          join_days: int = 1) -> DataFrame:
    """Non-reserve statuses overlapping a trip the same pilot flies (strictly)."""
    pilots = (snapshot(trip_leg, as_of).where(F.col("empl_id").isNotNull())
              .select("empl_rotn_id", "empl_id").distinct())
    trips = envelopes.join(pilots, "empl_rotn_id").select(
        "empl_id", "empl_rotn_id", F.col("begin_ts").alias("t_begin"), F.col("end_ts").alias("t_end"))
    stts = usable.where(F.col("atvy_stt_cd") != RESERVE_CODE).select(
        "empl_id", "empl_atvy_stt_id", "atvy_stt_cd", "begin_ts", "end_ts")
    pairs = overlap_join(stts, trips, ["empl_id"], ("begin_ts", "end_ts"), ("t_begin", "t_end"),
                         bucket_days=join_days)
    return pairs.select("empl_id", "empl_atvy_stt_id", "atvy_stt_cd", "empl_rotn_id",
                        intersect_begin("begin_ts", "t_begin").alias("overlap_begin"),
                        intersect_end("end_ts", "t_end").alias("overlap_end"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the default
# parameters; tests compare the jobs with it.
# ---------------------------------------------------------------------------

_STATUS_COLS_SQL = ", ".join(STATUS_COLUMNS)

STATUS_DEDUP_SQL = f"SELECT DISTINCT {_STATUS_COLS_SQL} FROM crew_status"

STATUS_QUARANTINE_SQL = f"""
WITH v AS (SELECT {_STATUS_COLS_SQL} FROM crew_status WHERE {valid_at_sql()})
SELECT DISTINCT empl_atvy_stt_id, valid_from, 'unknown_code' AS reason FROM v
  WHERE atvy_stt_id IS NULL OR atvy_stt_id NOT IN (SELECT atvy_stt_id FROM status_code)
UNION
SELECT DISTINCT empl_atvy_stt_id, valid_from, 'empty_period' FROM v WHERE atvy_stt_beg_gdttm >= atvy_stt_end_gdttm
UNION
SELECT DISTINCT empl_atvy_stt_id, valid_from, 'repeated_row' FROM v
  GROUP BY ALL HAVING count(*) > 1
"""

STATUS_VERSION_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM crew_status),
l AS (
  SELECT *, lag(valid_from) OVER w AS prev_valid_from,
    lag(empl_id) OVER w AS p1, lag(empl_role_cd) OVER w AS p2, lag(crew_bid_perd_cd) OVER w AS p3,
    lag(atvy_stt_id) OVER w AS p4, lag(atvy_stt_atve_ind) OVER w AS p5, lag(crtn_gdttm) OVER w AS p6,
    lag(atvy_stt_beg_gdttm) OVER w AS p7, lag(atvy_stt_end_gdttm) OVER w AS p8,
    lag(atvy_stt_beg_ldttm) OVER w AS p9, lag(atvy_stt_end_ldttm) OVER w AS p10
  FROM r WINDOW w AS (PARTITION BY empl_atvy_stt_id ORDER BY valid_from)
)
SELECT empl_atvy_stt_id, valid_from, prev_valid_from,
  list_sort(list_filter([
    CASE WHEN empl_id IS DISTINCT FROM p1 THEN 'empl_id' END,
    CASE WHEN empl_role_cd IS DISTINCT FROM p2 THEN 'empl_role_cd' END,
    CASE WHEN crew_bid_perd_cd IS DISTINCT FROM p3 THEN 'crew_bid_perd_cd' END,
    CASE WHEN atvy_stt_id IS DISTINCT FROM p4 THEN 'atvy_stt_id' END,
    CASE WHEN atvy_stt_atve_ind IS DISTINCT FROM p5 THEN 'atvy_stt_atve_ind' END,
    CASE WHEN crtn_gdttm IS DISTINCT FROM p6 THEN 'crtn_gdttm' END,
    CASE WHEN atvy_stt_beg_gdttm IS DISTINCT FROM p7 THEN 'atvy_stt_beg_gdttm' END,
    CASE WHEN atvy_stt_end_gdttm IS DISTINCT FROM p8 THEN 'atvy_stt_end_gdttm' END,
    CASE WHEN atvy_stt_beg_ldttm IS DISTINCT FROM p9 THEN 'atvy_stt_beg_ldttm' END,
    CASE WHEN atvy_stt_end_ldttm IS DISTINCT FROM p10 THEN 'atvy_stt_end_ldttm' END
  ], lambda x: x IS NOT NULL)) AS changed_columns
FROM l WHERE prev_valid_from IS NOT NULL
"""

CLASSIFY_REST_CODES_SQL = """
SELECT atvy_stt_id, upper(trim(atvy_stt_cd)) AS atvy_stt_cd,
  CASE WHEN {matches} THEN 1 ELSE 0 END AS rst_stt_ind
FROM status_code
""".format(matches=" OR ".join(f"upper(trim(atvy_stt_cd)) LIKE '{p}'" for p in REST_PATTERNS))

CATEGORY_TIE_CHECK_SQL = f"""
WITH {CATEGORY_ON_DAY_CTE}
SELECT empl_id, count(*) AS tied_rows, list_sort(list(DISTINCT plt_catg_cd)) AS codes
FROM category_on_day GROUP BY empl_id HAVING count(*) > 1
"""

SENIORITY_ON_DAY_SQL = f"""
SELECT empl_id, empl_snty_nb FROM seniority WHERE {TARGET_DAY_SQL} BETWEEN empl_snty_eff_dt AND exp_dt
"""

SENIORITY_OVERLAP_CHECK_SQL = """
WITH r AS (SELECT DISTINCT empl_id, empl_snty_nb, empl_snty_eff_dt, exp_dt FROM seniority)
SELECT a.empl_id, a.empl_snty_eff_dt AS eff_dt_a, b.empl_snty_eff_dt AS eff_dt_b,
  a.empl_snty_nb AS snty_nb_a, b.empl_snty_nb AS snty_nb_b
FROM r a JOIN r b ON a.empl_id = b.empl_id AND a.empl_snty_eff_dt < b.empl_snty_eff_dt
  AND a.empl_snty_eff_dt <= b.exp_dt AND b.empl_snty_eff_dt <= a.exp_dt
"""

ZONES_SQL = "zones(base, tz) AS (VALUES " + ", ".join(
    f"('{b}', '{z}')" for b, z in BASE_ZONES) + ")"

LOCAL_TIME_CHECK_SQL = f"""
WITH {CLEAN_STATUSES_CTE}, {ZONES_SQL},
cats AS (SELECT empl_id, substr(plt_catg_cd, 1, 3) AS base, empl_plt_pstn_catg_eff_dt AS eff, exp_dt
         FROM pilot_category WHERE {valid_at_sql()}),
x AS (
  SELECT u.empl_atvy_stt_id, c.base,
    timezone(z.tz, timezone('UTC', u.begin_ts)) AS expected_begin, u.begin_ldttm,
    timezone(z.tz, timezone('UTC', u.end_ts)) AS expected_end, u.end_ldttm
  FROM usable u JOIN cats c ON u.empl_id = c.empl_id AND CAST(u.begin_ts AS DATE) BETWEEN c.eff AND c.exp_dt
  JOIN zones z ON c.base = z.base
)
SELECT DISTINCT * FROM x WHERE expected_begin <> begin_ldttm OR expected_end <> end_ldttm
"""

PILOTS_WITHOUT_EMPLOYEE_SQL = f"""
WITH {CLEAN_STATUSES_CTE}
SELECT empl_id, count(*) AS statuses FROM usable
WHERE empl_id NOT IN (SELECT empl_id FROM employee) GROUP BY empl_id
"""

LATE_STATUS_RERUN_DATES_SQL = """
WITH d AS (SELECT CAST(generate_series AS DATE) AS run_date
           FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-05-31', INTERVAL 1 DAY)),
t AS (SELECT run_date, timezone('UTC', timezone('America/New_York', run_date + INTERVAL 11 HOUR)) AS t FROM d)
SELECT t.run_date, count(*) AS late_rows, count(DISTINCT s.empl_id) AS pilots
FROM t JOIN crew_status s ON s.valid_from > t.t AND s.atvy_stt_beg_gdttm < t.t + INTERVAL 48 HOUR
  AND t.t < s.atvy_stt_end_gdttm
GROUP BY t.run_date
"""

TRIP_QUARANTINE_SQL = f"""
WITH t AS (SELECT * FROM trip WHERE {valid_at_sql()}),
d AS (SELECT *, date_trunc('second', sch_duty_rpt_gdttm) AS b,
        date_trunc('second', actl_duty_rls_gdttm) + INTERVAL 1 MINUTE AS e0 FROM trip_duty WHERE {valid_at_sql()}),
l AS (SELECT * FROM trip_leg WHERE {valid_at_sql()})
SELECT DISTINCT 'trip_duty' AS source, empl_rotn_id, empl_rotn_duty_sq_nb, CAST(NULL AS INTEGER) AS rotn_flt_leg_sq_nb,
  'null_release' AS reason FROM d WHERE actl_duty_rls_gdttm IS NULL
UNION
SELECT 'trip_duty', empl_rotn_id, empl_rotn_duty_sq_nb, NULL, 'empty_period' FROM d
  WHERE actl_duty_rls_gdttm IS NOT NULL AND b >= CASE WHEN e0 < b THEN e0 + INTERVAL 1 DAY ELSE e0 END
UNION
SELECT 'trip_duty', empl_rotn_id, empl_rotn_duty_sq_nb, NULL, 'orphan_duty' FROM d
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.empl_rotn_id = d.empl_rotn_id)
UNION
SELECT 'trip_leg', empl_rotn_id, empl_rotn_duty_sq_nb, rotn_flt_leg_sq_nb, 'no_pilot' FROM l WHERE empl_id IS NULL
UNION
SELECT 'trip_leg', empl_rotn_id, empl_rotn_duty_sq_nb, rotn_flt_leg_sq_nb, 'orphan_leg' FROM l
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.empl_rotn_id = l.empl_rotn_id
                    AND d.empl_rotn_duty_sq_nb = l.empl_rotn_duty_sq_nb)
"""

STATUS_TRIP_CONFLICTS_SQL = f"""
WITH {CLEAN_STATUSES_CTE},
t AS (SELECT empl_rotn_id FROM trip WHERE {valid_at_sql()} AND upper(trim(rotn_actn_cd)) NOT IN ('DELETE', 'NOOP')),
env AS (SELECT empl_rotn_id, min(sch_duty_rpt_gdttm) AS tb, max(actl_duty_rls_gdttm) AS te
        FROM trip_duty WHERE {valid_at_sql()} AND empl_rotn_id IN (SELECT empl_rotn_id FROM t) GROUP BY empl_rotn_id),
p AS (SELECT DISTINCT empl_rotn_id, empl_id FROM trip_leg WHERE {valid_at_sql()} AND empl_id IS NOT NULL)
SELECT u.empl_id, u.empl_atvy_stt_id, u.atvy_stt_cd, env.empl_rotn_id,
  greatest(u.begin_ts, env.tb) AS overlap_begin, least(u.end_ts, env.te) AS overlap_end
FROM usable u JOIN p ON u.empl_id = p.empl_id JOIN env ON env.empl_rotn_id = p.empl_rotn_id
WHERE u.atvy_stt_cd <> 'LC' AND u.begin_ts < env.te AND env.tb < u.end_ts
"""
