"""Trip stages: duty periods per leg, trip envelopes and layover rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import action_live
from spanline.functions.periods import add_minutes, repair_overnight, to_second
from spanline.operators.temporal import snapshot
from spanline.plans.rules import Rules
from spanline.plans.statuses import CATEGORY_ON_DAY_CTE, bid_periods_near, categories_on_day

ROTATION_CODE = "xROTN"
LAYOVER_CODE = "xROTN_LYVRRST"
DEAD_TRIP = ("DELETE",)
DEAD_FOR_LAYOVER = ("DELETE", "NOOP")


def duty_periods(trip: DataFrame, trip_duty: DataFrame, trip_leg: DataFrame, pilot_category: DataFrame,
                 bid_period: DataFrame, rules: Rules) -> DataFrame:
    """Live pilot legs near the target day, each with its duty's working period
    (earliest scheduled report to latest actual release plus a minute)."""
    t, d = rules.read_at, rules.target_day
    trips = snapshot(trip, t).where(action_live("rotn_actn_cd", DEAD_TRIP)).select(
        "empl_rotn_id", "crew_bid_perd_cd", "rotn_prng_nb", "rotn_beg_dt")
    bids = bid_periods_near(bid_period, d, rules.trip_bid_pad_days, rules.role).select("crew_bid_perd_cd")
    trips = trips.join(F.broadcast(bids), "crew_bid_perd_cd", "left_semi")
    # Several versions of a duty may be valid at once; they are one duty, from its earliest report to its latest release.
    duties = snapshot(trip_duty, t).groupBy("empl_rotn_id", "empl_rotn_duty_sq_nb").agg(
        F.min(to_second("sch_duty_rpt_gdttm")).alias("bg"), F.max(add_minutes(to_second("actl_duty_rls_gdttm"), 1)).alias("en"),
        F.min("sch_duty_rpt_ldttm").alias("sch_duty_rpt_ldttm"), F.max("sch_duty_rls_ldttm").alias("sch_duty_rls_ldttm"))
    legs = (snapshot(trip_leg, t)
            .where(action_live("rotn_actn_cd", DEAD_TRIP) & F.col("empl_id").isNotNull())
            .select("empl_rotn_id", "empl_rotn_duty_sq_nb", "rotn_flt_leg_sq_nb", "empl_id",
                    "flt_leg_id", "flt_leg_hst_id", "grnd_leg_id", "grnd_misc_leg_id"))
    rows = trips.join(duties, "empl_rotn_id").join(legs, ["empl_rotn_id", "empl_rotn_duty_sq_nb"])
    cats = categories_on_day(pilot_category, d, t).select(
        F.col("empl_id").alias("c_empl_id"), "base", "fleet", "seat",
        F.col("empl_plt_pstn_catg_eff_dt").alias("c_eff"), F.col("exp_dt").alias("c_exp"))
    rows = rows.join(cats, (F.col("empl_id") == F.col("c_empl_id"))
                     & (F.to_date("sch_duty_rpt_ldttm") <= F.col("c_exp"))
                     & (F.to_date("sch_duty_rls_ldttm") >= F.col("c_eff")))
    rows = rows.withColumn("en", repair_overnight("bg", "en")).where(F.col("en").isNotNull() & (F.col("bg") < F.col("en")))
    return rows.select(
        "base", "fleet", "seat", "crew_bid_perd_cd", "empl_id",
        F.lit(ROTATION_CODE).alias("atvy_stt_cd"),
        F.trim("rotn_prng_nb").alias("rotn_prng_nb"), "rotn_beg_dt", "empl_rotn_duty_sq_nb",
        "rotn_flt_leg_sq_nb",
        *[F.coalesce(F.col(c), F.lit(-1).cast("long")).alias(c)
          for c in ("flt_leg_id", "flt_leg_hst_id", "grnd_leg_id", "grnd_misc_leg_id")],
        F.col("bg").alias("begin_ts"), F.col("en").alias("end_ts"))


def trip_envelopes(trip: DataFrame, trip_duty: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per live trip with duties: duty count, earliest scheduled report, latest actual release."""
    trips = snapshot(trip, as_of).where(action_live("rotn_actn_cd", DEAD_FOR_LAYOVER)).select("empl_rotn_id")
    duties = snapshot(trip_duty, as_of).select("empl_rotn_id", "sch_duty_rpt_gdttm", "actl_duty_rls_gdttm")
    return (duties.join(trips, "empl_rotn_id", "left_semi")
            .groupBy("empl_rotn_id")
            .agg(F.count(F.lit(1)).alias("duties"),
                 F.min("sch_duty_rpt_gdttm").alias("begin_ts"),
                 F.max("actl_duty_rls_gdttm").alias("end_ts")))


def layover_rest_periods(trip: DataFrame, trip_duty: DataFrame, trip_leg: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Rest that a positive layover after a duty gives each pilot flying the trip."""
    trips = snapshot(trip, as_of).where(action_live("rotn_actn_cd", DEAD_FOR_LAYOVER)).select("empl_rotn_id")
    pilots = (snapshot(trip_leg, as_of)
              .where(action_live("rotn_actn_cd", DEAD_FOR_LAYOVER) & F.col("empl_id").isNotNull())
              .select("empl_rotn_id", "empl_id").distinct())
    duties = (snapshot(trip_duty, as_of)
              .where((F.col("duty_perd_lyov_mnt_ct") > 0) & F.col("actl_duty_rls_gdttm").isNotNull())
              .join(trips, "empl_rotn_id", "left_semi"))
    begin = to_second("actl_duty_rls_gdttm")
    return duties.join(pilots, "empl_rotn_id").select(
        "empl_id", "empl_rotn_id", "empl_rotn_duty_sq_nb", begin.alias("begin_ts"),
        add_minutes(begin, F.col("duty_perd_lyov_mnt_ct")).alias("end_ts"))


# Reference SQL (DuckDB) for the default instant T = 2026-04-15 15:00:00.
_VALID = "valid_from <= TIMESTAMP '2026-04-15 15:00:00' AND (valid_to IS NULL OR TIMESTAMP '2026-04-15 15:00:00' < valid_to)"

TRIP_ENVELOPES_SQL = f"""
WITH t AS (SELECT empl_rotn_id FROM trip WHERE {_VALID} AND upper(trim(rotn_actn_cd)) NOT IN ('DELETE', 'NOOP'))
SELECT empl_rotn_id, count(*) AS duties, min(sch_duty_rpt_gdttm) AS begin_ts, max(actl_duty_rls_gdttm) AS end_ts
FROM trip_duty WHERE {_VALID} AND empl_rotn_id IN (SELECT empl_rotn_id FROM t)
GROUP BY empl_rotn_id
"""

LAYOVER_REST_PERIODS_SQL = f"""
WITH t AS (SELECT empl_rotn_id FROM trip WHERE {_VALID} AND upper(trim(rotn_actn_cd)) NOT IN ('DELETE', 'NOOP')),
p AS (SELECT DISTINCT empl_rotn_id, empl_id FROM trip_leg
      WHERE {_VALID} AND upper(trim(rotn_actn_cd)) NOT IN ('DELETE', 'NOOP') AND empl_id IS NOT NULL),
d AS (SELECT * FROM trip_duty WHERE {_VALID} AND duty_perd_lyov_mnt_ct > 0 AND actl_duty_rls_gdttm IS NOT NULL
        AND empl_rotn_id IN (SELECT empl_rotn_id FROM t))
SELECT p.empl_id, d.empl_rotn_id, d.empl_rotn_duty_sq_nb, date_trunc('second', d.actl_duty_rls_gdttm) AS begin_ts,
  date_trunc('second', d.actl_duty_rls_gdttm) + d.duty_perd_lyov_mnt_ct * INTERVAL 1 MINUTE AS end_ts
FROM d JOIN p ON d.empl_rotn_id = p.empl_rotn_id
"""

DUTY_PERIODS_SQL = f"""
WITH {CATEGORY_ON_DAY_CTE},
t AS (SELECT * FROM trip WHERE {_VALID} AND upper(trim(rotn_actn_cd)) <> 'DELETE'),
b AS (SELECT crew_bid_perd_cd FROM bid_period WHERE empl_role_cd = 'P'
        AND DATE '2026-04-16' BETWEEN crew_bid_perd_strt_dt - INTERVAL 45 DAY AND crew_bid_perd_end_dt + INTERVAL 45 DAY),
d AS (
  SELECT empl_rotn_id, empl_rotn_duty_sq_nb, min(date_trunc('second', sch_duty_rpt_gdttm)) AS bg,
    max(date_trunc('second', actl_duty_rls_gdttm) + INTERVAL 1 MINUTE) AS en0,
    min(CAST(sch_duty_rpt_ldttm AS DATE)) AS first_dt, max(CAST(sch_duty_rls_ldttm AS DATE)) AS last_dt
  FROM trip_duty WHERE {_VALID} GROUP BY ALL),
l AS (SELECT * FROM trip_leg WHERE {_VALID} AND upper(trim(rotn_actn_cd)) <> 'DELETE' AND empl_id IS NOT NULL),
x AS (
  SELECT c.base, c.fleet, c.seat, t.crew_bid_perd_cd, l.empl_id, t.rotn_prng_nb, t.rotn_beg_dt,
    l.empl_rotn_duty_sq_nb, l.rotn_flt_leg_sq_nb, l.flt_leg_id, l.flt_leg_hst_id, l.grnd_leg_id, l.grnd_misc_leg_id,
    d.bg, CASE WHEN d.bg > d.en0 THEN d.en0 + INTERVAL 1 DAY ELSE d.en0 END AS en
  FROM t JOIN d ON t.empl_rotn_id = d.empl_rotn_id
  JOIN l ON l.empl_rotn_id = d.empl_rotn_id AND l.empl_rotn_duty_sq_nb = d.empl_rotn_duty_sq_nb
  JOIN category_on_day c ON l.empl_id = c.empl_id AND d.first_dt <= c.exp_dt AND d.last_dt >= c.empl_plt_pstn_catg_eff_dt
  WHERE t.crew_bid_perd_cd IN (SELECT crew_bid_perd_cd FROM b))
SELECT base, fleet, seat, crew_bid_perd_cd, empl_id, 'xROTN' AS atvy_stt_cd, trim(rotn_prng_nb) AS rotn_prng_nb,
  rotn_beg_dt, empl_rotn_duty_sq_nb, rotn_flt_leg_sq_nb, coalesce(flt_leg_id, -1) AS flt_leg_id,
  coalesce(flt_leg_hst_id, -1) AS flt_leg_hst_id, coalesce(grnd_leg_id, -1) AS grnd_leg_id,
  coalesce(grnd_misc_leg_id, -1) AS grnd_misc_leg_id, bg AS begin_ts, en AS end_ts
FROM x WHERE en IS NOT NULL AND bg < en
"""
