"""Schedule stages: one timeline per pilot, its protective buffers and its blank days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import RESERVE_CODE, action_live
from spanline.functions.periods import ALWAYS_KNOWN, add_hours, add_minutes, seconds_between, to_second
from spanline.operators.intervals import coalesce_periods, period_gaps
from spanline.operators.temporal import snapshot
from spanline.plans.rules import Rules
from spanline.plans.statuses import STATUS_PERIODS_SQL, islands_sql
from spanline.plans.trips import DEAD_FOR_LAYOVER, DUTY_PERIODS_SQL, LAYOVER_CODE

SCHEDULE_COLUMNS = ["base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "atvy_stt_cd",
                    "rotn_prng_nb", "rotn_beg_dt", "begin_ts", "end_ts", "rst_stt_ind"]
TRIP_KEYS = ["base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "rotn_prng_nb", "rotn_beg_dt"]
BLANK_CODE = "OFLN"
BUFFER_PREFIX = "zPOST_"


def full_schedule(status_periods: DataFrame, duty_periods: DataFrame, trip: DataFrame,
                  trip_duty: DataFrame, trip_leg: DataFrame, rules: Rules) -> DataFrame:
    """Bag union of merged statuses, whole-trip envelopes and layover rests."""
    status_keys = ["base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "atvy_stt_cd", "rst_stt_ind"]
    statuses = (coalesce_periods(status_periods, status_keys, **rules.scan)
                .withColumn("rotn_prng_nb", F.lit(None).cast("string"))
                .withColumn("rotn_beg_dt", F.lit(None).cast("date")))
    envelopes = (duty_periods.groupBy(*TRIP_KEYS, "atvy_stt_cd")
                 .agg(F.min("begin_ts").alias("begin_ts"), F.max("end_ts").alias("end_ts"))
                 .withColumn("rst_stt_ind", F.lit(0)))
    layovers = _layovers(duty_periods, trip, trip_duty, trip_leg, rules)
    return (statuses.select(*SCHEDULE_COLUMNS)
            .unionByName(envelopes.select(*SCHEDULE_COLUMNS))
            .unionByName(layovers.select(*SCHEDULE_COLUMNS)))


def _layovers(duty_periods: DataFrame, trip: DataFrame, trip_duty: DataFrame, trip_leg: DataFrame,
              rules: Rules) -> DataFrame:
    """Per pilot trip tuple, every duty with a positive layover of each live trip of that
    pairing and date on which the pilot has a live leg. Legs meet their trip first, so a
    tuple joins on pilot, pairing and date and never on a pilot or a pairing alone."""
    t = rules.read_at
    tuples = duty_periods.select(*TRIP_KEYS).distinct()
    legs = (snapshot(trip_leg, t)
            .where(action_live("rotn_actn_cd", DEAD_FOR_LAYOVER) & F.col("empl_id").isNotNull())
            .select("empl_rotn_id", "empl_id").distinct())
    trips = (snapshot(trip, t).where(action_live("rotn_actn_cd", DEAD_FOR_LAYOVER))
             .select("empl_rotn_id", F.trim("rotn_prng_nb").alias("rotn_prng_nb"), "rotn_beg_dt"))
    duties = (snapshot(trip_duty, t).where(F.col("duty_perd_lyov_mnt_ct") > 0)
              .select("empl_rotn_id", "actl_duty_rls_gdttm", "duty_perd_lyov_mnt_ct"))
    rows = (legs.join(trips, "empl_rotn_id")
            .join(tuples, ["empl_id", "rotn_prng_nb", "rotn_beg_dt"])
            .join(duties, "empl_rotn_id"))
    begin = to_second("actl_duty_rls_gdttm")
    return (rows.select(*TRIP_KEYS, begin.alias("begin_ts"),
                        add_minutes(begin, F.col("duty_perd_lyov_mnt_ct")).alias("end_ts"))
            .where(F.col("begin_ts").isNotNull())
            .withColumn("atvy_stt_cd", F.lit(LAYOVER_CODE))
            .withColumn("rst_stt_ind", F.lit(1)))


def protected_periods(full_schedule: DataFrame, rules: Rules) -> DataFrame:
    """The schedule plus a no-assignment buffer after every non-reserve item.

    The buffer is 10 h after a rest of a day or more that ends over 12 h after T,
    else 18 h; it always reaches at least the horizon T + 18 h.
    """
    t = F.lit(rules.as_of).cast("timestamp_ntz")
    horizon = F.lit(rules.horizon).cast("timestamp_ntz")
    short = ((F.col("rst_stt_ind") == 1)
             & (seconds_between("begin_ts", "end_ts") >= rules.long_rest_seconds)
             & (t < add_hours("end_ts", -rules.buffer_lead_hours)))
    hours = F.when(short, F.lit(rules.short_buffer_hours)).otherwise(F.lit(rules.long_buffer_hours))
    buffers = full_schedule.where(F.col("atvy_stt_cd") != RESERVE_CODE).select(
        "base", "fleet", "seat", "crew_bid_perd_cd", "empl_id",
        F.concat(F.lit(BUFFER_PREFIX), F.col("atvy_stt_cd")).alias("atvy_stt_cd"),
        "rotn_prng_nb", "rotn_beg_dt", F.col("end_ts").alias("begin_ts"),
        F.greatest(add_hours("end_ts", hours), horizon).alias("end_ts"),
        F.lit(0).alias("rst_stt_ind"))
    return full_schedule.select(*SCHEDULE_COLUMNS).unionByName(buffers)


def blank_days(full_schedule: DataFrame, rules: Rules) -> DataFrame:
    """Unscheduled time between a pilot's consecutive merged schedule items."""
    items = full_schedule.where(~F.col("atvy_stt_cd").startswith("z"))
    gaps = period_gaps(items, ["empl_id"], **rules.scan)
    return gaps.select("empl_id", F.lit(BLANK_CODE).alias("atvy_stt_cd"),
                       F.lit(ALWAYS_KNOWN).cast("timestamp_ntz").alias("crtn_gdttm"),
                       "begin_ts", "end_ts")


# Reference SQL (DuckDB) for the default run date 2026-04-15 (T = 15:00 UTC, horizon 2026-04-16 09:00).
_STATUS_MERGE_KEYS = "base, fleet, seat, crew_bid_perd_cd, empl_id, atvy_stt_cd, rst_stt_ind"

FULL_SCHEDULE_SQL = f"""
WITH sp AS ({STATUS_PERIODS_SQL}), dp AS ({DUTY_PERIODS_SQL}),
st_rows AS (SELECT {_STATUS_MERGE_KEYS}, begin_ts, end_ts FROM sp),
{islands_sql(_STATUS_MERGE_KEYS, "st_rows")},
tu AS (SELECT DISTINCT base, fleet, seat, crew_bid_perd_cd, empl_id, rotn_prng_nb, rotn_beg_dt FROM dp),
tr AS (SELECT * FROM trip WHERE valid_from <= TIMESTAMP '2026-04-15 15:00:00'
         AND (valid_to IS NULL OR TIMESTAMP '2026-04-15 15:00:00' < valid_to)
         AND upper(trim(rotn_actn_cd)) NOT IN ('DELETE', 'NOOP')),
du AS (SELECT * FROM trip_duty WHERE valid_from <= TIMESTAMP '2026-04-15 15:00:00'
         AND (valid_to IS NULL OR TIMESTAMP '2026-04-15 15:00:00' < valid_to)
         AND duty_perd_lyov_mnt_ct > 0 AND actl_duty_rls_gdttm IS NOT NULL)
SELECT base, fleet, seat, crew_bid_perd_cd, empl_id, atvy_stt_cd, CAST(NULL AS VARCHAR) AS rotn_prng_nb,
  CAST(NULL AS DATE) AS rotn_beg_dt, begin_ts, end_ts, rst_stt_ind FROM merged
UNION ALL
SELECT base, fleet, seat, crew_bid_perd_cd, empl_id, 'xROTN', rotn_prng_nb, rotn_beg_dt, min(begin_ts), max(end_ts), 0
FROM dp GROUP BY base, fleet, seat, crew_bid_perd_cd, empl_id, rotn_prng_nb, rotn_beg_dt
UNION ALL
SELECT tu.base, tu.fleet, tu.seat, tu.crew_bid_perd_cd, tu.empl_id, 'xROTN_LYVRRST', tu.rotn_prng_nb, tu.rotn_beg_dt,
  date_trunc('second', du.actl_duty_rls_gdttm),
  date_trunc('second', du.actl_duty_rls_gdttm) + du.duty_perd_lyov_mnt_ct * INTERVAL 1 MINUTE, 1
FROM tu JOIN tr ON trim(tr.rotn_prng_nb) = tu.rotn_prng_nb AND tr.rotn_beg_dt = tu.rotn_beg_dt
JOIN du ON du.empl_rotn_id = tr.empl_rotn_id
WHERE EXISTS (SELECT 1 FROM trip_leg lg
              WHERE lg.valid_from <= TIMESTAMP '2026-04-15 15:00:00'
                AND (lg.valid_to IS NULL OR TIMESTAMP '2026-04-15 15:00:00' < lg.valid_to)
                AND lg.empl_rotn_id = tr.empl_rotn_id AND lg.empl_id = tu.empl_id
                AND upper(trim(lg.rotn_actn_cd)) NOT IN ('DELETE', 'NOOP'))
"""

PROTECTED_PERIODS_SQL = f"""
WITH fs AS ({FULL_SCHEDULE_SQL})
SELECT * FROM fs
UNION ALL
SELECT base, fleet, seat, crew_bid_perd_cd, empl_id, 'zPOST_' || atvy_stt_cd, rotn_prng_nb, rotn_beg_dt,
  end_ts AS begin_ts,
  greatest(end_ts + CASE WHEN rst_stt_ind = 1 AND epoch(end_ts) - epoch(begin_ts) >= 86399
                          AND TIMESTAMP '2026-04-15 15:00:00' < end_ts - INTERVAL 12 HOUR
                         THEN INTERVAL 10 HOUR ELSE INTERVAL 18 HOUR END,
           TIMESTAMP '2026-04-16 09:00:00') AS end_ts,
  0 AS rst_stt_ind
FROM fs WHERE atvy_stt_cd <> 'LC'
"""

BLANK_DAYS_SQL = f"""
WITH fs AS ({FULL_SCHEDULE_SQL}),
items AS (SELECT empl_id, begin_ts, end_ts FROM fs WHERE atvy_stt_cd NOT LIKE 'z%'),
{islands_sql("empl_id", "items")},
g AS (SELECT empl_id, end_ts AS begin_ts, lead(begin_ts) OVER (PARTITION BY empl_id ORDER BY begin_ts) AS end_ts
      FROM merged)
SELECT empl_id, 'OFLN' AS atvy_stt_cd, TIMESTAMP '1900-01-01 00:00:00' AS crtn_gdttm, begin_ts, end_ts
FROM g WHERE end_ts IS NOT NULL
"""
