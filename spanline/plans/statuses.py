"""Status and category stages: clean statuses, categories in force, merged status periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import REST_PATTERNS, category_parts, is_rest_code, norm_code
from spanline.functions.periods import end_exclusive, to_second
from spanline.operators.intervals import coalesce_periods
from spanline.operators.temporal import keep_first_ranked, snapshot
from spanline.plans.rules import Rules

USABLE_COLUMNS = ("empl_atvy_stt_id", "empl_id", "atvy_stt_cd", "crtn_gdttm", "begin_ts", "end_ts",
                  "begin_ldttm", "end_ldttm")


def active_pilot_rows(crew_status: DataFrame, as_of: dt.datetime, role: str = "P") -> DataFrame:
    """Status versions valid at ``as_of`` of active assignments of the role."""
    return (snapshot(crew_status, as_of)
            .where((norm_code("empl_role_cd") == role) & (norm_code("atvy_stt_atve_ind") == "Y")))


def with_codes(statuses: DataFrame, status_code: DataFrame) -> DataFrame:
    """Decode ``atvy_stt_id`` (unknown ids drop out) and tell whether the code is rest. The
    code table has a fixed size, so it is classified once and broadcast."""
    codes = status_code.select("atvy_stt_id", norm_code("atvy_stt_cd").alias("atvy_stt_cd"), is_rest_code("atvy_stt_cd").alias("rst_stt_ind"))
    return statuses.join(F.broadcast(codes), "atvy_stt_id")


def usable_statuses(crew_status: DataFrame, status_code: DataFrame, as_of: dt.datetime,
                    role: str = "P") -> DataFrame:
    """Active statuses valid at ``as_of`` as half-open periods in UTC and local time.

    Times drop fractional seconds; ends stored at minute 59 gain a minute. Rows whose
    period is empty after that are dropped. Repeated rows are kept.
    """
    return clean_statuses(crew_status, status_code, as_of, role).select(*USABLE_COLUMNS)


def clean_statuses(crew_status: DataFrame, status_code: DataFrame, as_of: dt.datetime,
                   role: str = "P") -> DataFrame:
    """:func:`usable_statuses` plus the status row's bid-period code."""
    rows = with_codes(active_pilot_rows(crew_status, as_of, role), status_code)
    out = rows.select(
        "empl_atvy_stt_id", "empl_id", "crew_bid_perd_cd", "atvy_stt_cd", "crtn_gdttm",
        to_second("atvy_stt_beg_gdttm").alias("begin_ts"),
        end_exclusive(to_second("atvy_stt_end_gdttm")).alias("end_ts"),
        to_second("atvy_stt_beg_ldttm").alias("begin_ldttm"),
        end_exclusive(to_second("atvy_stt_end_ldttm")).alias("end_ldttm"))
    return out.where(F.col("begin_ts") < F.col("end_ts"))


def categories_on_day(pilot_category: DataFrame, day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Per pilot, the category rows in force on ``day`` ranked first by effective date,
    then version time, both descending; tied rows are all kept."""
    rows = snapshot(pilot_category, as_of).where(
        F.lit(day).between(F.col("empl_plt_pstn_catg_eff_dt"), F.col("exp_dt")))
    first = keep_first_ranked(rows, ["empl_id"], [F.col("empl_plt_pstn_catg_eff_dt").desc(),
                                                  F.col("dwh_valid_from_ts").desc()])
    base, fleet, seat = category_parts("plt_catg_cd")
    return first.select("empl_id", "plt_catg_cd", "empl_plt_pstn_catg_eff_dt", "exp_dt",
                        "dwh_valid_from_ts", base.alias("base"), fleet.alias("fleet"),
                        seat.alias("seat"))


def categories_on_days(days: DataFrame, pilot_category: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The first-ranked category rows of each pilot on many days at once; tied rows are all kept.

    ``days`` has ``empl_id`` and ``day``. A pilot and day without a category has no row.
    """
    versions = snapshot(pilot_category, as_of)
    rows = days.distinct().join(versions, "empl_id").where(F.col("day").between(F.col("empl_plt_pstn_catg_eff_dt"), F.col("exp_dt")))
    first = keep_first_ranked(rows, ["empl_id", "day"], [F.col("empl_plt_pstn_catg_eff_dt").desc(), F.col("dwh_valid_from_ts").desc()])
    base, fleet, seat = category_parts("plt_catg_cd")
    return first.select("empl_id", "day", "plt_catg_cd", base.alias("base"), fleet.alias("fleet"), seat.alias("seat"))


def bid_periods_near(bid_period: DataFrame, day: dt.date, pad_days: int, role: str = "P") -> DataFrame:
    """Bid periods of the role whose range widened by ``pad_days`` holds ``day``.
    The bid-period table has a fixed size (a few codes per year), so callers broadcast it."""
    lo = F.date_sub("crew_bid_perd_strt_dt", pad_days)
    hi = F.date_add("crew_bid_perd_end_dt", pad_days)
    return (bid_period.where((F.col("empl_role_cd") == role) & F.lit(day).between(lo, hi))
            .select("crew_bid_perd_cd", lo.alias("pad_strt_dt"), hi.alias("pad_end_dt")))


def bid_periods_holding(bid_period: DataFrame, day: dt.date, role: str = "P") -> DataFrame:
    return bid_period.where((F.col("empl_role_cd") == role) & F.lit(day).between(
        F.col("crew_bid_perd_strt_dt"), F.col("crew_bid_perd_end_dt")))


STATUS_PERIOD_KEYS = ["base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "atvy_stt_cd",
                      "crtn_gdttm", "rst_stt_ind"]


def status_rows(crew_status: DataFrame, status_code: DataFrame, pilot_category: DataFrame,
                bid_period: DataFrame, rules: Rules) -> DataFrame:
    """Active pilot statuses near the target day with category and rest flag, one row
    per status and first-ranked category, before merging."""
    t, d = rules.read_at, rules.target_day
    rows = active_pilot_rows(crew_status, t, rules.role).where(
        F.col("atvy_stt_beg_gdttm") < F.col("atvy_stt_end_gdttm"))
    rows = with_codes(rows, status_code)
    beg_day, end_day = F.to_date("atvy_stt_beg_gdttm"), F.to_date("atvy_stt_end_gdttm")
    cats = categories_on_day(pilot_category, d, t).select(
        F.col("empl_id").alias("c_empl_id"), "base", "fleet", "seat",
        F.col("empl_plt_pstn_catg_eff_dt").alias("c_eff"), F.col("exp_dt").alias("c_exp"))
    rows = rows.join(cats, (F.col("empl_id") == F.col("c_empl_id")) & (beg_day <= F.col("c_exp"))
                     & (end_day >= F.col("c_eff")))
    bids = bid_periods_near(bid_period, d, rules.status_bid_pad_days, rules.role)
    rows = rows.join(F.broadcast(bids), (beg_day <= F.col("pad_end_dt")) & (end_day >= F.col("pad_strt_dt")),
                     "left_semi")
    return rows.select(
        "base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "atvy_stt_cd",
        to_second("crtn_gdttm").alias("crtn_gdttm"),
        "rst_stt_ind",
        to_second("atvy_stt_beg_gdttm").alias("begin_ts"),
        end_exclusive(to_second("atvy_stt_end_gdttm")).alias("end_ts"))


def merge_status_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Merge status rows into maximal periods per (category, bid code, pilot, code,
    creation time, rest flag)."""
    merged = coalesce_periods(rows, STATUS_PERIOD_KEYS, **rules.scan)
    return merged.select("base", "fleet", "seat", "crew_bid_perd_cd", "empl_id", "atvy_stt_cd",
                         "crtn_gdttm", "begin_ts", "end_ts", "rst_stt_ind")


def status_periods(crew_status: DataFrame, status_code: DataFrame, pilot_category: DataFrame,
                   bid_period: DataFrame, rules: Rules) -> DataFrame:
    """Active pilot statuses near the target day, with category and rest flag, merged
    into maximal periods per (category, bid code, pilot, code, creation time, flag)."""
    return merge_status_rows(status_rows(crew_status, status_code, pilot_category, bid_period, rules), rules)


# Reference SQL (DuckDB, tables as views under their names) for the default instant
# T = 2026-04-15 15:00:00 and day D = 2026-04-16; tests compare the jobs with it.
AS_OF_SQL = "TIMESTAMP '2026-04-15 15:00:00'"
TARGET_DAY_SQL = "DATE '2026-04-16'"


def valid_at_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return f"{a}valid_from <= {AS_OF_SQL} AND ({a}valid_to IS NULL OR {AS_OF_SQL} < {a}valid_to)"


CLEAN_STATUSES_CTE = f"""clean AS (
  SELECT s.empl_atvy_stt_id, s.empl_id, s.crew_bid_perd_cd, upper(trim(c.atvy_stt_cd)) AS atvy_stt_cd,
    s.crtn_gdttm,
    date_trunc('second', s.atvy_stt_beg_gdttm) AS begin_ts,
    date_trunc('second', s.atvy_stt_end_gdttm)
      + CASE WHEN minute(s.atvy_stt_end_gdttm) = 59 THEN INTERVAL 1 MINUTE ELSE INTERVAL 0 MINUTE END AS end_ts,
    date_trunc('second', s.atvy_stt_beg_ldttm) AS begin_ldttm,
    date_trunc('second', s.atvy_stt_end_ldttm)
      + CASE WHEN minute(s.atvy_stt_end_ldttm) = 59 THEN INTERVAL 1 MINUTE ELSE INTERVAL 0 MINUTE END AS end_ldttm
  FROM crew_status s JOIN status_code c ON s.atvy_stt_id = c.atvy_stt_id
  WHERE {valid_at_sql('s')}
    AND upper(trim(s.empl_role_cd)) = 'P' AND upper(trim(s.atvy_stt_atve_ind)) = 'Y'
), usable AS (
  SELECT empl_atvy_stt_id, empl_id, atvy_stt_cd, crtn_gdttm, begin_ts, end_ts, begin_ldttm, end_ldttm
  FROM clean WHERE begin_ts < end_ts
)"""

USABLE_STATUSES_SQL = f"WITH {CLEAN_STATUSES_CTE} SELECT * FROM usable"

CATEGORY_ON_DAY_CTE = f"""category_on_day AS (
  SELECT empl_id, plt_catg_cd, empl_plt_pstn_catg_eff_dt, exp_dt, dwh_valid_from_ts,
    substr(plt_catg_cd, 1, 3) AS base, substr(plt_catg_cd, 4, 3) AS fleet, substr(plt_catg_cd, 7, 2) AS seat
  FROM (
    SELECT *, rank() OVER (PARTITION BY empl_id
                           ORDER BY empl_plt_pstn_catg_eff_dt DESC, dwh_valid_from_ts DESC) AS rk
    FROM pilot_category
    WHERE {valid_at_sql()} AND {TARGET_DAY_SQL} BETWEEN empl_plt_pstn_catg_eff_dt AND exp_dt
  ) WHERE rk = 1
)"""

CATEGORY_ON_DAY_SQL = f"WITH {CATEGORY_ON_DAY_CTE} SELECT * FROM category_on_day"

STATUS_SNAPSHOT_AS_OF_SQL = f"SELECT * FROM crew_status WHERE {valid_at_sql()}"


def islands_sql(keys: str, source: str = "usable") -> str:
    """CTEs ``o``, ``f`` and ``merged``: periods of ``source`` merged per ``keys`` by the
    plain gaps-and-islands definition (NULL keys form one group in SQL windows)."""
    return f"""o AS (
  SELECT {keys}, begin_ts, end_ts,
    max(end_ts) OVER (PARTITION BY {keys} ORDER BY begin_ts, end_ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM {source} WHERE begin_ts < end_ts
), f AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR begin_ts > prev_end THEN 1 ELSE 0 END)
    OVER (PARTITION BY {keys} ORDER BY begin_ts, end_ts ROWS UNBOUNDED PRECEDING) AS island
  FROM o
), merged AS (
  SELECT {keys}, min(begin_ts) AS begin_ts, max(end_ts) AS end_ts FROM f GROUP BY {keys}, island
)"""


_REST_SQL = " OR ".join(f"s.code LIKE '{p}'" for p in REST_PATTERNS)
_STATUS_KEYS_SQL = "base, fleet, seat, crew_bid_perd_cd, empl_id, atvy_stt_cd, crtn_gdttm, rst_stt_ind"

STATUS_PERIODS_SQL = f"""
WITH s AS (
  SELECT s.*, upper(trim(c.atvy_stt_cd)) AS code
  FROM crew_status s JOIN status_code c ON s.atvy_stt_id = c.atvy_stt_id
  WHERE {valid_at_sql('s')} AND upper(trim(s.empl_role_cd)) = 'P' AND upper(trim(s.atvy_stt_atve_ind)) = 'Y'
    AND s.atvy_stt_beg_gdttm < s.atvy_stt_end_gdttm
), {CATEGORY_ON_DAY_CTE},
bp AS (
  SELECT crew_bid_perd_strt_dt - INTERVAL 30 DAY AS lo, crew_bid_perd_end_dt + INTERVAL 30 DAY AS hi
  FROM bid_period WHERE empl_role_cd = 'P'
    AND {TARGET_DAY_SQL} BETWEEN crew_bid_perd_strt_dt - INTERVAL 30 DAY AND crew_bid_perd_end_dt + INTERVAL 30 DAY
), rows_ AS (
  SELECT c.base, c.fleet, c.seat, s.crew_bid_perd_cd, s.empl_id, s.code AS atvy_stt_cd,
    date_trunc('second', s.crtn_gdttm) AS crtn_gdttm,
    CASE WHEN {_REST_SQL} THEN 1 ELSE 0 END AS rst_stt_ind,
    date_trunc('second', s.atvy_stt_beg_gdttm) AS begin_ts,
    date_trunc('second', s.atvy_stt_end_gdttm)
      + CASE WHEN minute(s.atvy_stt_end_gdttm) = 59 THEN INTERVAL 1 MINUTE ELSE INTERVAL 0 MINUTE END AS end_ts
  FROM s JOIN category_on_day c ON s.empl_id = c.empl_id
    AND CAST(s.atvy_stt_beg_gdttm AS DATE) <= c.exp_dt AND CAST(s.atvy_stt_end_gdttm AS DATE) >= c.empl_plt_pstn_catg_eff_dt
  WHERE EXISTS (SELECT 1 FROM bp WHERE CAST(s.atvy_stt_beg_gdttm AS DATE) <= bp.hi
                                   AND CAST(s.atvy_stt_end_gdttm AS DATE) >= bp.lo)
), {islands_sql(_STATUS_KEYS_SQL, "rows_")}
SELECT base, fleet, seat, crew_bid_perd_cd, empl_id, atvy_stt_cd, crtn_gdttm, begin_ts, end_ts, rst_stt_ind
FROM merged
"""
