"""Do the monthly quota, the schedule and the awarded shifts agree on the short calls that pilots had?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import SHORT_CALL_CODE, norm_code
from spanline.plans.current_state import STATUS_CURRENT_UPSERT_SQL
from spanline.plans.demand import CLOSED_HISTORY_TYPES

PILOT_PERIOD = ["empl_id", "crew_bid_perd_cd"]


def short_call_usage_check(monthly_quota: DataFrame, current_statuses: DataFrame, status_code: DataFrame, open_shift: DataFrame,
                           bid_period: DataFrame, role: str = "P") -> DataFrame:
    """One row per pilot and bid period that any of the three sources knows, and whether their counts agree.

    The sources are tagged and stacked, so that one aggregate compares them and no source has to be
    complete: a pilot whom only the awarded shifts know still gets a row. ``quota_ct`` is null where
    the quota has no value; the other counts are 0 then.
    """
    codes = status_code.where(norm_code("atvy_stt_cd") == SHORT_CALL_CODE).select("atvy_stt_id")
    assigned = current_statuses.where((norm_code("empl_role_cd") == role) & (norm_code("atvy_stt_atve_ind") == "Y")).join(
        F.broadcast(codes), "atvy_stt_id", "left_semi")
    periods = bid_period.where(F.col("empl_role_cd") == role).select(
        "crew_bid_perd_cd", F.col("crew_bid_perd_strt_dt").alias("first_dt"), F.col("crew_bid_perd_end_dt").alias("last_dt")).distinct()
    awarded = open_shift.where(F.col("empl_id").isNotNull() & (F.col("hst_typ").isNull() | ~F.col("hst_typ").isin(*CLOSED_HISTORY_TYPES)))
    awarded = awarded.select("plt_sc_opn_tm_dbms_id", "empl_id", F.to_date("sc_beg_dttm").alias("day")).distinct().join(
        F.broadcast(periods), F.col("day").between(F.col("first_dt"), F.col("last_dt")))

    def tagged(rows: DataFrame, quota: F.Column, status: int, award: int) -> DataFrame:
        return rows.select(*PILOT_PERIOD, quota.cast("int").alias("quota"), F.lit(status).alias("status"), F.lit(award).alias("award"))

    none = F.lit(None)
    rows = tagged(monthly_quota, F.col("mthly_sc_ct"), 0, 0).unionByName(tagged(assigned, none, 1, 0)).unionByName(tagged(awarded, none, 0, 1))
    counts = rows.where("crew_bid_perd_cd is not null").groupBy(*PILOT_PERIOD).agg(
        F.max("quota").alias("quota_ct"), F.sum("status").alias("status_ct"), F.sum("award").alias("award_ct"))
    agree = (F.col("quota_ct") == F.col("status_ct")) & (F.col("status_ct") == F.col("award_ct"))
    return counts.withColumn("agree", F.coalesce(agree, F.lit(False)).cast("int"))


# Reference SQL (DuckDB).
SHORT_CALL_USAGE_CHECK_SQL = f"""
WITH quota AS (SELECT empl_id, crew_bid_perd_cd, max(mthly_sc_ct) AS quota_ct FROM monthly_quota GROUP BY ALL),
status AS (
  SELECT s.empl_id, s.crew_bid_perd_cd, count(*) AS status_ct FROM ({STATUS_CURRENT_UPSERT_SQL}) s
  WHERE upper(trim(s.empl_role_cd)) = 'P' AND upper(trim(s.atvy_stt_atve_ind)) = 'Y' AND s.crew_bid_perd_cd IS NOT NULL
    AND s.atvy_stt_id IN (SELECT atvy_stt_id FROM status_code WHERE upper(trim(atvy_stt_cd)) = 'SC') GROUP BY ALL),
award AS (
  SELECT o.empl_id, b.crew_bid_perd_cd, count(DISTINCT o.plt_sc_opn_tm_dbms_id) AS award_ct
  FROM open_shift o JOIN bid_period b ON b.empl_role_cd = 'P'
    AND CAST(o.sc_beg_dttm AS DATE) BETWEEN b.crew_bid_perd_strt_dt AND b.crew_bid_perd_end_dt
  WHERE o.empl_id IS NOT NULL AND (o.hst_typ IS NULL OR o.hst_typ NOT IN ('E', 'D')) GROUP BY ALL)
SELECT empl_id, crew_bid_perd_cd, quota_ct, coalesce(status_ct, 0) AS status_ct, coalesce(award_ct, 0) AS award_ct,
  CASE WHEN quota_ct = coalesce(status_ct, 0) AND quota_ct = coalesce(award_ct, 0) THEN 1 ELSE 0 END AS agree
FROM quota FULL JOIN status USING (empl_id, crew_bid_perd_cd) FULL JOIN award USING (empl_id, crew_bid_perd_cd)
"""
