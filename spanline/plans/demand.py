"""Quota, short-call requests, shift preferences and open short-call demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.codes import SHORT_CALL_CODE, category_parts, norm_code
from spanline.functions.periods import add_hours, day_number
from spanline.plans.rules import Rules
from spanline.plans.statuses import active_pilot_rows, bid_periods_holding, with_codes

PREFERENCE_COLUMNS = ["crew_bid_perd_cd", "empl_id", "availability_dt", "empl_role_cd", "crew_seat_cd",
                      "crew_bs_cd", "crew_fleet_cd", "sc_beg_ldttm", "sc_end_ldttm", "pfrn_nb",
                      "pref_type", "exp_ct"]

OPEN_DEMAND_COLUMNS = [
    "run_date", "plt_sc_opn_tm_dbms_id", "plt_sc_opn_tm_dbms_gdttm", "dbms_int_sq_nb", "rec_stt",
    "empl_role_cd", "crew_seat_cd", "crew_bs_cd", "crew_fleet_cd", "sc_beg_dttm", "sc_end_dttm",
    "trgtd_dys_avbl", "invs_dys_avbl", "pri", "frms_ind", "dbms_crtn_dttm", "dbms_crtn_usr_id",
    "empl_id", "empl_dys_avbl", "awd_dttm", "awd_usr_id", "snty_insrt", "pfrn_nb", "pfrn_ind",
    "prcdg_rst_mnt_ct", "dy_aftr_off_dy", "hst_typ", "crtn_gdttm", "lst_updt_gdttm", "sc_still_assigned",
]

REQUEST_TYPES = {"V": "if_needed", "T": "yellow_slip"}
CLOSED_HISTORY_TYPES = ("E", "D")
OPEN_STATE = "O"


def quota_seniority_on_day(bid_period: DataFrame, monthly_quota: DataFrame, seniority: DataFrame,
                           rules: Rules) -> DataFrame:
    """Monthly quota rows of the bid period holding tomorrow with the seniority rows in
    force tomorrow (inner joins; repeats and overlapping ranges multiply rows)."""
    d = rules.target_day
    bids = bid_periods_holding(bid_period, d, rules.role).select("crew_bid_perd_cd")
    snty = seniority.where(F.lit(d).between(F.col("empl_snty_eff_dt"), F.col("exp_dt"))).select(
        "empl_id", "empl_snty_nb")
    return (monthly_quota.join(F.broadcast(bids), "crew_bid_perd_cd")
            .join(snty, "empl_id")
            .select("crew_bid_perd_cd", F.col("empl_id").alias("empnbr"), "mthly_sc_ct", "max_sc_alwd_ct",
                    "max_pick_up_tm_min_ct", "empl_snty_nb", F.col("grte_due").alias("grte_due_min_ct")))


def short_call_requests_for_day(sc_request: DataFrame, pilot_category: DataFrame, rules: Rules) -> DataFrame:
    """Yellow-slip and if-needed requests touching tomorrow, with every category row of
    the requester whose closed range holds the request start; resubmitted duplicates
    collapse."""
    d = rules.target_day
    day_start = F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")
    day_last = F.lit(dt.datetime(d.year, d.month, d.day, 23, 59, 59)).cast("timestamp_ntz")
    rtype = norm_code("rec_typ_cd")
    reqs = sc_request.where(rtype.isin(*REQUEST_TYPES) & (F.col("sc_beg_dttm") < day_last)
                            & (F.col("sc_end_dttm") > day_start))
    cats = pilot_category.select(F.col("empl_id").alias("c_empl_id"), "plt_catg_cd",
                                 F.col("empl_plt_pstn_catg_eff_dt").cast("timestamp_ntz").alias("c_from"),
                                 F.col("exp_dt").cast("timestamp_ntz").alias("c_to"))
    rows = reqs.join(cats, (F.col("empl_id") == F.col("c_empl_id"))
                     & F.col("sc_beg_dttm").between(F.col("c_from"), F.col("c_to")))
    base, fleet, seat = category_parts("plt_catg_cd")
    return rows.select(
        "crew_bid_perd_cd", "empl_id", F.to_date("sc_beg_dttm").alias("availability_dt"),
        F.lit(rules.role).alias("empl_role_cd"), seat.alias("crew_seat_cd"), base.alias("crew_bs_cd"),
        fleet.alias("crew_fleet_cd"), F.col("sc_beg_dttm").alias("sc_beg_ldttm"),
        F.col("sc_end_dttm").alias("sc_end_ldttm"), "pfrn_nb",
        F.when(rtype == "V", F.lit(REQUEST_TYPES["V"])).otherwise(F.lit(REQUEST_TYPES["T"])).alias("pref_type"),
        "exp_ct").distinct()


def shift_preferences(requests_for_day: DataFrame, availability: DataFrame, rules: Rules) -> DataFrame:
    """Requests touching tomorrow of pilots who appear in tomorrow's availability."""
    return (requests_for_day.join(availability.select("empl_id"), "empl_id", "left_semi")
            .select(*PREFERENCE_COLUMNS,
                    F.lit(rules.stamp).cast("timestamp_ntz").alias("last_updt_gdttm")))


def open_demand(open_shift: DataFrame, crew_status: DataFrame, status_code: DataFrame, rules: Rules) -> DataFrame:
    """Posted shifts starting within the next four days that are not erased or deleted
    and are either still open or still matched by an active short-call status of the
    awardee starting within two hours of the shift.

    The band join adds a day bucket to the pilot key: a status sits in the bucket of
    its start, a shift in every bucket its widened band touches, so each match is
    found once and a pilot with many statuses is spread over days. Matches are counted
    per shift, and a shift has a row for each of them, or one if it is open without any.
    """
    run = rules.run_date
    shifts = open_shift.where(
        F.to_date("sc_beg_dttm").between(F.lit(run), F.lit(run + dt.timedelta(days=rules.demand_days)))
        & (F.col("hst_typ").isNull() | ~F.col("hst_typ").isin(*CLOSED_HISTORY_TYPES)))
    statuses = with_codes(active_pilot_rows(crew_status, rules.read_at, rules.role), status_code).where(
        F.col("atvy_stt_cd") == SHORT_CALL_CODE).select(
        F.col("empl_id").alias("s_empl_id"), F.col("atvy_stt_beg_ldttm").alias("s_begin"))
    band_lo = add_hours("sc_beg_dttm", -rules.demand_band_hours)
    band_hi = add_hours("sc_end_dttm", rules.demand_band_hours)
    shifts_b = shifts.withColumn("_bkt", F.explode_outer(F.sequence(day_number(band_lo), day_number(band_hi))))
    statuses_b = statuses.withColumn("_sbkt", day_number("s_begin"))
    # Shifts without an awardee match nothing; a key of their own spreads them over the join.
    awardee = F.coalesce("empl_id", F.concat(F.lit("shift "), F.col("plt_sc_opn_tm_dbms_id").cast("string")))
    near = shifts_b.join(
        statuses_b, (awardee == F.col("s_empl_id")) & (F.col("_bkt") == F.col("_sbkt"))
        & F.col("s_begin").between(band_lo, band_hi), "left")
    counted = near.groupBy(*shifts.columns).agg(F.count("s_begin").alias("_matches"))
    rows = (counted.where((F.col("_matches") > 0) | (F.col("rec_stt") == OPEN_STATE))
            .withColumn("sc_still_assigned", F.col("_matches") > 0)
            .withColumn("_match", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("_matches", F.lit(1).cast("long"))))))
    base, fleet, seat = category_parts("plt_catg_cd")
    return rows.select(
        F.lit(run).alias("run_date"), "plt_sc_opn_tm_dbms_id", "plt_sc_opn_tm_dbms_gdttm", "dbms_int_sq_nb",
        "rec_stt", F.lit(rules.role).alias("empl_role_cd"), seat.alias("crew_seat_cd"),
        base.alias("crew_bs_cd"), fleet.alias("crew_fleet_cd"), "sc_beg_dttm", "sc_end_dttm",
        "trgtd_dys_avbl", "invs_dys_avbl", "pri", "frms_ind", "dbms_crtn_dttm", "dbms_crtn_usr_id",
        "empl_id", "empl_dys_avbl", "awd_dttm", "awd_usr_id", "snty_insrt", "pfrn_nb", "pfrn_ind",
        "prcdg_rst_mnt_ct", "dy_aftr_off_dy", "hst_typ", "crtn_gdttm", "lst_updt_gdttm",
        F.col("sc_still_assigned").cast("int").alias("sc_still_assigned"))


# Reference SQL (DuckDB) for the default run date 2026-04-15 (T = 15:00 UTC, D = 2026-04-16).
QUOTA_SENIORITY_ON_DAY_SQL = """
SELECT b.crew_bid_perd_cd, q.empl_id AS empnbr, q.mthly_sc_ct, q.max_sc_alwd_ct, q.max_pick_up_tm_min_ct,
  s.empl_snty_nb, q.grte_due AS grte_due_min_ct
FROM bid_period b JOIN monthly_quota q ON b.crew_bid_perd_cd = q.crew_bid_perd_cd
JOIN seniority s ON q.empl_id = s.empl_id AND DATE '2026-04-16' BETWEEN s.empl_snty_eff_dt AND s.exp_dt
WHERE b.empl_role_cd = 'P' AND DATE '2026-04-16' BETWEEN b.crew_bid_perd_strt_dt AND b.crew_bid_perd_end_dt
"""

SHORT_CALL_REQUESTS_FOR_DAY_SQL = """
SELECT DISTINCT r.crew_bid_perd_cd, r.empl_id, CAST(r.sc_beg_dttm AS DATE) AS availability_dt, 'P' AS empl_role_cd,
  substr(c.plt_catg_cd, 7, 2) AS crew_seat_cd, substr(c.plt_catg_cd, 1, 3) AS crew_bs_cd,
  substr(c.plt_catg_cd, 4, 3) AS crew_fleet_cd, r.sc_beg_dttm AS sc_beg_ldttm, r.sc_end_dttm AS sc_end_ldttm,
  r.pfrn_nb, CASE WHEN upper(trim(r.rec_typ_cd)) = 'V' THEN 'if_needed' ELSE 'yellow_slip' END AS pref_type, r.exp_ct
FROM sc_request r JOIN pilot_category c ON r.empl_id = c.empl_id
  AND r.sc_beg_dttm BETWEEN CAST(c.empl_plt_pstn_catg_eff_dt AS TIMESTAMP) AND CAST(c.exp_dt AS TIMESTAMP)
WHERE upper(trim(r.rec_typ_cd)) IN ('T', 'V')
  AND r.sc_beg_dttm < TIMESTAMP '2026-04-16 23:59:59' AND r.sc_end_dttm > TIMESTAMP '2026-04-16 00:00:00'
"""


def open_demand_sql(run_date: str = "2026-04-15", as_of: str = "2026-04-15 15:00:00") -> str:
    return f"""
WITH st AS (
  SELECT s.empl_id, s.atvy_stt_beg_ldttm FROM crew_status s JOIN status_code c ON s.atvy_stt_id = c.atvy_stt_id
  WHERE s.valid_from <= TIMESTAMP '{as_of}' AND (s.valid_to IS NULL OR TIMESTAMP '{as_of}' < s.valid_to)
    AND upper(trim(s.empl_role_cd)) = 'P' AND upper(trim(s.atvy_stt_atve_ind)) = 'Y'
    AND upper(trim(c.atvy_stt_cd)) = 'SC')
SELECT DATE '{run_date}' AS run_date, o.plt_sc_opn_tm_dbms_id, o.plt_sc_opn_tm_dbms_gdttm, o.dbms_int_sq_nb, o.rec_stt,
  'P' AS empl_role_cd, substr(o.plt_catg_cd, 7, 2) AS crew_seat_cd, substr(o.plt_catg_cd, 1, 3) AS crew_bs_cd,
  substr(o.plt_catg_cd, 4, 3) AS crew_fleet_cd, o.sc_beg_dttm, o.sc_end_dttm, o.trgtd_dys_avbl, o.invs_dys_avbl,
  o.pri, o.frms_ind, o.dbms_crtn_dttm, o.dbms_crtn_usr_id, o.empl_id, o.empl_dys_avbl, o.awd_dttm, o.awd_usr_id,
  o.snty_insrt, o.pfrn_nb, o.pfrn_ind, o.prcdg_rst_mnt_ct, o.dy_aftr_off_dy, o.hst_typ, o.crtn_gdttm,
  o.lst_updt_gdttm, CASE WHEN st.empl_id IS NOT NULL THEN 1 ELSE 0 END AS sc_still_assigned
FROM open_shift o LEFT JOIN st ON o.empl_id = st.empl_id
  AND st.atvy_stt_beg_ldttm BETWEEN o.sc_beg_dttm - INTERVAL 2 HOUR AND o.sc_end_dttm + INTERVAL 2 HOUR
WHERE CAST(o.sc_beg_dttm AS DATE) BETWEEN DATE '{run_date}' AND DATE '{run_date}' + INTERVAL 3 DAY
  AND (o.hst_typ IS NULL OR o.hst_typ NOT IN ('E', 'D'))
  AND (st.empl_id IS NOT NULL OR o.rec_stt = 'O')
"""


OPEN_DEMAND_SQL = open_demand_sql()

OPEN_DEMAND_HISTORY_LOAD_SQL = (f"SELECT * FROM ({open_demand_sql('2026-04-14', '2026-04-14 15:00:00')}) "
                                f"UNION ALL SELECT * FROM ({open_demand_sql('2026-04-15', '2026-04-15 15:00:00')})")
