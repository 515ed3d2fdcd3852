"""Declared schemas of the crew schedule tables and a Parquet reader that enforces them.

Reading with the declared schema (instead of whatever a file carries) fixes the
column types once, so every stage can rely on ``timestamp_ntz`` times, ``date``
ranges and integer ids. Catalyst still prunes columns and pushes filters into the
Parquet scan because the schema is only a projection of the file schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "crew_status": _schema(
        ("empl_atvy_stt_id", L), ("empl_id", S), ("empl_role_cd", S), ("crew_bid_perd_cd", S),
        ("atvy_stt_id", I), ("atvy_stt_atve_ind", S), ("crtn_gdttm", TS),
        ("atvy_stt_beg_gdttm", TS), ("atvy_stt_end_gdttm", TS),
        ("atvy_stt_beg_ldttm", TS), ("atvy_stt_end_ldttm", TS),
        ("valid_from", TS), ("valid_to", TS)),
    "status_code": _schema(("atvy_stt_id", I), ("atvy_stt_cd", S)),
    "pilot_category": _schema(
        ("empl_id", S), ("plt_catg_cd", S), ("empl_plt_pstn_catg_eff_dt", D), ("exp_dt", D),
        ("dwh_valid_from_ts", TS), ("valid_from", TS), ("valid_to", TS)),
    "bid_period": _schema(
        ("crew_bid_perd_cd", S), ("empl_role_cd", S),
        ("crew_bid_perd_strt_dt", D), ("crew_bid_perd_end_dt", D)),
    "trip": _schema(
        ("empl_rotn_id", L), ("crew_bid_perd_cd", S), ("rotn_prng_nb", S), ("rotn_beg_dt", D),
        ("rotn_actn_cd", S), ("valid_from", TS), ("valid_to", TS)),
    "trip_duty": _schema(
        ("empl_rotn_id", L), ("empl_rotn_duty_sq_nb", I), ("sch_duty_rpt_gdttm", TS),
        ("actl_duty_rls_gdttm", TS), ("sch_duty_rpt_ldttm", TS), ("sch_duty_rls_ldttm", TS),
        ("duty_perd_lyov_mnt_ct", I), ("valid_from", TS), ("valid_to", TS)),
    "trip_leg": _schema(
        ("empl_rotn_id", L), ("empl_rotn_duty_sq_nb", I), ("rotn_flt_leg_sq_nb", I),
        ("empl_id", S), ("rotn_actn_cd", S), ("flt_leg_id", L), ("flt_leg_hst_id", L),
        ("grnd_leg_id", L), ("grnd_misc_leg_id", L), ("valid_from", TS), ("valid_to", TS)),
    "employee": _schema(
        ("empl_id", S), ("empl_adjd_snty_dt", D), ("empl_hre_dt", D), ("prfl_json", S)),
    "monthly_quota": _schema(
        ("crew_bid_perd_cd", S), ("empl_id", S), ("mthly_sc_ct", I), ("max_sc_alwd_ct", I),
        ("max_pick_up_tm_min_ct", I), ("grte_due", I)),
    "seniority": _schema(
        ("empl_id", S), ("empl_snty_nb", I), ("empl_snty_eff_dt", D), ("exp_dt", D)),
    "sc_request": _schema(
        ("plt_sc_req_dbms_id", L), ("crew_bid_perd_cd", S), ("empl_id", S),
        ("sc_beg_dttm", TS), ("sc_end_dttm", TS), ("pfrn_nb", I), ("rec_typ_cd", S),
        ("exp_ct", I)),
    "open_shift": _schema(
        ("plt_sc_opn_tm_dbms_id", L), ("plt_sc_opn_tm_dbms_gdttm", TS), ("dbms_int_sq_nb", I),
        ("rec_stt", S), ("plt_catg_cd", S), ("empl_id", S), ("hst_typ", S), ("frms_ind", S),
        ("pfrn_ind", S), ("snty_insrt", S), ("dy_aftr_off_dy", S), ("dbms_crtn_usr_id", S),
        ("awd_usr_id", S), ("trgtd_dys_avbl", I), ("invs_dys_avbl", I), ("pri", I),
        ("empl_dys_avbl", I), ("pfrn_nb", I), ("prcdg_rst_mnt_ct", I), ("sc_beg_dttm", TS),
        ("sc_end_dttm", TS), ("dbms_crtn_dttm", TS), ("awd_dttm", TS), ("crtn_gdttm", TS),
        ("lst_updt_gdttm", TS)),
    # Order tables used by the array operators; only the read columns are declared.
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_linenumber", I), ("l_returnflag", S)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L)),
}

# Tables that carry valid-time columns and are read as of an instant.
VALID_TIME_TABLES = ("crew_status", "pilot_category", "trip", "trip_duty", "trip_leg")



def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class CrewTables:
    """Lazy accessor for the tables of one folder: ``tables.crew_status`` etc."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
