"""Current-state table of crew statuses, maintained by upserting version batches.

The state keeps, per status id, its latest version, closed versions included: a
closed latest version is a tombstone, so an older open version arriving later can
never bring the status back. That makes the result independent of the order and
grouping of the batches. The current table is the state's open versions.

State versions are written to ``<root>/state/v=<n>`` and become visible through a
commit log written last, so a batch that fails half-way leaves the previous version
in force and replaying it rewrites the same folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.operators.temporal import keep_first_ranked
from spanline.plans.checks import STATUS_COLUMNS
from spanline.sources.tables import SCHEMAS


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per status id, the distinct row(s) with the latest ``valid_from``."""
    return keep_first_ranked(versions.select(*STATUS_COLUMNS).distinct(), ["empl_atvy_stt_id"],
                             [F.col("valid_from").desc()])


def current_rows(state: DataFrame) -> DataFrame:
    return state.where(F.col("valid_to").isNull())


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def committed_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    try:
        log = spark.read.parquet(_commits(root))
    except AnalysisException:
        return None
    if below is not None:
        log = log.where(F.col("version") < below)
    row = log.agg(F.max("version")).collect()[0][0]
    return None if row is None else int(row)


def read_version(spark: SparkSession, root: str, part: str, version: int | None, schema) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{part}/v={version}")


def commit(spark: SparkSession, root: str, version: int) -> None:
    (spark.createDataFrame([(version, True)], "version long, committed boolean").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(_commits(root)))


def upsert_versions(spark: SparkSession, root: str, versions: DataFrame, version: int) -> DataFrame:
    """Merge a batch of versions into the state as ``version`` (idempotent per version)
    and return the new state."""
    prev = committed_version(spark, root, below=version)
    state = read_version(spark, root, "state", prev, SCHEMAS["crew_status"])
    merged = latest_versions(state.unionByName(versions.select(*STATUS_COLUMNS)))
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/state/v={version}")
    commit(spark, root, version)
    return read_version(spark, root, "state", version, SCHEMAS["crew_status"])


def current_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(read_version(spark, root, "state", committed_version(spark, root), SCHEMAS["crew_status"]))


# Reference SQL (DuckDB) of the current table after all versions are applied.
STATUS_CURRENT_UPSERT_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(STATUS_COLUMNS)} FROM crew_status),
m AS (SELECT *, max(valid_from) OVER (PARTITION BY empl_atvy_stt_id) AS latest FROM r)
SELECT {", ".join(STATUS_COLUMNS)} FROM m WHERE valid_from = latest AND valid_to IS NULL
"""
