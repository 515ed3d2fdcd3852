"""Each pilot's merged status timeline, maintained as status versions stream in.

Every micro-batch is upserted into the current-state table (latest version per
status id, closed versions as tombstones), partitioned by a hash bucket of the status
id. Only pilots touched by the batch - the pilots of its versions and the previous
owners of the replaced ids - have their timeline rebuilt. Their open statuses and the
timeline are partitioned by a hash bucket of the pilot, so a batch reads and rewrites
only the buckets it touches. The merge is idempotent and the stream checkpoint records
consumed files, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from spanline.functions.codes import norm_code
from spanline.functions.periods import end_exclusive, to_second
from spanline.operators.intervals import coalesce_periods
from spanline.plans import current_state
from spanline.sources.tables import SCHEMAS

TIMELINE_STRUCT = StructType([StructField("empl_id", StringType()), StructField("atvy_stt_cd", StringType()),
                              StructField("begin_ts", TimestampNTZType()), StructField("end_ts", TimestampNTZType())])


def clean_current(rows: DataFrame, status_code: DataFrame, role: str = "P") -> DataFrame:
    """Current versions cleaned like the usable statuses, without an as-of instant."""
    codes = status_code.select("atvy_stt_id", norm_code("atvy_stt_cd").alias("atvy_stt_cd"))
    rows = rows.where((norm_code("empl_role_cd") == role) & (norm_code("atvy_stt_atve_ind") == "Y"))
    return (rows.join(F.broadcast(codes), "atvy_stt_id")
            .select("empl_id", "atvy_stt_cd", to_second("atvy_stt_beg_gdttm").alias("begin_ts"),
                    end_exclusive(to_second("atvy_stt_end_gdttm")).alias("end_ts"))
            .where(F.col("begin_ts") < F.col("end_ts")))


def timeline_of(current: DataFrame, status_code: DataFrame, split_days: int = 1) -> DataFrame:
    return coalesce_periods(clean_current(current, status_code), ["empl_id", "atvy_stt_cd"], split_days=split_days)


STATE_BUCKETS = 16     # default status-id buckets of the state table
TIMELINE_BUCKETS = 16  # default pilot buckets of the timeline table


def _bucket(col: str, n: int):
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _read_pilots(spark: SparkSession, path: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """The rows of some pilot buckets."""
    rows = _read_or_empty(spark, path, StructType(schema.fields + [StructField("tb", IntegerType())]))
    return rows.where(F.col("tb").isin(buckets) & F.col("empl_id").isNotNull()).drop("tb")


def _replace_pilots(rows: DataFrame, buckets: list[int], n: int, staging: str, table: str) -> None:
    """Replace the contents of some of the ``n`` pilot buckets. A row without a pilot keeps each
    of them from being empty, so that its last row can go."""
    markers = rows.sparkSession.createDataFrame([(b,) for b in buckets], "tb int")
    rows = rows.withColumn("tb", _bucket("empl_id", n)).unionByName(markers, allowMissingColumns=True)
    _replace_buckets(rows.sparkSession, rows, staging, table, "tb")


def _replace_buckets(spark: SparkSession, rows: DataFrame, staging: str, table: str, bucket: str) -> None:
    """Stage the new contents of the touched buckets, then swap only those bucket
    partitions into the table (dynamic partition overwrite)."""
    rows.write.mode("overwrite").partitionBy(bucket).parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(table)


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, status_code: DataFrame,
                state_buckets: int = STATE_BUCKETS, timeline_buckets: int = TIMELINE_BUCKETS) -> None:
    """Upsert one micro-batch; only the buckets it touches are read and rewritten.

    The pilots whose timeline must be rebuilt (the batch's pilots and the previous
    owners of the ids it replaces) are staged first and reused if the batch is
    replayed, so a replay after a failure half-way rebuilds the same pilots. The
    latest-version merge is idempotent, so merging a replayed batch again changes
    nothing. The bucket counts must stay the same for the life of a state folder.
    """
    root = root.rstrip("/")
    stage = f"{root}/_staging/batch={batch_id}"
    state_schema = StructType(SCHEMAS["crew_status"].fields + [StructField("sb", IntegerType())])
    batch = batch.select(*current_state.STATUS_COLUMNS).distinct().withColumn(
        "sb", _bucket("empl_atvy_stt_id", state_buckets))
    buckets = sorted(r[0] for r in batch.select("sb").distinct().collect())
    state = _read_or_empty(spark, f"{root}/state", state_schema)
    old = state.where(F.col("sb").isin(buckets))

    ids = batch.select("empl_atvy_stt_id").distinct()
    touched_path = f"{stage}/touched"
    touched = _read_or_empty(spark, touched_path, "empl_id string")
    if not touched.take(1):
        (batch.select("empl_id")
         .unionByName(old.join(ids, "empl_atvy_stt_id", "left_semi").select("empl_id"))
         .distinct().write.mode("overwrite").parquet(touched_path))
        touched = spark.read.schema("empl_id string").parquet(touched_path)

    merged = current_state.latest_versions(old.drop("sb").unionByName(batch.drop("sb")))
    _replace_buckets(spark, merged.withColumn("sb", _bucket("empl_atvy_stt_id", state_buckets)),
                     f"{stage}/state", f"{root}/state", "sb")

    pilot_buckets = sorted(r[0] for r in touched.select(_bucket("empl_id", timeline_buckets)).distinct().collect())
    state = spark.read.schema(state_schema).parquet(f"{root}/state").where(F.col("sb").isin(buckets)).drop("sb")
    changed = current_state.current_rows(state).join(ids, "empl_atvy_stt_id", "left_semi")
    unchanged = _read_pilots(spark, f"{root}/open", SCHEMAS["crew_status"], pilot_buckets).join(ids, "empl_atvy_stt_id", "left_anti")
    _replace_pilots(unchanged.unionByName(changed), pilot_buckets, timeline_buckets, f"{stage}/open", f"{root}/open")

    current = _read_pilots(spark, f"{root}/open", SCHEMAS["crew_status"], pilot_buckets).join(touched, "empl_id", "left_semi")
    others = _read_pilots(spark, f"{root}/timeline", TIMELINE_STRUCT, pilot_buckets).join(touched, "empl_id", "left_anti")
    _replace_pilots(others.unionByName(timeline_of(current, status_code)), pilot_buckets, timeline_buckets,
                    f"{stage}/timeline", f"{root}/timeline")


def run_status_timeline(spark: SparkSession, source: str, status_code: DataFrame, root: str,
                        files_per_batch: int = 1, state_buckets: int = STATE_BUCKETS,
                        timeline_buckets: int = TIMELINE_BUCKETS) -> None:
    """Consume every available file of ``source`` (Parquet crew-status versions) and
    stop; a later call continues from the checkpoint with the files added since."""
    stream = (spark.readStream.schema(SCHEMAS["crew_status"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, root, df, batch_id, status_code,
                                                            state_buckets, timeline_buckets))
             .option("checkpointLocation", f"{root.rstrip('/')}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_timeline(spark: SparkSession, root: str) -> DataFrame:
    timeline_schema = StructType(TIMELINE_STRUCT.fields + [StructField("tb", IntegerType())])
    return _read_or_empty(spark, f"{root.rstrip('/')}/timeline", timeline_schema).where(
        "empl_id is not null").drop("tb")
