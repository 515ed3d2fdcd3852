"""Posted-shift counts per base, start date and state, as shift records stream in.

The aggregation runs in complete mode: its state (one count per group) lives in the
stream checkpoint, so after a restart the counts continue without double counting.
No watermark is set because no record may be dropped for lateness; the number of
groups is bounded by bases x days x states, not by the number of records. Each
batch's full result is written under its batch id and committed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.codes import category_parts, norm_code
from spanline.plans import current_state
from spanline.sources.tables import SCHEMAS

COUNTS_SCHEMA = "crew_bs_cd string, start_date date, state string, shifts bigint"


def shift_counts(shifts: DataFrame) -> DataFrame:
    base = category_parts("plt_catg_cd")[0]
    return (shifts.select(base.alias("crew_bs_cd"), F.to_date("sc_beg_dttm").alias("start_date"),
                          norm_code("rec_stt").alias("state"))
            .groupBy("crew_bs_cd", "start_date", "state").agg(F.count(F.lit(1)).alias("shifts")))


def _write_counts(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/counts/v={batch_id}")
    current_state.commit(spark, root, batch_id)


def run_demand_counts(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> None:
    stream = (spark.readStream.schema(SCHEMAS["open_shift"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    query = (shift_counts(stream).writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: _write_counts(spark, root, df, batch_id))
             .option("checkpointLocation", f"{root.rstrip('/')}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    version = current_state.committed_version(spark, root)
    return current_state.read_version(spark, root, "counts", version, COUNTS_SCHEMA)
