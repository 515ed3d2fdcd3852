"""Reading and keeping tables for the training-data operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spanline.session import discard_scratch, scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Removes a job's shuffle files when it ends. A table that was written is read from there, never shuffled again.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders of the tables that this process has written.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder below the shared checkpoint folder and read it back.

    This computes it once and cuts its lineage, so a lost executor costs a reread.
    """
    spark = df.sparkSession
    path, before = scratch_dir(spark, f"llm/{purpose}"), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Delete tables from ``kept`` that nothing still to be computed reads."""
    for table in tables:
        discard_scratch(table.sparkSession, FOLDERS.pop(table))
