"""The operational sources: a database table or query over JDBC, and files of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.profile import parse_profile


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a query result over JDBC. With a numeric ``partition_column`` and bounds the
    read is split into ``num_partitions`` parallel range queries instead of one
    connection; filters placed on the result are pushed into the database by Catalyst."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) src")
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


#: One line of a document file: whose document it is, and the document as text. A line that is no such record is kept whole.
DOCUMENT_LINE = "empl_id string, document string, damaged string"


def write_documents(documents: DataFrame, path: str) -> None:
    """Write the columns ``empl_id`` and ``document`` to files of one record a line; null documents are left out.

    Inside a record, line breaks and control characters are escaped. So documents may hold any text, a file
    holds many of them, and large files can still be read in parts.
    """
    documents.select("empl_id", "document").where("document is not null").write.json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents exactly as they were written, and the text of damaged lines with a null ``empl_id``."""
    lines = (spark.read.schema(DOCUMENT_LINE).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "damaged")
             .option("encoding", "UTF-8").option("lineSep", "\n").json(path))
    whole = F.col("damaged").isNull()
    return lines.select(F.when(whole, F.col("empl_id")).alias("empl_id"), F.when(whole, F.col("document")).otherwise(F.col("damaged")).alias("document"))


def import_profiles(spark: SparkSession, path: str, broken_path: str) -> DataFrame:
    """Profile fields of all documents in files; broken documents also go to a side table with their text.

    One broken document changes no other row. Documents are parsed one by one, after reading.
    """
    rows = read_documents(spark, path).withColumn("profile", parse_profile("document"))
    rows = rows.select("empl_id", "profile.*", F.when(~F.col("profile.is_valid"), F.col("document")).alias("broken_text"))
    rows.where(~F.col("is_valid")).select("empl_id", "broken_text").write.mode("overwrite").parquet(broken_path)
    return rows
