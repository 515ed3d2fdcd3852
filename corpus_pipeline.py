"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, is written as Parquet and read back. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm import decontamination, language, packing, repeated_phrases, similarity
from spanline.llm.tables import kept, read_table

#: Near duplicates share at least so many percent of their runs of so many words.
SHINGLE = 5
PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those too unlike every learned language for their length."""
    judged = language.predict(docs, language.learn(docs), "_language", "_cosine", sure=True)
    return judged.filter(F.col("_language") != language.UNKNOWN).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row with a number of its own in ``row``, as ids may repeat or be null; its columns are in ``doc``."""
    return kept(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "pipeline/rows")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id; rows without words all stay."""
    rows = numbered(docs)
    classes = similarity.similar_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"), SHINGLE, PERCENT)
    members = rows.select("row", "doc.doc_id").join(classes.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    firsts = members.groupBy("component_id").agg(first).select("first.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier row, and documents of which nothing is left."""
    others = F.struct(*[F.col("doc").getField(name).alias(name) for name in docs.columns if name != "text"]).alias("others")
    rows = numbered(docs).select(F.col("row").alias("doc_id"), "doc.text", others)
    left = repeated_phrases.without_repeats(rows).filter("n_removed = 0 or n_removed < n_words")
    columns = {name: F.col("text") if name == "text" else F.col("others").getField(name) for name in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(name) for name, column in columns.items()])


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    rows = numbered(docs)
    leaks = decontamination.contaminated(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", first_passages),
    ("decontamination", no_test_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
