"""Stages of the document pipeline on small made-up texts."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def prose(first, changed=()):
    """Fifty invented words, some of them changed."""
    return " ".join(f"new{k}" if k in changed else f"word{first + k}" for k in range(50))


def test_near_copies_at_the_limit_are_dropped(spark):
    # One changed word leaves 41 of 51 runs of five words common, two leave 36 of 56.
    texts = [prose(0), prose(0, {25}), prose(100), prose(100, {15, 30})]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert {row.doc_id for row in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2, 3}


def test_repeated_rows_and_copies_without_id_are_dropped(spark):
    rows = [(7, prose(0)), (7, prose(0)), (3, prose(0)), (None, prose(0)), (None, prose(100)), (None, prose(100)), (5, ""), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    left = [tuple(row) for row in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(3, prose(0)), (None, prose(100)), (5, ""), (5, ""), (6, None)], key=str)


POLISH = """Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem
i sumieniem i powinni postępować wobec innych w duchu braterstwa."""
RUSSIAN = """Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и
должны поступать в отношении друг друга в духе братства."""


def test_texts_in_no_learned_language_are_dropped(spark, data_dir):
    known = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    draw = random.Random(4)
    # Random letters, made up for the test.
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=size)) for size in (150, 1500, 6000, 100_000)]
    short = ["That it.", "The", "and of the"]
    added = [(-1 - k, text, None) for k, text in enumerate(short + [POLISH, RUSSIAN, *noise])]
    docs = known.union(spark.createDataFrame(added, "doc_id long, text string, lang string"))
    left = {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").select("doc_id").collect()}
    assert left == {row.doc_id for row in known.select("doc_id").collect()} | {-1, -2, -3}


def test_repeats_in_rows_with_odd_ids(spark):
    schema = f"{SCHEMA}, _id string, _row string, n_chars int"
    rows = [(1, prose(0), "a", "b", 1), (1, prose(100) + " " + prose(0), "a", "b", 2), (None, prose(0) + " end", None, "b", 3), (None, None, "a", "b", 4)]
    left = corpus_pipeline.first_passages(spark, spark.createDataFrame(rows, schema).coalesce(1), "")
    assert left.columns == ["doc_id", "text", "_id", "_row", "n_chars"]
    assert [tuple(row) for row in left.orderBy("_id", "n_chars").collect()] == [
        (None, "end", None, "b", 3), (1, prose(0), "a", "b", 1), (None, None, "a", "b", 4), (1, prose(100), "a", "b", len(prose(100)))]


def test_nothing_recurs(spark):
    docs = spark.createDataFrame([(1, prose(0)), (2, prose(100))], SCHEMA)
    assert sorted(map(tuple, corpus_pipeline.first_passages(spark, docs, "").collect())) == [(1, prose(0)), (2, prose(100))]


def test_test_items_in_rows_with_odd_ids(spark, tmp_path):
    spark.createDataFrame([(0, prose(0))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(200) + " " + prose(0)), (1, prose(300)), (None, prose(0)), (None, prose(400)), (2, None)]
    left = corpus_pipeline.no_test_items(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, prose(300)), (None, prose(400)), (2, None)], key=str)


def test_whole_run(spark, data_dir, tmp_path):
    """All five stages over real rows with odd ones among them."""
    known = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    big = 9007199254740993
    odd = known.limit(3).selectExpr("cast(null as bigint) doc_id", *known.columns[1:]).union(known.limit(5)).union(
        known.filter("length(text) > 900").limit(1).selectExpr(f"{big} doc_id", "concat('Anew. ', reverse(text), text) text", *known.columns[2:]))
    known.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "benchmark.parquet")).write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    used = pieces.groupby("sequence_id")["length"].sum()
    assert used.max() <= 2048 and (used > 1900).mean() > 0.8
    ids = pieces[pieces["piece"] == 0]["doc_id"]
    assert ids.is_unique and ids.notna().all() and 100 < len(ids) <= known.count() + 1
