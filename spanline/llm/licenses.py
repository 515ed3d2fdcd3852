"""License scan by diagonal voting, in DataFrame operations only.

All runs of two words of every text are joined with the same runs of license templates.
Each match votes for the diagonal on which the template would lie: the word's place in the
text less its place in the template. Diagonals close to each other are merged, so a notice
with some words added or left out still gathers its votes. Each merged span is then verified:
the score is the share of the template's runs that stand in it, however often each does.

Short phrases that name a license count where they stand word by word, that is where one
diagonal has all their votes. Longer notices add their label from a score of LEAST_SCORE on.

Case of A to Z does not count. A null text counts as empty and has no label. Repeated rows and
null ids get a row each, other columns are ignored, and an empty table gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.llm.tables import read_table

#: Words are parted by ASCII characters other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Diagonals no further apart than this belong to one notice.
DRIFT = 3
LEAST_SCORE = 0.6

#: Phrases that name a license.
NAMES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]

#: First sentences of common license notices, of 65 words at most, so that a span's places fit in 64 bits.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def word_pairs(texts: DataFrame) -> DataFrame:
    """Add ``n_words`` and a row for each word with its place ``at``, itself ``word`` and the ``next`` one.

    A text without words has one row, with nulls.
    """
    small = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL)
    parts = texts.withColumn("words", F.split(small, BETWEEN))
    begin = F.when(F.element_at("words", 1) == "", 2).otherwise(1)
    ended = F.size("words") - F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    parts = parts.withColumn("words", F.slice("words", begin, F.greatest(ended - begin + 1, F.lit(0))))
    parts = parts.withColumn("n_words", F.size("words").cast("long")).drop("text")
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = parts.select("*", F.posexplode_outer(F.arrays_zip(F.col("words").alias("word"), following.alias("next"))).alias("at", "pair"))
    return pairs.select(*[c for c in parts.columns if c != "words"], "at", "pair.word", "pair.next")


def template_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates; their number is fixed."""
    rows = [(k, label, text, k < len(NAMES)) for k, (label, text) in enumerate(NAMES + NOTICES)]
    templates = spark.createDataFrame(rows, "template int, label string, text string, is_name boolean")
    pairs = word_pairs(templates).filter("next is not null").withColumnRenamed("at", "place")
    return pairs.withColumn("pairs", F.col("n_words") - 1).drop("n_words")


def scan(documents: DataFrame) -> DataFrame:
    """Names and labels of licenses in every text."""
    numbered = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    hash_ = F.xxhash64("word", "next").alias("hash")
    templates = template_pairs(documents.sparkSession).select("template", "label", "is_name", "place", "pairs", hash_)
    pairs = word_pairs(numbered).select("row", "doc_id", "n_words", "at", hash_)
    votes = pairs.join(F.broadcast(templates), "hash", "left").filter("template is not null or at is null or at = 0")

    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "is_name", "pairs"]
    lines = votes.groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("is_name"), 0).otherwise(DRIFT)
    lines = lines.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    lines = lines.withColumn("notice", F.sum("apart").over(in_order))
    notices = lines.groupBy(*document, *template, "notice").agg(F.sum("votes").alias("votes"), F.bit_or("places").alias("places"),
                                                                F.min("diagonal").alias("first"))
    score = F.bit_count("places") / F.col("pairs")
    named = F.col("is_name") & (F.col("votes") == F.col("pairs"))
    labelled = named | (~F.col("is_name") & (score >= LEAST_SCORE))

    def joined(condition: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return notices.groupBy(*document).agg(
        F.count(F.when(named, 1)).alias("n_base"), F.min(F.when(named, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("first"))).cast("long").alias("last_word"), joined(named).alias("base_labels"),
        joined(labelled).alias("labels"), F.coalesce(F.max(F.when(labelled, score)), F.lit(0.0)).alias("score")).drop("row")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for licenses."""
    return scan(read_table(spark, folder, "documents"))
