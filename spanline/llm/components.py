"""Connected components of links between ids, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.llm.tables import dropped, kept


def stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each id's neighbours (only larger ones, or smaller ones and itself) to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.filter("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = near.join(least, "a")
    out = joined.filter("b > a") if larger_only else joined
    out = out.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The columns ``id`` and ``root``, the smallest id of the component, for all ids but the roots.

    ``links`` has the columns ``a`` and ``b``. Links may repeat and go either way; links
    of an id to itself are ignored. Without links the result is empty.
    """
    links, before = kept(links.filter("a != b").select("a", "b").distinct(), "links"), None
    while True:
        # Each step reads a table, so its plan stays small however the steps before were made.
        larger = kept(stars(links, True), "links")
        shorter = kept(stars(larger, False), "links")
        dropped(links, larger)
        links = shorter
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
