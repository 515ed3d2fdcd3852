"""URL filters as of the time of capture.

Filter lists change: a dated entry adds a domain or a path to a list or removes it. Entries
become intervals of validity, and each capture is judged by the entries active when it was
fetched, so a rerun over old captures gives what was right at the time.

A domain entry (``example.com``) covers its subdomains; a path entry (``example.com/a/b``)
covers that host's paths below it. Of a pattern's entries with the same date a removal counts.
Captures without a URL or time match nothing. Entries without a pattern or date are left out.
Repeated rows give a row each. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDED, REMOVED = "add", "remove"


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern was on each list: [valid_from, valid_to), open if null."""
    known = entries.filter("pattern is not null and dated_at is not null").withColumn("pattern", F.lower("pattern"))
    by_date = known.groupBy("list", "pattern", "dated_at").agg(F.max("action").alias("action"))
    in_order = Window.partitionBy("list", "pattern").orderBy("dated_at")
    # An entry that repeats the one before, such as adding what is listed already, changes nothing.
    changes = by_date.withColumn("before", F.lag("action").over(in_order)).filter("before is null or before != action")
    dated = changes.withColumn("valid_to", F.lead("dated_at").over(in_order)).filter(F.col("action") == ADDED)
    return dated.select("list", "pattern", F.col("dated_at").alias("valid_from"), "valid_to")


def patterns_of(url: F.Column) -> F.Column:
    """All patterns that cover a URL: its host's domains, and the host with each leading part of the path."""
    address = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(address, r"^(?:[^/@]*@)?([^/:]*)", 1), r"\.$", ""))
    path = F.lower(F.regexp_extract(address, r"^[^/]*/+(.*?)/*$", 1))
    names, steps = F.split(host, r"\."), F.split(path, "/+")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), k), "/")))
    return F.array_distinct(F.concat(domains, F.when(path != "", paths).otherwise(F.array().cast("array<string>"))))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with the lists that blocked it when fetched, and the longest pattern that did."""
    rows = captures.select("page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("row"))
    asked = rows.select("row", "fetched_at", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    active = asked.join(validity(entries), "pattern").filter(
        (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    found = active.groupBy("row").agg(
        F.array_sort(F.collect_set("list")).alias("lists"),
        F.max(F.struct(F.length("pattern").alias("length"), "pattern", "valid_from")).alias("longest"))
    return rows.join(found, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("longest.pattern").alias("pattern"),
        F.col("longest.valid_from").alias("listed_since"))
