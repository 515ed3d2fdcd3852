"""Array reports over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.arrays import keyed_lookup, largest, sorted_values, symmetric_difference, wrap_value


def odd_even_parts(lineitem: DataFrame) -> DataFrame:
    """Per order: distinct part keys of odd- and even-numbered lines and their symmetric
    difference. ``collect_set`` ignores null parts and null line numbers."""
    odd = F.col("l_linenumber") % 2 == 1
    even = F.col("l_linenumber") % 2 == 0
    parts = lineitem.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_set(F.when(odd, F.col("l_partkey")))).alias("odd_parts"),
        F.array_sort(F.collect_set(F.when(even, F.col("l_partkey")))).alias("even_parts"))
    return parts.withColumn("sym_diff", symmetric_difference(F.col("odd_parts"), F.col("even_parts")))


def largest_of_difference(lineitem: DataFrame) -> DataFrame:
    return odd_even_parts(lineitem).select("l_orderkey", largest(F.col("sym_diff")).alias("largest"))


def customer_parts(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per customer: order count and the part keys of all its orders, each order's keys
    ascending (nulls and repeats kept), orders concatenated by ascending order key."""
    per_order = lineitem.groupBy("l_orderkey").agg(
        sorted_values(F.collect_list(wrap_value(F.col("l_partkey")))).alias("parts"))
    joined = orders.join(per_order, orders.o_orderkey == per_order.l_orderkey, "left").select(
        "o_custkey", "o_orderkey",
        F.coalesce(F.col("parts"), F.array().cast("array<bigint>")).alias("parts"))
    return joined.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("o_orderkey", "parts"))),
                              lambda s: s["parts"])).alias("parts"))


def return_flag_lookup(lineitem: DataFrame, key: int = 3) -> DataFrame:
    """Per order: the return flag of the first line numbered ``key`` (lines ordered by
    number, then flag with nulls last, then part key), else 'not found'."""
    lines = F.array_sort(F.collect_list(F.struct(
        F.col("l_linenumber").alias("n"), F.col("l_returnflag").isNull().alias("flag_missing"),
        F.col("l_returnflag").alias("flag"), F.col("l_partkey").alias("part"))))
    arr = lineitem.groupBy("l_orderkey").agg(lines.alias("lines"))
    keys = F.transform("lines", lambda s: s["n"])
    values = F.transform("lines", lambda s: s["flag"])
    return arr.select("l_orderkey", keyed_lookup(keys, values, F.lit(key)).alias("found"))


# Reference SQL (DuckDB) of the order reports.
ARRAY_SYMMETRIC_DIFFERENCE_SQL = """
WITH g AS (
  SELECT l_orderkey,
    coalesce(list_sort(list_distinct(list(l_partkey) FILTER (WHERE l_linenumber % 2 = 1))), []) AS odd_parts,
    coalesce(list_sort(list_distinct(list(l_partkey) FILTER (WHERE l_linenumber % 2 = 0))), []) AS even_parts
  FROM lineitem GROUP BY l_orderkey)
SELECT l_orderkey, odd_parts, even_parts,
  list_sort(list_concat(list_filter(odd_parts, lambda x: NOT list_contains(even_parts, x)),
                        list_filter(even_parts, lambda x: NOT list_contains(odd_parts, x)))) AS sym_diff
FROM g
"""

ARRAY_LARGEST_SQL = f"SELECT l_orderkey, list_max(sym_diff) AS largest FROM ({ARRAY_SYMMETRIC_DIFFERENCE_SQL})"

ARRAY_FLATTEN_SQL = """
WITH lp AS (SELECT l_orderkey, list_sort(list(l_partkey), 'ASC', 'NULLS LAST') AS parts FROM lineitem GROUP BY l_orderkey)
SELECT o.o_custkey, count(*) AS orders,
  flatten(list(coalesce(lp.parts, CAST([] AS BIGINT[])) ORDER BY o.o_orderkey)) AS parts
FROM orders o LEFT JOIN lp ON o.o_orderkey = lp.l_orderkey GROUP BY o.o_custkey
"""

ARRAY_KEYED_LOOKUP_SQL = """
WITH s AS (
  SELECT l_orderkey,
    list(l_linenumber ORDER BY l_linenumber, l_returnflag NULLS LAST, l_partkey) AS keys,
    list(l_returnflag ORDER BY l_linenumber, l_returnflag NULLS LAST, l_partkey) AS vals
  FROM lineitem GROUP BY l_orderkey)
SELECT l_orderkey, CASE WHEN list_position(keys, 3) IS NULL THEN 'not found'
                        ELSE vals[list_position(keys, 3)] END AS found
FROM s
"""
