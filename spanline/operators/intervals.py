"""Operators over per-key timelines of half-open periods ``[begin, end)``.

Spark has no period type, so every operator is a composition of windows, joins and
aggregates. Two ideas keep them safe on skewed keys (one pilot may hold a large
share of all rows):

* **Segmented scans.** The running values these operators need (the latest end of
  all earlier periods, the start of the current island) are computed per key. Keys
  with very many rows are split: their values are computed per (key, day bucket), and
  each bucket receives what it needs from the key's earlier days through a small
  per-(key, bucket) summary. Only that summary is windowed per key, so a hot key is
  sorted day by day in many tasks, whatever its periods look like.
  Callers whose input is a stored table name the number of rows that makes a key
  crowded (``crowded_rows``); only such keys are split then.
* **Bucketed range joins.** Overlap and containment joins add a time bucket to the
  equi-join key. Each period is replicated into the buckets it touches, and a pair
  is emitted only in the bucket holding the later begin, so it appears exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.periods import contains, day_number, overlaps

DEFAULT_SPLIT_DAYS = 1   # width of the pre-merge bucket
DEFAULT_JOIN_DAYS = 1    # width of the range-join bucket
KEY_SLOTS = 65_536       # keys are counted by slots of their hash, so the counts stay small for any input

_BKT = "_bkt"


def _bucket(c: str | Column, days: int) -> Column:
    return F.floor(day_number(c) / F.lit(days))


_KEY = "_key"


def _packed(df: DataFrame, keys: Sequence[str], begin: str, end: str) -> DataFrame:
    """One struct column for the keys: struct equality treats null fields as equal, so
    null keys group together, and windows, summaries and the join back to them all
    partition on the same (key, bucket) columns - the rows are shuffled once."""
    return df.select(F.struct(*keys).alias(_KEY), begin, end)


def _scan_keys(rows: DataFrame, scan: Callable[[DataFrame, int | None], DataFrame], split_days: int | None,
               crowded_rows: int | None) -> DataFrame:
    """``scan(rows, days)`` of all keys: day by day for crowded keys, in one piece for the others.

    A scan in one piece shuffles its rows once and needs no summary. Splitting ordinary keys
    gives a summary of nearly as many rows as the input. Telling the keys apart reads ``rows``
    several times, so without ``crowded_rows`` all keys are split.
    """
    if not split_days or crowded_rows is None:
        return scan(rows, split_days)
    slot = F.pmod(F.xxhash64(_KEY), F.lit(KEY_SLOTS))
    crowded = F.broadcast(rows.groupBy(slot.alias("_slot")).count().where(F.col("count") >= crowded_rows).select("_slot"))
    whole = scan(rows.join(crowded, slot == F.col("_slot"), "left_anti"), None)
    return whole.unionByName(scan(rows.join(crowded, slot == F.col("_slot"), "left_semi"), split_days))


def _join_carry(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach per-(key, bucket) carried values; the summary has one row per key and
    day bucket, so it is small next to the rows."""
    return rows.join(summary, [_KEY, _BKT], "left")


def _prev_end(rows: DataFrame, begin: str, end: str, order: Sequence[Column],
              split_days: int | None) -> DataFrame:
    """Add ``_prev``: the latest end among all rows of the key ordered before the row
    (not only the previous row, which is wrong for nested periods).

    With ``split_days`` a segmented scan: a running maximum per (key, day bucket) plus
    the maximum carried from the key's earlier buckets, taken from a per-(key, bucket)
    summary. Rows are sorted per bucket only, so a key with a huge share of the rows is
    spread over its days; the order must begin with ``begin``, which the bucket follows.
    """
    if not split_days:
        before = Window.partitionBy(_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("_prev", F.max(end).over(before))
    rows = rows.withColumn(_BKT, _bucket(begin, split_days))
    local = Window.partitionBy(_KEY, _BKT).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_loc_prev", F.max(end).over(local))
    earlier = Window.partitionBy(_KEY).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    summary = (rows.groupBy(_KEY, _BKT).agg(F.max(end).alias("_day_end"))
               .select(_KEY, _BKT, F.max("_day_end").over(earlier).alias("_carry_end")))
    rows = _join_carry(rows, summary)
    return rows.withColumn("_prev", F.greatest("_loc_prev", "_carry_end")).drop(_BKT, "_loc_prev", "_carry_end")


def _island_heads(rows: DataFrame, begin: str, end: str, split_days: int | None) -> DataFrame:
    """Add ``_head``: the begin of the merged island (overlapping or touching periods)
    each row belongs to, as the latest island start at or before the row.

    With ``split_days`` one segmented scan: per (key, bucket) the running latest end and the local island
    starts; one summary per (key, bucket) carries the latest end of earlier buckets
    and the latest true island start of earlier buckets. A bucket's last local start
    is a true start exactly when it lies beyond the carried end (starts rise with
    begin), so both carries come from the same summary and a single join.
    """
    order = [F.col(begin), F.col(end)]
    if not split_days:
        upto = Window.partitionBy(_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        prev = F.col("_prev")
        rows = _prev_end(rows, begin, end, order, None)
        return rows.withColumn("_head", F.max(F.when(prev.isNull() | (F.col(begin) > prev), F.col(begin))).over(upto)).drop("_prev")
    rows = rows.withColumn(_BKT, _bucket(begin, split_days))
    local = Window.partitionBy(_KEY, _BKT).orderBy(*order)
    rows = rows.withColumn("_loc_prev", F.max(end).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    local_start = F.when(F.col("_loc_prev").isNull() | (F.col(begin) > F.col("_loc_prev")), F.col(begin))
    earlier = Window.partitionBy(_KEY).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    summary = (rows.groupBy(_KEY, _BKT)
               .agg(F.max(end).alias("_day_end"), F.max(local_start).alias("_day_start"))
               .withColumn("_carry_end", F.max("_day_end").over(earlier)))
    true_start = F.when(F.col("_carry_end").isNull() | (F.col("_day_start") > F.col("_carry_end")),
                        F.col("_day_start"))
    summary = (summary.withColumn("_true_start", true_start)
               .withColumn("_carry_head", F.max("_true_start").over(earlier))
               .select(_KEY, _BKT, "_carry_end", "_carry_head"))
    rows = _join_carry(rows, summary)
    prev = F.greatest("_loc_prev", "_carry_end")
    rows = rows.withColumn("_start", F.when(prev.isNull() | (F.col(begin) > prev), F.col(begin)))
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_head", F.coalesce(F.max("_start").over(upto), F.col("_carry_head")))
            .drop(_BKT, "_loc_prev", "_start", "_carry_end", "_carry_head"))


def coalesce_periods(df: DataFrame, keys: Sequence[str], begin: str = "begin_ts",
                     end: str = "end_ts", split_days: int | None = DEFAULT_SPLIT_DAYS,
                     crowded_rows: int | None = None) -> DataFrame:
    """Merge periods that overlap or touch and agree on ``keys`` (nulls equal).

    Returns ``keys + [begin, end]``. Empty and null periods are dropped on entry.
    Each row is tagged with its island's begin by a segmented scan; the islands are
    then one aggregate (partial aggregation first, so a long island is no hot spot).
    """
    keys = list(keys)
    base = _packed(df.where(F.col(begin) < F.col(end)), keys, begin, end)

    def merge(rows: DataFrame, days: int | None) -> DataFrame:
        return _island_heads(rows, begin, end, days).groupBy(_KEY, "_head").agg(F.min(begin).alias(begin), F.max(end).alias(end))

    return (_scan_keys(base, merge, split_days, crowded_rows)
            .select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys], begin, end))


def period_gaps(df: DataFrame, keys: Sequence[str], begin: str = "begin_ts", end: str = "end_ts",
                split_days: int | None = DEFAULT_SPLIT_DAYS, crowded_rows: int | None = None) -> DataFrame:
    """Time between consecutive merged periods per key; nothing before the first
    period or after the last. A gap ends at a row that begins after every earlier
    end, and starts at that earlier end. Returns ``keys + [begin, end]`` of the gaps."""
    keys = list(keys)
    base = _packed(df.where(F.col(begin) < F.col(end)), keys, begin, end)
    rows = _scan_keys(base, lambda part, days: _prev_end(part, begin, end, [F.col(begin), F.col(end)], days), split_days, crowded_rows)
    return (rows.where(F.col("_prev").isNotNull() & (F.col(begin) > F.col("_prev")))
            .select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys],
                    F.col("_prev").alias(begin), F.col(begin).alias(end)))


def condense_outside(df: DataFrame, keys: Sequence[str], first: Column, last: Column,
                     begin: str = "begin_ts", end: str = "end_ts") -> DataFrame:
    """Distinct periods per key that begin in ``[first, last)``, all that begin earlier as one period, and all later ones as one.

    The gaps that overlap ``[first, last)`` stay as they are: a gap between periods that begin
    earlier ends before ``first``. Returns ``keys + [begin, end]``.
    """
    near = (F.col(begin) >= first) & (F.col(begin) < last)
    own = [F.when(near, F.col(begin)).alias("_own_begin"), F.when(near, F.col(end)).alias("_own_end")]
    return (df.where(F.col(begin) < F.col(end))
            .groupBy(*keys, *own, (F.col(begin) >= last).alias("_later"))
            .agg(F.min(begin).alias(begin), F.max(end).alias(end))
            .select(*keys, begin, end))


def assign_islands(df: DataFrame, keys: Sequence[str], begin: str = "begin_ts",
                   end: str = "end_ts", island_col: str = "island_begin",
                   split_days: int | None = DEFAULT_SPLIT_DAYS, crowded_rows: int | None = None) -> DataFrame:
    """Tag every row with the begin of the merged island (over ``keys``) it falls in."""
    others = [c for c in df.columns if c not in (begin, end)]
    rows = df.select(F.struct(*keys).alias(_KEY), F.struct(*others).alias("_row"), begin, end)
    tagged = _scan_keys(rows, lambda part, days: _island_heads(part, begin, end, days), split_days, crowded_rows)
    return tagged.select("_row.*", begin, end, F.col("_head").alias(island_col))


def latest_before(df: DataFrame, keys: Sequence[str], at: str, value: str, name: str,
                  split_days: int | None = DEFAULT_SPLIT_DAYS) -> DataFrame:
    """Carry the greatest ``value`` forward: each row gets that of its key's earlier rows as ``name``.

    Facts and versions go in one stream, ordered by ``at``; facts have a null value and come
    before versions of the same instant, so they see only strictly earlier ones. A segmented
    scan, split by day. Returns ``keys + [at, value, name]``.
    """
    keys = list(keys)
    rows = _prev_end(_packed(df, keys, at, value), at, value, [F.col(at), F.col(value).asc_nulls_first()], split_days)
    return rows.select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys], at, value, F.col("_prev").alias(name))


def drop_contained(df: DataFrame, keys: Sequence[str], begin: str = "begin_ts", end: str = "end_ts",
                   split_days: int | None = DEFAULT_SPLIT_DAYS, carry: Sequence[str] = (),
                   crowded_rows: int | None = None) -> DataFrame:
    """Distinct periods per key that no other, different period of the key contains.

    Sorted by begin ascending and end descending, a period survives when its end
    exceeds every earlier end; this replaces the quadratic anti self-join, and the
    running maximum is a segmented scan split by day. ``carry`` names extra columns
    to keep; the input must then already hold one row per (keys, begin, end).
    """
    keys, carry = list(keys), list(carry)
    base = df.select(F.struct(*keys).alias(_KEY), begin, end, *carry)
    if not carry:
        base = base.distinct()
    order = [F.col(begin), F.col(end).desc()]
    rows = _scan_keys(base, lambda part, days: _prev_end(part, begin, end, order, days), split_days, crowded_rows)
    return (rows.where(F.col("_prev").isNull() | (F.col(end) > F.col("_prev")))
            .select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys], begin, end, *carry))


def _bucket_span(begin: str, end: str, days: int) -> Column:
    return F.explode(F.sequence(_bucket(begin, days), _bucket(end, days)))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_period: tuple[str, str],
                 right_period: tuple[str, str], how: str = "inner", left_id: str | None = None,
                 bucket_days: int | None = DEFAULT_JOIN_DAYS) -> DataFrame:
    """Pairs with equal ``keys`` whose periods overlap strictly (touching does not count).

    Non-key column names of the two sides must differ. With ``bucket_days`` the join
    key gains a time bucket, so one hot key is spread over its days instead of being
    compared all-against-all in one task. ``how='left'`` keeps unmatched left rows
    once, with nulls on the right; it needs ``left_id``, a unique left column. Each side
    is read once: a left row that matched in some bucket drops its empty rows elsewhere.
    """
    keys = list(keys)
    lb, le = left_period
    rb, re = right_period
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if how == "left" and left_id is None:
        raise ValueError("a left overlap join needs a unique left_id column")
    l_cols, r_cols = left.columns, [c for c in right.columns if c not in keys]
    if bucket_days:
        span = F.sequence(_bucket(lb, bucket_days), _bucket(le, bucket_days))
        lx = left.select("*", F.posexplode_outer(span).alias("_nth", _BKT)).alias("l")
        rx = right.withColumn(_BKT, _bucket_span(rb, re, bucket_days)).alias("r")
        cond = (F.col(f"l.{_BKT}") == F.col(f"r.{_BKT}")) & (
            F.col(f"l.{_BKT}") == _bucket(F.greatest(F.col(f"l.{lb}"), F.col(f"r.{rb}")), bucket_days))
    else:
        lx, rx = left.withColumn("_nth", F.lit(0)).alias("l"), right.withColumn(_BKT, F.lit(0)).alias("r")
        cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"l.{k}") == F.col(f"r.{k}"))
    cond = cond & overlaps(F.col(f"l.{lb}"), F.col(f"l.{le}"), F.col(f"r.{rb}"), F.col(f"r.{re}"))
    pairs = lx.join(rx, cond, how)
    columns = [F.col(f"l.{c}") for c in l_cols] + [F.col(f"r.{c}") for c in r_cols]
    if how == "inner":
        return pairs.select(*columns)
    first = F.coalesce(F.col("l._nth"), F.lit(0)) == 0
    pairs = pairs.select(*columns, first.alias("_first"), F.col(f"r.{_BKT}").isNotNull().alias("_hit"))
    pairs = pairs.withColumn("_any_hit", F.max("_hit").over(Window.partitionBy(left_id)))
    return pairs.where(F.col("_hit") | (F.col("_first") & ~F.col("_any_hit"))).drop("_first", "_hit", "_any_hit")


def contain_join(outer: DataFrame, inner: DataFrame, keys: Sequence[str], outer_period: tuple[str, str],
                 inner_period: tuple[str, str], bucket_days: int | None = DEFAULT_JOIN_DAYS) -> DataFrame:
    """Pairs with equal ``keys`` where the outer period contains the inner one.

    The outer side is replicated over its buckets; the inner side sits in the bucket
    of its begin only, so each pair is produced once.
    """
    keys = list(keys)
    ob, oe = outer_period
    ib, ie = inner_period
    o_cols, i_cols = outer.columns, [c for c in inner.columns if c not in keys]
    if bucket_days:
        ox = outer.withColumn(_BKT, _bucket_span(ob, oe, bucket_days)).alias("o")
        ix = inner.withColumn(_BKT, _bucket(ib, bucket_days)).alias("i")
        cond = F.col(f"o.{_BKT}") == F.col(f"i.{_BKT}")
    else:
        ox, ix = outer.alias("o"), inner.alias("i")
        cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"o.{k}") == F.col(f"i.{k}"))
    cond = cond & contains(F.col(f"o.{ob}"), F.col(f"o.{oe}"), F.col(f"i.{ib}"), F.col(f"i.{ie}"))
    return ox.join(ix, cond, "inner").select(
        *[F.col(f"o.{c}") for c in o_cols], *[F.col(f"i.{c}") for c in i_cols])


def overlapping_pair_counts(df: DataFrame, key: str, begin: str = "begin_ts", end: str = "end_ts",
                            split_days: int = DEFAULT_SPLIT_DAYS) -> DataFrame:
    """Per key: row count and the number of unordered row pairs whose periods overlap.

    Pairs are counted, never listed: overlapping = n(n-1)/2 minus the pairs where one
    period ends at or before the other begins, and those are counted by a sweep over
    begin and end events. The sweep runs per (key, day bucket) with a carried count
    of ends from earlier buckets, so a hot key is split by day.
    """
    rows = df.select(key, begin, end).where(F.col(begin) < F.col(end))
    ends = rows.select(key, _bucket(end, split_days).alias(_BKT), F.col(end).alias("_t"),
                       F.lit(0).alias("_typ"))
    begins = rows.select(key, _bucket(begin, split_days).alias(_BKT), F.col(begin).alias("_t"),
                         F.lit(1).alias("_typ"))
    w = (Window.partitionBy(key, _BKT).orderBy("_t", "_typ")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = ends.unionByName(begins).withColumn("_ends_le", F.sum(1 - F.col("_typ")).over(w))
    per_bucket = swept.groupBy(key, _BKT).agg(
        F.sum(F.when(F.col("_typ") == 1, F.col("_ends_le")).otherwise(0)).alias("_a"),
        F.sum("_typ").alias("_nb"),
        F.sum(1 - F.col("_typ")).alias("_ne"))
    carried = Window.partitionBy(key).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    per_key = (per_bucket
               .withColumn("_ne_before", F.coalesce(F.sum("_ne").over(carried), F.lit(0)))
               .groupBy(key)
               .agg(F.sum("_nb").alias("statuses"),
                    F.sum(F.col("_a") + F.col("_nb") * F.col("_ne_before")).alias("_apart")))
    n = F.col("statuses")
    return per_key.select(
        key, n.cast("long").alias("statuses"),
        (F.shiftright(n * (n - 1), 1) - F.col("_apart")).cast("long").alias("overlapping_pairs"))
