"""Interval operators: hand-worked cases and randomized comparison with brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spanline.functions.codes import is_rest_code
from spanline.functions.periods import end_exclusive, end_inclusive, repair_overnight, to_local
from spanline.operators.intervals import (
    coalesce_periods, condense_outside, contain_join, drop_contained, overlap_join, overlapping_pair_counts, period_gaps,
)

BASE = dt.datetime(2026, 1, 1)


def at(h):
    return BASE + dt.timedelta(hours=h)


def frame(spark, rows, key="k"):
    return spark.createDataFrame([(k, at(b), at(e)) for k, b, e in rows],
                                 f"{key} string, begin_ts timestamp_ntz, end_ts timestamp_ntz")


def hours(rows, *cols):
    def conv(v):
        if isinstance(v, dt.datetime):
            return int((v - BASE).total_seconds() // 3600)
        return "" if v is None else v
    return sorted(tuple(conv(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("split", [None, 1])
def test_coalesce_hand_cases(spark, split):
    df = frame(spark, [("a", 1, 3), ("a", 3, 5), ("a", 7, 8),
                       ("b", 1, 10), ("b", 2, 3), ("b", 2, 3), ("b", 4, 12)])
    out = coalesce_periods(df, ["k"], split_days=split).collect()
    assert hours(out, "k", "begin_ts", "end_ts") == [("a", 1, 5), ("a", 7, 8), ("b", 1, 12)]


def test_gaps_hand_case(spark):
    out = period_gaps(frame(spark, [("a", 1, 5), ("a", 7, 8)]), ["k"]).collect()
    assert hours(out, "k", "begin_ts", "end_ts") == [("a", 5, 7)]


def test_drop_contained_hand_case(spark):
    df = frame(spark, [("a", 1, 9), ("a", 1, 4), ("a", 2, 9), ("a", 8, 12)])
    assert hours(drop_contained(df, ["k"]).collect(), "begin_ts", "end_ts") == [(1, 9), (8, 12)]


def test_touching_periods_do_not_overlap(spark):
    left = frame(spark, [("a", 1, 3)]).withColumnRenamed("begin_ts", "lb").withColumnRenamed("end_ts", "le")
    right = frame(spark, [("a", 3, 5)])
    assert overlap_join(left, right, ["k"], ("lb", "le"), ("begin_ts", "end_ts")).count() == 0


def test_end_adjustments(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 4, 59), dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 1, 6)),
                                (dt.datetime(2024, 1, 1, 4, 29), dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2))],
                               "e timestamp_ntz, b timestamp_ntz, e2 timestamp_ntz")
    rows = df.select(end_exclusive("e").alias("x"), end_inclusive(end_exclusive("e")).alias("y"),
                     repair_overnight("b", "e2").alias("z")).collect()
    assert rows[0].x == dt.datetime(2024, 1, 1, 5) and rows[1].x == dt.datetime(2024, 1, 1, 4, 29)
    assert rows[0].y == dt.datetime(2024, 1, 1, 4, 59)
    assert rows[0].z == dt.datetime(2024, 1, 2, 6) and rows[1].z == dt.datetime(2024, 1, 1, 2)


def test_localize_across_clock_change(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 7),)], "t timestamp_ntz")
    assert df.select(to_local("t", "America/New_York").alias("l")).first().l == dt.datetime(2024, 3, 10, 3)


def test_rest_code_patterns(spark):
    df = spark.createDataFrame([("MLOA",), ("LOA",), ("**",), ("LC",), (None,), (" vac ",)], "c string")
    assert [r.f for r in df.select(is_rest_code("c").alias("f")).collect()] == [1, 0, 1, 0, 0, 1]


# ---------------------------------------------------------------------------
# Randomized comparison with brute force. Periods are whole hours spread over two
# weeks, so many cross day buckets; keys repeat rows, nest periods and include null.
# ---------------------------------------------------------------------------

def random_rows(seed, keys=40, per_key=12):
    rng = random.Random(seed)
    rows = []
    for i in range(keys):
        key = None if i == 0 else f"p{i}"
        for _ in range(rng.randint(1, per_key)):
            b = rng.randint(0, 300)
            rows.append((key, b, b + rng.choice([1, 2, 5, 24, 30, 72])))
        rows.append(rows[-1])  # an exact repeat
    return rows


def brute_merge(periods):
    out = []
    for b, e in sorted(periods):
        if out and b <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([b, e])
    return [tuple(p) for p in out]


def by_key(rows):
    groups = {}
    for k, b, e in rows:
        groups.setdefault(k, []).append((b, e))
    return groups


@pytest.mark.parametrize("seed", [1, 2])
def test_operators_match_brute_force(spark, seed):
    rows = random_rows(seed)
    df = frame(spark, rows)
    groups = by_key(rows)

    merged = sorted((k or "", b, e) for k, ps in groups.items() for b, e in brute_merge(ps))
    got = sorted((k or "", b, e) for k, b, e in hours(coalesce_periods(df, ["k"]).collect(), "k", "begin_ts", "end_ts"))
    assert got == merged

    gaps = sorted((k or "", a[1], c[0]) for k, ps in groups.items()
                  for a, c in zip(brute_merge(ps), brute_merge(ps)[1:]))
    got = sorted((k or "", b, e) for k, b, e in hours(period_gaps(df, ["k"]).collect(), "k", "begin_ts", "end_ts"))
    assert got == gaps

    maximal = sorted((k or "", b, e) for k, ps in groups.items() for b, e in set(ps)
                     if not any((ob, oe) != (b, e) and ob <= b and e <= oe for ob, oe in set(ps)))
    got = sorted((k or "", b, e) for k, b, e in hours(drop_contained(df, ["k"]).collect(), "k", "begin_ts", "end_ts"))
    assert got == maximal

    pairs = {k or "": (len(ps), sum(1 for i in range(len(ps)) for j in range(i + 1, len(ps))
                                     if ps[i][0] < ps[j][1] and ps[j][0] < ps[i][1])) for k, ps in groups.items()}
    got = {r.k or "": (r.statuses, r.overlapping_pairs) for r in overlapping_pair_counts(df, "k").collect()}
    assert got == pairs


@pytest.mark.parametrize("bucket", [None, 1])
def test_range_joins_match_brute_force(spark, bucket):
    left_rows = random_rows(5, keys=15, per_key=6)
    right_rows = random_rows(6, keys=15, per_key=6)
    left = frame(spark, left_rows).withColumnRenamed("begin_ts", "lb").withColumnRenamed("end_ts", "le")
    right = frame(spark, right_rows)
    expect = sorted((k, lb, le, rb, re) for k, lb, le in left_rows for k2, rb, re in right_rows
                    if k is not None and k == k2 and lb < re and rb < le)
    got = overlap_join(left, right, ["k"], ("lb", "le"), ("begin_ts", "end_ts"), bucket_days=bucket).collect()
    assert hours(got, "k", "lb", "le", "begin_ts", "end_ts") == expect
    expect = sorted((k, lb, le, rb, re) for k, lb, le in left_rows for k2, rb, re in right_rows
                    if k is not None and k == k2 and lb <= rb and re <= le)
    got = contain_join(left, right, ["k"], ("lb", "le"), ("begin_ts", "end_ts"), bucket_days=bucket).collect()
    assert hours(got, "k", "lb", "le", "begin_ts", "end_ts") == expect


def test_left_overlap_join_keeps_unmatched_once(spark):
    left = spark.createDataFrame([(1, "a", at(0), at(5)), (2, "a", at(10), at(11)), (3, None, at(0), at(5))],
                                 "id int, k string, lb timestamp_ntz, le timestamp_ntz")
    right = frame(spark, [("a", 1, 2), ("a", 3, 4)])
    rows = overlap_join(left, right, ["k"], ("lb", "le"), ("begin_ts", "end_ts"), how="left", left_id="id").collect()
    assert sorted((r.id, r.begin_ts is None) for r in rows) == [(1, False), (1, False), (2, True), (3, True)]


@pytest.mark.parametrize("crowded_rows", [1, 40, 10**9])
def test_keys_scanned_whole_or_by_day_give_the_same(spark, crowded_rows):
    """Key "a" has most rows, so the limits split all keys, this key only, or none."""
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "a", "b", None]), b, b + rng.randint(1, 30)) for b in (rng.randrange(900) for _ in range(90))]
    merged, gaps, kept = [], [], []
    for key in ("a", "b", None):
        periods = sorted({(b, e) for k, b, e in rows if k == key})
        kept += [(key or "", b, e) for b, e in periods if not any(o != (b, e) and o[0] <= b and e <= o[1] for o in periods)]
        islands = []
        for b, e in periods:
            if islands and b <= islands[-1][1]:
                islands[-1][1] = max(islands[-1][1], e)
            else:
                islands.append([b, e])
        merged += [(key or "", b, e) for b, e in islands]
        gaps += [(key or "", one[1], two[0]) for one, two in zip(islands, islands[1:])]
    df = frame(spark, rows)
    for operator, expected in ((coalesce_periods, merged), (period_gaps, gaps), (drop_contained, kept)):
        assert hours(operator(df, ["k"], crowded_rows=crowded_rows).collect(), "k", "begin_ts", "end_ts") == sorted(expected)


def test_ordinary_keys_are_shuffled_once(spark, tmp_path):
    """Without crowded keys, merging shuffles the rows once and joins no summary to them."""
    frame(spark, [(str(i % 50), i, i + 2) for i in range(500)]).write.parquet(str(tmp_path / "rows"))
    merged = coalesce_periods(spark.read.parquet(str(tmp_path / "rows")), ["k"], crowded_rows=1000)
    merged.collect()
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in final


def test_condensing_outside_a_window_keeps_its_gaps(spark):
    df = frame(spark, [("a", 1, 3), ("a", 5, 8), ("a", 12, 14), ("a", 13, 15), ("a", 18, 20), ("a", 25, 26), ("a", 30, 31), ("b", 1, 2), ("b", 40, 41)])
    first, last = F.lit(at(10)).cast("timestamp_ntz"), F.lit(at(22)).cast("timestamp_ntz")
    near = condense_outside(df, ["k"], first, last)
    assert hours(near.collect(), "k", "begin_ts", "end_ts") == [
        ("a", 1, 8), ("a", 12, 14), ("a", 13, 15), ("a", 18, 20), ("a", 25, 31), ("b", 1, 2), ("b", 40, 41)]
    assert hours(period_gaps(near, ["k"]).collect(), "k", "begin_ts", "end_ts") == [("a", 8, 12), ("a", 15, 18), ("a", 20, 25), ("b", 2, 40)]


def test_periods_that_reach_into_a_window_are_condensed(spark):
    df = frame(spark, [("a", hour, 11) for hour in range(1, 9)] + [("a", 3, 12), ("a", 14, 15)])
    near = condense_outside(df, ["k"], F.lit(at(10)).cast("timestamp_ntz"), F.lit(at(22)).cast("timestamp_ntz"))
    assert hours(near.collect(), "k", "begin_ts", "end_ts") == [("a", 1, 12), ("a", 14, 15)]
