"""Buffers after schedule items, rest chaining and the 30-in-168 audit."""

import datetime as dt
import random

from spanline.plans import analysis, rest, schedule
from spanline.plans.rules import Rules

RULES = Rules(run_date=dt.date(2024, 1, 15))
T = RULES.as_of
H0 = dt.datetime(2024, 1, 1)


def h(n):
    return H0 + dt.timedelta(hours=n)


def test_buffer_after_rest(spark):
    rows = [("ATL", "320", "CA", "BP2401", "p1", "XX", None, None, T - dt.timedelta(hours=11), T + dt.timedelta(hours=13), 1),
            ("ATL", "320", "CA", "BP2401", "p2", "XX", None, None, T - dt.timedelta(hours=12), T + dt.timedelta(hours=12), 1)]
    fs = spark.createDataFrame(rows, "base string, fleet string, seat string, crew_bid_perd_cd string, empl_id string, "
                                     "atvy_stt_cd string, rotn_prng_nb string, rotn_beg_dt date, begin_ts timestamp_ntz, "
                                     "end_ts timestamp_ntz, rst_stt_ind int")
    buffers = {r.empl_id: r.end_ts for r in schedule.protected_periods(fs, RULES).collect()
               if r.atvy_stt_cd == "zPOST_XX"}
    assert buffers == {"p1": T + dt.timedelta(hours=23), "p2": T + dt.timedelta(hours=30)}


def pieces(spark, rows):
    return spark.createDataFrame([("p", h(c), h(b), h(e)) for c, b, e in rows],
                                 "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")


def chain(pieces_df, rules, crowded=rest.CROWDED_BLOCK):
    return rest.reduce_chains(rest.known_rest_chains(rest.rest_blocks(pieces_df, rules), rules, crowded), rules)


def merge(periods):
    out = []
    for begin, end in sorted(periods):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def merge_by_time(rows):
    return [(t, *p) for t in {t for t, _, _ in rows} for p in merge([(b, e) for u, b, e in rows if u == t])]


def plain_chains(rows):
    """Every piece of a block compared with every other, as the rule says."""
    tagged = {}
    for block in merge([(b, e) for _, b, e in rows]):
        inside = [r for r in rows if block[0] <= r[1] <= r[2] <= block[1]]
        for begin, end in {(b, e) for _, b, e in inside}:
            members = [c for t, b, e in inside if (b, e) == (begin, end) for c in inside
                       if c[0] < begin and t < c[1] and c[1] >= begin]
            for _, b, e in members:
                tagged.setdefault(max(m[0] for m in members), set()).add((b, e))
    latest = {}
    for t, periods in tagged.items():
        for p in merge(periods):
            latest[p] = max(latest.get(p, t), t)
    kept = [(t, *p) for p, t in latest.items() if not any(q != p and q[0] <= p[0] and p[1] <= q[1] for q in latest)]
    return sorted(merge_by_time(kept))


def test_rest_chains_match_plain_comparison(spark):
    draw = random.Random(5)
    rows = []
    for pilot in range(60):
        for _ in range(draw.randint(1, 9)):
            begin = draw.randint(100, 190)
            rows.append((pilot, draw.choice([0, begin - draw.randint(-5, 60)]), begin, begin + draw.randint(5, 30)))
    rows = sorted(set(rows))
    df = spark.createDataFrame([(str(p), h(c), h(b), h(e)) for p, c, b, e in rows],
                               "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {}
    for r in chain(df, RULES).collect():
        got.setdefault(int(r.empl_id), []).append((r.crtn_gdttm, r.begin_ts, r.end_ts))
    for pilot in range(60):
        expected = plain_chains([r[1:] for r in rows if r[0] == pilot])
        assert sorted(got.get(pilot, [])) == [tuple(map(h, x)) for x in expected], pilot


def test_rests_of_crowded_blocks_match_paired_ones(spark):
    draw = random.Random(11)
    rows = set()
    for pilot in range(40):
        for _ in range(draw.randint(2, 40)):
            begin = draw.randint(100, 400)
            rows.add((str(pilot), h(draw.choice([-900000, begin - draw.randint(-9, 150)])), h(begin), h(begin + draw.randint(2, 40))))
    df = spark.createDataFrame(sorted(rows), "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")
    paired, by_day = (sorted(map(tuple, chain(df, RULES, crowded).collect())) for crowded in (10 ** 9, 1))
    assert by_day == paired and len(paired) > 100


def test_rests_of_a_crowded_block_are_not_paired(spark):
    """Twice the pieces of one pilot over the same days give about twice the rows, not four times."""
    made = []
    for n in (2000, 4000):
        rows = [("p", h(i % 300) + dt.timedelta(seconds=i), h(i % 300 + 60 + i % 50), h(i % 300 + 90 + i % 50)) for i in range(n)]
        df = spark.createDataFrame(rows, "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")
        made.append(rest.known_rest_chains(rest.rest_blocks(df, RULES), RULES).count())
    assert 0 < made[1] < 3 * made[0]


def test_rest_known_only_to_its_neighbour_stays_apart(spark):
    rests = chain(pieces(spark, [(50, 100, 112), (90, 112, 124), (110, 124, 136)]), RULES)
    covered = rest.with_cover(rests, RULES).collect()
    assert sorted((r.begin_ts, r.end_ts) for r in covered) == [(h(100), h(124)), (h(112), h(136))]
    assert all(r.cover_begin_ts is None for r in covered)


def test_rest_chains(spark):

    joined = chain(pieces(spark, [(95, 100, 120), (99, 120, 140)]), RULES).collect()
    assert [(r.begin_ts, r.end_ts) for r in joined] == [(h(100), h(140))]
    apart = chain(pieces(spark, [(95, 100, 120), (110, 120, 140)]), RULES).orderBy("begin_ts").collect()
    assert [(r.begin_ts, r.end_ts) for r in apart] == [(h(100), h(120)), (h(120), h(140))]
    late = chain(pieces(spark, [(101, 100, 140)]), RULES).collect()
    assert late == []


def test_audit_matches_brute_force(spark):
    rows = [(1, 10, 40), (1, 41, 50), (1, 200, 260), (1, 255, 300), (2, 100, 129)]
    df = spark.createDataFrame([(f"p{p}", h(0), h(b), h(e)) for p, b, e in rows],
                               "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 20)
    got = {(r.empl_id, r.day): (r.longest_rest_hours, r.rest_30_168_ok)
           for r in analysis.rest_30_168_audit(df, df, first, last).collect()}
    merged = {"p1": [(10, 40), (41, 50), (200, 300)], "p2": [(100, 129)]}
    for p, periods in merged.items():
        for i in range((last - first).days + 1):
            end = (i + 1) * 24
            start = end - 168
            longest = max([max(0, min(e, end) - max(b, start)) for b, e in periods])
            assert got[(p, first + dt.timedelta(days=i))] == (float(longest), int(longest >= 30))
