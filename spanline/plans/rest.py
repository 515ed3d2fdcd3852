"""Prospective rest: rest known in advance and the 30-in-168 cover it gives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.periods import ALWAYS_KNOWN, add_hours, day_number, seconds_between
from spanline.operators.intervals import assign_islands, coalesce_periods, drop_contained, latest_before
from spanline.plans.rules import Rules

PIECE_COLUMNS = ["empl_id", "crtn_gdttm", "begin_ts", "end_ts"]
CROWDED_BLOCK = 500  # pieces of a block from which its rests are found day by day, not by pairing pieces


def rest_pieces(status_periods: DataFrame, blank_days: DataFrame, full_schedule: DataFrame,
                rules: Rules) -> DataFrame:
    """Distinct rest pieces: rest statuses (merged per creation time), blank days and
    layover rests (merged per pilot); the last two are known from the start."""
    known = F.lit(ALWAYS_KNOWN).cast("timestamp_ntz")
    rests = coalesce_periods(status_periods.where(F.col("rst_stt_ind") == 1),
                             ["empl_id", "crtn_gdttm"], **rules.scan)
    blanks = blank_days.select(*PIECE_COLUMNS)
    layovers = coalesce_periods(
        full_schedule.where((F.col("rst_stt_ind") == 1) & F.col("atvy_stt_cd").startswith("xROTN")),
        ["empl_id"], **rules.scan).withColumn("crtn_gdttm", known)
    return (rests.select(*PIECE_COLUMNS).unionByName(blanks)
            .unionByName(layovers.select(*PIECE_COLUMNS)).distinct())


def outermost_chains(chained: DataFrame, rules: Rules) -> DataFrame:
    """Latest creation time per chained period, periods inside another dropped."""
    per_period = chained.groupBy("empl_id", "begin_ts", "end_ts").agg(F.max("crtn_gdttm").alias("crtn_gdttm"))
    return drop_contained(per_period, ["empl_id"], **rules.scan, carry=["crtn_gdttm"])


def merge_chains(outermost: DataFrame, rules: Rules) -> DataFrame:
    """Chains merged per pilot and creation time."""
    return coalesce_periods(outermost, ["empl_id", "crtn_gdttm"], **rules.scan)


def reduce_chains(chained: DataFrame, rules: Rules) -> DataFrame:
    """:func:`outermost_chains`, then :func:`merge_chains`."""
    return merge_chains(outermost_chains(chained, rules), rules)


def rest_blocks(pieces: DataFrame, rules: Rules) -> DataFrame:
    """Each rest piece with the begin of its block, the merged island of the pilot's pieces that holds it."""
    blocks = assign_islands(pieces, ["empl_id"], island_col="block", **rules.scan)
    return blocks.select("empl_id", "block", "crtn_gdttm", "begin_ts", "end_ts")


def rests_known_on_day(key: tuple, pieces: pa.Table) -> pa.Table:
    """The rests that are known at some begin of the day, each with its latest creation time.

    ``pieces`` are those of one pilot and block that some begin of the day may see. Of the
    begins between two recordings only the first is looked at; it sees the most.
    """
    pieces = pieces.sort_by("begin_ts")
    created, begins, ends = (pieces[c].cast(pa.int64()).to_numpy() for c in ("crtn_gdttm", "begin_ts", "end_ts"))
    on_day = np.unique(begins[pieces["begins_on_day"].to_numpy()])
    _, first = np.unique(np.searchsorted(np.sort(created), on_day), return_index=True)
    latest: dict[tuple[int, int], int] = {}
    for at in on_day[first]:
        seen = np.flatnonzero(created[np.searchsorted(begins, at):] < at) + np.searchsorted(begins, at)
        reach = np.maximum.accumulate(ends[seen])
        starts = np.flatnonzero(np.r_[True, begins[seen][1:] > reach[:-1]])
        known = int(created[seen].max())
        for rest in zip(begins[seen][starts].tolist(), reach[np.r_[starts[1:] - 1, len(seen) - 1]].tolist()):
            latest[rest] = max(latest.get(rest, known), known)
    times = [pa.array(c, pa.int64()).cast(pa.timestamp("us")) for c in (list(latest.values()), [b for b, _ in latest], [e for _, e in latest])]
    return pa.table([pa.array([key[0].as_py()] * len(latest), pa.string()), *times], names=PIECE_COLUMNS)


def crowded_rest_chains(pieces: DataFrame, rules: Rules) -> DataFrame:
    """:func:`known_rest_chains` for blocks with very many pieces, without pairing them.

    A begin sees the pieces recorded before it that begin no earlier. Those recorded and
    beginning on other days are seen by every begin of the days between, so they are merged
    per day of recording and day of begin before they are handed to these days. What is
    left for a day are the pieces recorded or beginning on it.
    """
    block = ["empl_id", "block"]
    pieces = pieces.where("crtn_gdttm < begin_ts").select(
        *block, "crtn_gdttm", "begin_ts", "end_ts", day_number("begin_ts").alias("begin_day"),
        F.greatest(day_number("crtn_gdttm"), day_number("block") - 1).alias("seen_day"))
    days = [*block, "seen_day", "begin_day"]
    far = assign_islands(pieces.where("begin_day - seen_day > 1"), days, island_col="island", split_days=None)
    far = far.groupBy(*days, "island").agg(F.max("crtn_gdttm").alias("crtn_gdttm"), F.min("begin_ts").alias("begin_ts"), F.max("end_ts").alias("end_ts"))
    between = far.withColumn("day", F.explode(F.expr("sequence(seen_day + 1, begin_day - 1)")))
    own_days = pieces.withColumn("day", F.explode(F.array_distinct(F.array("seen_day", "begin_day"))))
    columns = [*block, "day", "crtn_gdttm", "begin_ts", "end_ts", F.expr("day = begin_day").alias("begins_on_day")]
    by_day = own_days.select(*columns).unionByName(between.select(*columns)).groupBy(*block, "day")
    return by_day.applyInArrow(rests_known_on_day, "empl_id string, crtn_gdttm timestamp_ntz, begin_ts timestamp_ntz, end_ts timestamp_ntz")


def known_rest_chains(blocks: DataFrame, rules: Rules, crowded: int = CROWDED_BLOCK) -> DataFrame:
    """Join adjoining rest pieces into one rest only where each piece was recorded
    before the other began (:func:`reduce_chains` finishes the job).

    ``blocks`` are the pieces from :func:`rest_blocks`. Where all pieces of a block were
    recorded before the block began, each was known to every other, so the
    block is one rest with the latest creation time; no pieces are compared.

    In the other blocks, what is known at a begin changes only when a piece is recorded.
    Of the begins between two recordings the first one sees all that the later ones see,
    so it alone is an anchor. The pieces of an anchor are those recorded before it that
    begin no earlier; they take the latest creation time among them and are merged per
    creation time. A piece recorded after its own begin needs no anchor: the first piece
    that it could join begins later, was known by then, and sees at least as much.

    Anchors meet pieces in pairs, whose number grows with the square of a block. Blocks of
    ``crowded`` pieces or more go through :func:`crowded_rest_chains`, with the same rests.
    """
    block = ["empl_id", "block"]
    spans = blocks.groupBy(block).agg(F.max("end_ts").alias("end_ts"), F.max("crtn_gdttm").alias("crtn_gdttm"), F.count("*").alias("pieces"))
    all_known = F.col("crtn_gdttm") < F.col("block")
    settled = spans.where(all_known).select("empl_id", "crtn_gdttm", F.col("block").alias("begin_ts"), "end_ts")
    unsettled = spans.where(~all_known)
    open_blocks = blocks.join(unsettled.where(F.col("pieces") < crowded).select(block), block)
    full_blocks = blocks.join(F.broadcast(unsettled.where(F.col("pieces") >= crowded).select(block)), block)

    # These blocks have few pieces, so no scan below is split by day.
    begins = open_blocks.where("crtn_gdttm < begin_ts").select(*block, F.col("begin_ts").alias("at"), F.lit(None).cast("timestamp_ntz").alias("recorded"))
    recordings = open_blocks.select(*block, F.col("crtn_gdttm").alias("at"), F.col("crtn_gdttm").alias("recorded"))
    swept = latest_before(begins.union(recordings).distinct(), block, "at", "recorded", "known", split_days=None)
    anchors = swept.where("recorded is null").groupBy(*block, "known").agg(F.min("at").alias("anchor")).drop("known")

    # A piece waits from its recording to its begin and meets the anchors of those days.
    waits = F.sequence(day_number(F.least(F.greatest("crtn_gdttm", "block"), F.col("begin_ts"))), day_number("begin_ts"))
    waiting = open_blocks.withColumn("day", F.explode(waits))
    members = waiting.join(anchors.withColumn("day", day_number("anchor")), [*block, "day"]).where(
        (F.col("crtn_gdttm") < F.col("anchor")) & (F.col("anchor") <= F.col("begin_ts")))
    latest = F.max("crtn_gdttm").over(Window.partitionBy("empl_id", "anchor"))
    tagged = members.select("empl_id", latest.alias("crtn_gdttm"), "begin_ts", "end_ts").distinct()
    joined = coalesce_periods(tagged, ["empl_id", "crtn_gdttm"], split_days=None)
    return joined.unionByName(settled.select(*joined.columns)).unionByName(crowded_rest_chains(full_blocks, rules))


def prospective_rest(status_periods: DataFrame, blank_days: DataFrame, full_schedule: DataFrame,
                     rules: Rules) -> DataFrame:
    """Rest known in advance per pilot, its hours, and the window over which a rest of
    30 h or more satisfies the 30-in-168 rule: ``[begin + 30 h, end + 138 h)``."""
    return rest_from_pieces(rest_pieces(status_periods, blank_days, full_schedule, rules), rules)


def with_cover(chains: DataFrame, rules: Rules) -> DataFrame:
    """Hours of each rest and the cover window of rests of 30 h or more."""
    secs = seconds_between("begin_ts", "end_ts")
    long_enough = secs >= rules.rest_min_seconds
    return chains.select(
        "empl_id", "crtn_gdttm", "begin_ts", "end_ts",
        (secs / F.lit(3600.0)).alias("rest_hours"),
        F.when(long_enough, add_hours("begin_ts", rules.cover_begin_hours)).alias("cover_begin_ts"),
        F.when(long_enough, add_hours("end_ts", rules.cover_end_hours)).alias("cover_end_ts"))


def rest_from_pieces(pieces: DataFrame, rules: Rules) -> DataFrame:
    """Chain rest pieces, reduce the chains, and add hours and the cover window."""
    return with_cover(reduce_chains(known_rest_chains(rest_blocks(pieces, rules), rules), rules), rules)
