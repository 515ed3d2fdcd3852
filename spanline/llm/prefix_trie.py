"""Shared beginnings of conversations, as the nodes of a trie, for reuse of computed prefixes.

A node is a distinct sequence of first turns (role and text). Conversations that are equal
from end to end are collapsed first, so a conversation repeated a million times is walked once.

1. Every conversation becomes one row with a digest of its whole sequence. Equal digests are
   one weighted sequence; the ids that end there make its list of ends.
2. A sequence that is a proper prefix of another one is no leaf; an anti-join finds the leaves.
3. The prefixes of the distinct sequences are added up by digest, each with its weight.

Digests have 128 bits and hold the place, role and text of every turn before, so texts are read
once and never shuffled after that. Turns are ordered by ``turn``, null first, and those of one
number by their content; one conversation's turns are sorted in one task, which spills to disk.
A null role or text is empty. Repeated rows are turns like others.
An empty table has no node. Rows without a conversation id are ignored, and so are other columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.llm.tables import kept

NODE = ["high", "low"]
#: Ids joined to one text before they are digested: 2 ** END_BITS neighbouring numbers.
END_BITS = 13


def digested_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its depth, the digest of all turns up to it, and that of the turns before it."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.xxhash64(F.lit(k), *said).alias(c) for k, c in enumerate(NODE)],
        F.octet_length(said[1]).cast("long").alias("bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), *NODE)
    turns = turns.select("conv_id", *NODE, "bytes", F.row_number().over(in_order).cast("long").alias("depth"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    before = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    placed = [F.xxhash64(F.lit(k), "depth", *NODE) for k, _ in enumerate(NODE)]
    turns = turns.select("conv_id", "depth", "bytes", *[x.alias(c) for x, c in zip(placed, NODE)],
                         F.lead("depth").over(by_depth).isNull().alias("last"))
    parents = [F.coalesce(F.bit_xor(c).over(before), F.lit(0)) for c in NODE]
    return turns.select("conv_id", "depth", "bytes", "last", *[p.alias(f"parent_{c}") for p, c in zip(parents, NODE)],
                        *[p.bitwiseXOR(F.col(c)).alias(c) for p, c in zip(parents, NODE)])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas.

    Ids are joined in blocks of neighbouring numbers, and the blocks of a node are streamed through
    the digest, so no list of ids is ever in memory as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if node == (high, low):
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (high, low), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, sha.hexdigest())], [*NODE, "ends_sha256"])

    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", END_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    streamed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return streamed.select(*NODE, "ids").mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``conversations`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; ``turnless`` may add
    the ``conv_id`` of conversations without a turn, which only the root counts.

    A node is named by its smallest conversation ``conv_id`` and its ``depth``: its last turn is turn
    number ``depth`` there. ``saved_tokens`` counts the bytes that need not be computed again below and
    at the node when all conversations share what they have in common.
    """
    turns = kept(digested_turns(conversations), "trie_turns")
    ends = turns.filter("last").select("conv_id", "depth", *NODE)
    if turnless is not None:
        none = F.lit(0).cast("long")
        empty = turnless.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        ends = ends.union(empty.join(ends, "conv_id", "left_anti").select("conv_id", none, none, none))
    ends = kept(ends, "trie_ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("weight"))

    steps = turns.join(sequences.select("conv_id", "weight"), "conv_id").drop("last")
    inner = steps.select(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    roots = sequences.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "bytes")],
                             *[F.lit(None).cast("long").alias(f"parent_{c}") for c in NODE],
                             *[F.lit(0).cast("long").alias(c) for c in NODE], "weight")
    steps = kept(steps.unionByName(roots).join(leaves, "conv_id", "left"), "trie_steps")

    # A node's turn is stored once, by the sequence that names the node; all others save it.
    stored = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"))
    stored = stored.select("conv_id", "depth", F.lit(1).alias("stored"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    saved = F.sum(F.col("bytes") * (F.col("weight") - F.coalesce("stored", F.lit(0)))).over(below)
    nodes = steps.join(stored, ["conv_id", "depth"], "left").withColumn("saved", saved).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        *[F.first(f"parent_{c}").alias(f"parent_{c}") for c in NODE])
    nodes = kept(nodes, "trie_nodes")

    children = nodes.filter("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(c).alias(f"parent_{c}") for c in NODE])
    out = nodes.join(children, NODE, "left").join(end_digests(ends), NODE, "left").join(parents, [f"parent_{c}" for c in NODE], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                      "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
