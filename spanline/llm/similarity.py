"""Near-duplicate documents: exact Jaccard join of word-shingle sets, by set relations.

Sets are compared through lists: for each shingle, the sets that have it among their
first, rarest shingles. Two relations between sets save most of the work.

* Lists are cut into blocks of sets of like size. A set skips the blocks whose sizes cannot
  reach the similarity, and in the others every set whose place for the shingle leaves too
  few shingles behind it.
  A short bitmap of each set, the parity of its hashes, bounds how much two sets share and
  skips most of the rest.
* What one set is linked with follows from what a highly similar set is linked with. Each
  set is first compared with a few leaders of its lists. Sets joined so are one class, and
  only sets of different classes are compared further.

So a large group of near copies costs a few comparisons a member, and no link between
different classes is lost. Documents with equal sets are compared once.

A null text, or one without words, has an empty set and stays alone. A text shorter than a
shingle has its whole word sequence as its one shingle. Ids must be unique and not null;
other columns are ignored. An empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.llm.components import components
from spanline.llm.tables import dropped, kept, read_table
from spanline.llm.wordhash import mixed, run_hashes, slices, words_of

SHINGLE = 4
PERCENT = 85
#: A shingle is frequent from this part of all shingles on, so that those to broadcast take 64 MB at most.
FREQUENT = 2.0**-22
#: Shingles that a task counts at once to find frequent ones.
COUNTED = 1 << 22
#: Leaders that each set is compared with before classes are formed.
LEADERS = 8
#: Bits that mark values to be read again; a value marked by chance is only read in vain.
MARK_BITS = 27
#: 64-bit parts of the parity bitmap of a set of up to PARITY_SIZE shingles; four times as many for each four times as large.
PARITY_PARTS = 16
PARITY_SIZE = 1000


def shingle_sets(batch: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words = words_of(batch.column("text"), fold_case=True)
    texts = (words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:]))
    return [np.unique(run_hashes(x, min(shingle, len(x)))) if len(x) else x for x in texts]


def set_key(values: np.ndarray) -> int:
    """A 64-bit key of a set."""
    return int(mixed(np.array([values.sum(dtype=np.uint64) ^ mixed(values).sum(dtype=np.uint64)]))[0].astype(np.int64))


def frequent_shingles(documents: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are more than a set part of all, with their rough counts, in order of hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def often() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            top = counts > max(2, FREQUENT * counts.sum())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(values[top].view(np.int64), 0)), pa.array(np.append(counts[top], 0)),
                 pa.array(np.append(np.zeros(top.sum(), np.int64), counts.sum()))], ["shingle", "n", "total"])

        for batch in (part for whole in batches for part in slices(whole)):
            held += shingle_sets(batch, shingle)
            if sum(map(len, held)) >= COUNTED:
                yield often()
                held = []
        if held:
            yield often()

    counts = kept(documents.select("text").mapInArrow(count, "shingle long, n long, total long"), "frequent")
    total = counts.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    # At most 1 / FREQUENT shingles can be so frequent.
    rows = counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") > max(8, FREQUENT * total)).toArrow().to_pandas()
    dropped(counts)
    values, order = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    by_hash = np.argsort(values)
    return values[by_hash], order[by_hash]


def marks_of(values: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the 64-bit numbers in the column ``value``."""
    bit = F.shiftrightunsigned("value", 64 - MARK_BITS)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(value, {64 - MARK_BITS}) & 63 as int))")
    parts = values.groupBy(F.shiftright(bit, 6).alias("part")).agg(F.bit_or(one).alias("bits")).toArrow().to_pandas()
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    marks[parts["part"]] = parts["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def marked(values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bits = values >> np.uint64(64 - MARK_BITS)
    return (marks[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def first_shingles(own: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The rarest shingles of a set, of which two similar sets must share one."""
    values, counts = frequent
    if len(values):
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        own = own[np.argsort(np.where(values[at] == own, counts[at], 0), kind="stable")]
    return own[: len(own) + percent * len(own) // -100 + 1]


def in_mixed_lists(rows: DataFrame, column: str) -> DataFrame:
    """The rows of shingles that have several values in the column. Rows are shuffled once, by shingle."""
    own_list = Window.partitionBy("shingle")
    rows = rows.withColumn("low", F.min(column).over(own_list)).withColumn("high", F.max(column).over(own_list))
    return rows.filter("low != high").drop("low", "high")


def shared_lists(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """For each shingle that is among the first of several sets, these sets, with its place there and the shingle before it.

    Before a set's first shingle stands its key, which no other set has.
    """
    frequent = frequent_shingles(documents, shingle)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, np.ndarray]]]:
        seen: set[int] = set()
        for batch in (part for whole in batches for part in slices(whole)):
            new = []
            for own in shingle_sets(batch, shingle):
                key = set_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    new.append((key, len(own), first_shingles(own, frequent, percent)))
            if new:
                yield new

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new in firsts(batches):
            values, counts = np.unique(np.concatenate([first for _, _, first in new]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int32())], ["value", "n"])

    again = documents.select("text").mapInArrow(tokens, "value long, n int").groupBy("value").agg(F.sum("n").alias("n"))
    marks = marks_of(again.filter("n > 1"))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new in firsts(batches):
            values = np.concatenate([first for _, _, first in new])
            counts = [len(first) for _, _, first in new]
            keep = marked(values, marks)
            columns = [(values.view(np.int64), pa.int64()), (np.repeat(np.array([key for key, _, _ in new]), counts), pa.int64()),
                       (np.repeat(np.array([size for _, size, _ in new]), counts), pa.int32()),
                       (np.concatenate([np.arange(n) for n in counts]), pa.int32()),
                       (np.concatenate([np.append(np.int64(key), first[:-1].view(np.int64)) for key, _, first in new]), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep], kind) for x, kind in columns], ["shingle", "key", "size", "place", "before"])

    rows = kept(documents.select("text").mapInArrow(postings, "shingle long, key long, size int, place int, before long"), "postings")
    lists = kept(in_mixed_lists(rows, "key").distinct(), "lists")
    dropped(rows)
    return lists


def marked_sets(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The whole sets of the documents whose ids are in ``wanted``, and of a few more."""
    marks = marks_of(wanted.select(F.xxhash64("doc_id").alias("value")))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes = batch.column("hash").to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(marked(hashes, marks)))
            sets = pa.array([own.tobytes() for own in shingle_sets(batch, shingle)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "members"])

    hashed = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
    return hashed.mapInArrow(whole, "doc_id long, members binary")


def parity(own: np.ndarray) -> np.ndarray:
    """A bitmap of which hash values, cut short, an odd number of members has."""
    bits = 64 * PARITY_PARTS
    while bits * PARITY_SIZE < len(own) * 64 * PARITY_PARTS:
        bits *= 4
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(bitmap: np.ndarray) -> np.ndarray:
    """The parity bitmap of the same set with only 256 bits."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, 4), axis=0)


def may_be_similar(percent: int, bits: str = "parity") -> F.Column:
    """Whether sets x and y may be similar: each bit that differs stands for a shingle that only one has."""
    differ = F.aggregate(F.zip_with(f"x_{bits}", f"y_{bits}", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, b: a + b)
    far = (100 + percent) * differ > (100 - percent) * (F.col("x_size") + F.col("y_size"))
    like = 100 * F.least("x_size", "y_size") >= percent * F.greatest("x_size", "y_size")
    return like & ((F.size(f"x_{bits}") != F.size(f"y_{bits}")) | ~far)


def plausible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``x_key`` and ``y_key``, as ``a`` and ``b``, that their whole bitmaps allow."""
    for side in "xy":
        pairs = pairs.join(bitmaps.select(*[F.col(c).alias(f"{side}_{c}") for c in ("key", "size", "parity")]), f"{side}_key")
    return pairs.filter(may_be_similar(percent)).select(F.col("x_key").alias("a"), F.col("y_key").alias("b"))


def linked(pairs: DataFrame, bitmaps: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs of set keys ``a`` and ``b`` whose sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = kept(pairs, "pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = kept(bitmaps.select("key", "doc_id").join(keys, "key"), "wanted")
    sets = kept(marked_sets(documents, wanted, shingle).join(wanted, "doc_id").select("key", "members"), "sets")
    x, y = sets.select(F.col("key").alias("a"), F.col("members").alias("x")), sets.select(F.col("key").alias("b"), F.col("members").alias("y"))
    links = kept(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"), "linked")
    dropped(pairs, wanted, sets)
    return links


def leader_pairs(lists: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Each set ``a`` with a few leaders ``b`` of its lists, of each kind the one that it shares most lists with.

    Each kind orders all sets anew, at random, and a list's first set is its leader.
    """
    order = [F.struct(F.xxhash64("key", F.lit(kind)).alias("order"), F.col("key").alias("leader")) for kind in range(LEADERS)]
    # Each row travels once to its list and once, with the list's leaders, to its set; all counts are taken there.
    lists = lists.select("shingle", "key").repartition("shingle")
    leaders = lists.groupBy("shingle").agg(F.array(*[F.min(x)["leader"] for x in order]).alias("leaders"))
    led = lists.join(leaders.hint("merge"), "shingle").filter(F.exists("leaders", lambda x: x != F.col("key"))).select("key", "leaders").repartition("key")
    shared = led.select("key", F.posexplode("leaders").alias("kind", "leader")).filter("key != leader").groupBy("key", "kind", "leader").agg(F.count("*").alias("n"))
    best = shared.groupBy("key", "kind").agg(F.max(F.struct("n", F.negative(F.xxhash64("leader", "kind")).alias("order"), "leader")).alias("best"))
    pairs = best.select(F.col("key").alias("x_key"), F.col("best.leader").alias("y_key")).distinct()
    return plausible(pairs, bitmaps, percent)


def other_pairs(lists: DataFrame, bitmaps: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different classes that may be similar, by size and place in a common list.

    Near copies share whole runs of their first shingles. A pair is taken from the list of the run's first shingle only:
    where both sets have the same shingle before, that one's list has the pair too, at better places.
    """
    rows = lists.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    rows = in_mixed_lists(rows, "root").join(bitmaps.select("key", "brief"), "key")
    rows = rows.withColumn("block", F.floor(F.log("size") / -np.log(percent / 100)).cast("int"))
    x = rows.select("shingle", "block", *[F.col(c).alias(f"x_{c}") for c in ("key", "root", "size", "place", "before", "brief")])
    y = rows.select("shingle", F.explode(F.array(F.col("block") - 1, "block")).alias("block"),
                    *[F.col(c).alias(f"y_{c}") for c in ("key", "root", "size", "place", "before", "brief")])
    within = F.least(F.col("x_size") - F.col("x_place"), F.col("y_size") - F.col("y_place"))
    near = x.join(y, ["shingle", "block"]).filter(
        (F.struct("x_size", "x_key") < F.struct("y_size", "y_key")) & (F.col("x_root") != F.col("y_root")) & (F.col("x_before") != F.col("y_before"))
        & ((100 + percent) * within >= percent * (F.col("x_size") + F.col("y_size")))
        & may_be_similar(percent, "brief"))
    return plausible(near.select("x_key", "y_key").distinct(), bitmaps, percent)


def similar_classes(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document its set's size and the smallest id that links lead to."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = shingle_sets(batch, shingle)
            bitmaps = [parity(x) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([set_key(x) if len(x) else None for x in sets], pa.int64()),
                 pa.array(bitmaps, pa.list_(pa.int64())), pa.array([folded(x) for x in bitmaps], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key", "parity", "brief"])

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    own = kept(documents.mapInArrow(keys, "doc_id long, n_shingles long, key long, parity array<long>, brief array<long>"), "keys")
    lists = shared_lists(documents, shingle, percent)
    listed = own.join(lists.select("key").distinct(), "key", "left_semi")
    bitmaps = listed.groupBy("key").agg(F.first("n_shingles").alias("size"), F.first("parity").alias("parity"), F.first("brief").alias("brief"),
                                           F.min("doc_id").alias("doc_id"))
    bitmaps = kept(bitmaps, "bitmaps")
    links = linked(leader_pairs(lists, bitmaps, percent), bitmaps, documents, shingle, percent)
    pairs = other_pairs(lists, bitmaps, components(links), percent)
    links = links.union(linked(pairs, bitmaps, documents, shingle, percent))
    classes = components(links).withColumnRenamed("id", "key")
    grouped = own.drop("parity", "brief").join(classes, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near-duplicate class of every document."""
    return similar_classes(read_table(spark, folder, "documents"))
