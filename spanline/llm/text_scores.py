"""Language-model scores of texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with the counts of what followed them in the training
texts. A byte is predicted from the longest context seen. If it never followed there, the
model escapes to the context shorter by one byte, where bytes that the longer one has seen
are excluded. The chance of an escape is estimated from how many different bytes followed.
Below the empty context all bytes not seen yet are equally likely.

All strings of a context and a byte stay in a Spark table, however many there are. Chances
of strings that are frequent in the texts to score are looked up while a text is read. Rare
strings, too many to send around, are joined. Only the trie of strings of up to three bytes,
which has a greatest size, is sent to all tasks.

The plain word-frequency score is given next to it, by frequent and rare words in the same way.

Texts are read with A to Z in lower case and end with an end mark, which is predicted too.
A null text counts as empty. Without training texts every byte is equally likely. Ids must
be unique and not null; other columns are ignored, and an empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.language import remainder
from spanline.llm.tables import kept, read_table
from spanline.llm.wordhash import FOLD, slices, words_of

#: Bytes of context.
ORDER = 4
#: Bytes of the longest strings whose trie is sent to all tasks.
SHORT = 3
#: Strings that a task holds at once while it counts them, and while it finds their chances.
COUNTED = 8_000_000
BLOCK = 1_000_000
#: A byte that no text has; it stands before and after each text.
EDGE = 0xFF
#: A word or string is frequent from this part of all on, so that there are few enough to broadcast.
FREQUENT = 2.0**-20


class Level(NamedTuple):
    """Strings of one length, in order: a context and the byte that followed, with its count.

    ``contexts`` are the distinct contexts, with the sum of their counts and the number of
    different bytes, and both for the next shorter context without the bytes seen here.
    """

    strings: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    total_below: np.ndarray
    kinds_below: np.ndarray


def byte_strings(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end mark the string of ``length`` bytes that ends there, and the texts' bounds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edge = bytes([EDGE])
    data = FOLD[np.frombuffer(b"".join(edge * (length - 1) + text + edge for text in texts.to_pylist()), np.uint8)]
    sizes = np.array([len(text.as_buffer()) for text in texts], np.int64) + 1
    strings = np.zeros(len(data) - length + 1, np.uint64)
    for k in range(length):
        strings = strings << np.uint64(8) | data[k : len(data) - length + 1 + k]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return strings[np.arange(bounds[-1]) + np.repeat(np.arange(len(sizes)) * (length - 1), sizes)], bounds


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[edges], np.add.reduceat(counts, edges) if len(edges) else counts


def string_counts(texts: DataFrame, length: int) -> DataFrame:
    """How often each string of ``length`` bytes stands in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            new = np.unique(byte_strings(batch.column("text"), length)[0], return_counts=True)
            keys, counts = summed(np.concatenate([keys, new[0]]), np.concatenate([counts, new[1]]))
            if len(keys) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["string", "n"])
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["string", "n"])

    return texts.select("text").mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))


def trie(strings: np.ndarray, counts: np.ndarray, length: int, shorter: list[Level]) -> list[Level]:
    """The levels up to strings of ``length`` bytes, on top of those of shorter strings."""
    by_length = [summed(strings, counts)]
    for size in range(length - 1, len(shorter), -1):
        by_length.append(summed(by_length[-1][0] & np.uint64((1 << 8 * size) - 1), by_length[-1][1]))
    levels = list(shorter)
    for size, (strings, counts) in enumerate(reversed(by_length), len(shorter) + 1):
        above = strings >> np.uint64(8)
        contexts, total = summed(above, counts)
        kinds = summed(above, np.ones(len(above), np.int64))[1]
        if levels:
            low = levels[-1]
            suffix = np.uint64((1 << 8 * (size - 1)) - 1)
            seen = summed(above, low.counts[np.searchsorted(low.strings, strings & suffix)])[1]
            at = np.searchsorted(low.contexts, contexts & (suffix >> np.uint64(8)))
            below = low.total[at] - seen, low.kinds[at] - kinds
        else:
            below = np.zeros(len(contexts), np.int64), 256 - kinds
        levels.append(Level(strings, counts, contexts, total, kinds, *below))
    return levels


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


def log_chances(strings: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The log10 chance of each string's last byte after the others."""
    out = np.zeros(len(strings))
    open_, total, kinds = np.arange(len(strings)), np.full(len(strings), -1), np.zeros(len(strings), np.int64)
    for length in range(len(levels), 0, -1):
        level, now = levels[length - 1], strings[open_] & np.uint64((1 << 8 * length) - 1)
        at, known = find(level.contexts, now >> np.uint64(8))
        if not len(level.contexts):
            continue
        fresh = total < 0  # no longer context was seen, so nothing is excluded
        total, kinds = np.where(fresh, level.total[at], total), np.where(fresh, level.kinds[at], kinds)
        place, seen = find(level.strings, now)
        whole = np.maximum(total + kinds, 1)
        chance = np.where(seen, level.counts[place], np.where(total > 0, kinds, whole)) / whole
        out[open_] += np.where(known, np.log10(np.maximum(chance, 1e-300)), 0)
        left = ~seen
        total = np.where(known, level.total_below[at], -1)[left]
        kinds, open_ = level.kinds_below[at][left], open_[left]
    out[open_] -= np.log10(np.where(total < 0, 256, np.maximum(kinds, 1)))
    return out


def string_chances(wanted: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 chance of each string of ``wanted`` after the training texts, next to its count there.

    Strings whose contexts end in the same SHORT bytes are looked at together, as longer levels
    of the trie need no others. With contexts of four bytes these are at most 65,536.
    """
    counts = kept(string_counts(training, order + 1), "strings")
    # At most 256 ** SHORT strings, however large the texts are.
    ends = counts.groupBy(F.col("string").bitwiseAND((1 << 8 * SHORT) - 1).alias("string")).agg(F.sum("n").alias("n")).toArrow().to_pandas()
    short = trie(ends["string"].to_numpy(np.int64).view(np.uint64), ends["n"].to_numpy(np.int64), SHORT, [])

    def chances(strings: np.ndarray, trained: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known, asked = trained > 0, n > 0
        levels = trie(strings[known], trained[known], order + 1, short)
        return pa.RecordBatch.from_arrays([pa.array(strings[asked].view(np.int64)), pa.array(n[asked]),
                                           pa.array(log_chances(strings[asked], levels))], ["string", "n", "chance"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
            if size >= BLOCK:
                ends, strings, trained, n = map(np.concatenate, zip(*held))
                cut = int(np.searchsorted(ends, ends[-1]))  # the last group may go on
                if cut:
                    yield chances(strings[:cut].view(np.uint64), trained[:cut], n[:cut])
                held, size = [[ends[cut:], strings[cut:], trained[cut:], n[cut:]]], size - cut
        if size:
            _, strings, trained, n = map(np.concatenate, zip(*held))
            yield chances(strings.view(np.uint64), trained, n)

    none = F.lit(0).cast("long")
    both = counts.select("string", F.col("n").alias("trained"), none.alias("n")).union(wanted.select("string", none, "n"))
    end = F.shiftright("string", 8).bitwiseAND((1 << 8 * SHORT) - 1).alias("end")
    grouped = both.select(end, "string", "trained", "n").repartition("end").sortWithinPartitions("end")
    return grouped.mapInArrow(look_up, "string long, n long, chance double")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, by its hash, stands in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words, counts = np.unique(words_of(batch.column("text"), fold_case=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document by the model and by the word frequencies of the training texts."""
    strings = kept(string_chances(string_counts(documents, ORDER + 1), training), "chances")
    # At most 1 / FREQUENT strings can be so frequent.
    often_read = F.col("n") > FREQUENT * strings.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = strings.filter(often_read).toArrow().to_pandas().sort_values("string")
    usual, usual_chances = rows["string"].to_numpy(np.int64), rows["chance"].to_numpy(np.float64)
    counts = kept(word_counts(training), "words")
    texts = training.count()  # each has one end mark, which counts as a word
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + texts, kinds + (texts > 0)
    divisor = total + 0.5 * (kinds + 1)
    # At most 1 / FREQUENT words can be so frequent.
    rows = counts.filter(F.col("n") > FREQUENT * total).toArrow().to_pandas().sort_values("word")
    frequent, often = rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    end_score = float(np.log10((texts + 0.5) / divisor))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            read_strings, ends = byte_strings(batch.column("text"), ORDER + 1)
            read_strings = read_strings.view(np.int64)
            at, seen = find(usual, read_strings)
            chances = np.zeros(len(read_strings))
            chances[seen] = usual_chances[at[seen]]
            unusual = list_array(read_strings[~seen], np.add.reduceat(~seen, ends[:-1], dtype=np.int64))
            found = words_of(batch.column("text"), fold_case=True)
            hashes = found.hashes.view(np.int64)
            place, common = find(frequent, hashes)
            logs = np.zeros(len(hashes))
            logs[common] = np.log10((often[place[common]] + 0.5) / divisor)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[found.bounds]) for x in (logs, common, ~common)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.bounds) + 1), pa.array(sums[1].astype(np.int64) + (texts > 0)),
                 pa.array(sums[0] + end_score), pa.array(np.add.reduceat(chances, ends[:-1])),
                 list_array(hashes[~common], sums[2]), unusual],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "unusual"])

    read_rows = kept(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, unusual array<long>"), "read")
    rare = read_rows.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("doc_id").agg(F.count("n").alias("rare_known"),
                                      F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / divisor)).alias("rare_score"))
    unusual = read_rows.select("doc_id", F.explode("unusual").alias("string")).join(strings.select("string", "chance"), "string")
    unusual = unusual.groupBy("doc_id").agg(F.sum("chance").alias("unusual_score"))
    zero = F.lit(0)
    return read_rows.drop("rare", "unusual").join(rare, "doc_id", "left").join(unusual, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("unusual_score", zero)).alias("score"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 1
    scores = score(documents, documents.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
