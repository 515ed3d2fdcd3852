"""Benchmark decontamination: find test items inside training documents, edited or not.

Runs of three words that are rare in the corpus seed candidates: a document that shares
one with a test item is aligned with it there by the Smith-Waterman method, word by word.
The alignment score, over the score of an unchanged copy, tells how much of the item the
document holds. Case and punctuation do not count.

How rare a run is follows from its words' frequencies in all documents, not from how often
the run itself occurs, so a passage that leaked into very many documents still seeds. Every
item keeps its rarest runs as seeds, even if none is rare.

Items are taken in blocks of bounded size, each compared with all documents. Null or empty
texts on either side match nothing, nor does an item of fewer than three words. Repeated
items or documents are reported each. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.tables import read_table
from spanline.llm.wordhash import PUNCTUATION, run_hashes, slices, words_of

SEED_WORDS = 3
#: The greatest chance, by its words' frequencies, that a run stands at a given place.
RARE = 1e-8
#: Seeds that each item has at least, if it has so many runs.
LEAST_SEEDS = 6
#: Test items compared in one pass over the documents.
BLOCK_ITEMS = 20_000

MATCH, MISMATCH, GAP = 2, -1, -1
#: Part of an unchanged copy's score from which a document counts as contaminated.
LEAST_SCORE = 0.5

FOUND = "doc_id long, item_id long, score double, first_word long, last_word long"


class Item(NamedTuple):
    item_id: int
    words: np.ndarray


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment score, and the first and last place of it in the text."""
    slope = np.arange(len(text) + 1) * -GAP
    above, best = np.zeros(len(text) + 1, np.int64), (0, 0, 0)
    begun = np.arange(len(text) + 1)  # where the alignment that ends here began
    for word in item:
        diagonal = above[:-1] + np.where(text == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row, origin = np.zeros_like(above), np.arange(len(text) + 1)
        row[1:] = np.maximum(np.maximum(diagonal, down), 0)
        origin[1:] = np.where(row[1:] == 0, origin[1:], np.where(diagonal >= down, begun[:-1], begun[1:]))
        raised = row + slope
        source = np.maximum.accumulate(np.where(raised == np.maximum.accumulate(raised), np.arange(len(raised)), 0))
        row, origin = raised[source] - slope, origin[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = int(row[at]), int(origin[at]), at - 1
        above, begun = row, origin
    return best


def item_words(items: list) -> list[Item]:
    """The hashed words of the items that have enough of them."""
    words = words_of(pa.array([item.text for item in items], pa.string()), True, PUNCTUATION)
    all_words = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
    return [Item(item.item_id, w) for item, w in zip(items, all_words) if len(w) >= SEED_WORDS]


def word_chances(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted vocabulary stands in the documents, per word of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            hashes = words_of(batch.column("text"), True, PUNCTUATION).hashes
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            counts += np.bincount(np.where(vocabulary[at] == hashes, at, len(vocabulary)), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["word", "n"])

    # One number for each word of the items.
    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[rows["word"]] = rows["n"]
    return (counts[:-1] + 1) / (counts.sum() + 1)


def rare_seeds(items: list[Item], vocabulary: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hashes in order, with the item and the place in it that each stands for."""
    hashes, owners, places = [], [], []
    for at, item in enumerate(items):
        logs = np.log(chances[np.searchsorted(vocabulary, item.words)])
        chance = sum(logs[k : len(logs) - SEED_WORDS + 1 + k] for k in range(SEED_WORDS))
        chosen = np.union1d(np.flatnonzero(chance <= np.log(RARE)), np.argsort(chance, kind="stable")[:LEAST_SEEDS])
        hashes.append(run_hashes(item.words, SEED_WORDS)[chosen])
        owners.append(np.full(len(chosen), at))
        places.append(chosen)
    hashes, owners, places = map(np.concatenate, (hashes, owners, places))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owners[order], places[order]


def seed_hits(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the words where a seed stands, and the seed; equal seeds give a row each."""
    runs = run_hashes(words, SEED_WORDS)
    first = np.searchsorted(hashes, runs)
    at = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == runs)
    counts = np.searchsorted(hashes, runs[at], "right") - first[at]
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(at, counts), np.repeat(first[at], counts) + steps


def compare(documents: DataFrame, items: list[Item], least_score: float) -> DataFrame:
    """Documents that hold one of the items, with the best alignment for each pair."""
    vocabulary = np.unique(np.concatenate([item.words for item in items]))
    hashes, owners, places = rare_seeds(items, vocabulary, word_chances(documents, vocabulary))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"), True, PUNCTUATION)
            at, seed = seed_hits(words.hashes, hashes)
            doc = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + SEED_WORDS <= words.bounds[doc + 1]
            at, seed, doc = at[inside], seed[inside], doc[inside]
            item, begin = owners[seed], at - places[seed]
            order = np.lexsort((begin, item, doc))
            doc, item, begin = doc[order], item[order], begin[order]
            sizes = np.array([len(x.words) for x in items])[item]
            apart = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(begin) > sizes[1:])) + 1
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for a, b in zip([0, *apart], [*apart, len(doc)]):
                if a == b:
                    continue
                d, wanted = int(doc[a]), items[item[a]].words
                low = max(words.bounds[d], begin[a] - len(wanted) // 2)
                high = min(words.bounds[d + 1], begin[b - 1] + len(wanted) + len(wanted) // 2)
                score, first, last = align(wanted, words.hashes[low:high])
                found = score, int(low - words.bounds[d]) + first, int(low - words.bounds[d]) + last
                best[d, int(item[a])] = max(best.get((d, int(item[a])), found), found, key=lambda x: x[0])
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[d], items[i].item_id, score / (MATCH * len(items[i].words)), first, last)
                    for (d, i), (score, first, last) in best.items() if score >= least_score * MATCH * len(items[i].words)]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             ["doc_id", "item_id", "score", "first_word", "last_word"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def contaminated(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a test item that it holds, with the score and the words' places."""
    found = documents.sparkSession.createDataFrame([], FOUND)
    items = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for block in batched(items, BLOCK_ITEMS):
        if usable := item_words(list(block)):
            found = found.unionByName(compare(documents, usable, least_score))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a test item or most of one."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
