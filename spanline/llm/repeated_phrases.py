"""Removing passages that occur earlier in the corpus, located by phrase automata.

A window is a run of 20 words. A window whose words also start earlier (in a document with
a smaller id, or earlier in the same one) is a repeat, and its words are removed.

1. Each window is marked by one phrase of six words in it, the one with the smallest hash,
   so that equal windows have equal phrases. Of the 14 other words of a window at least seven
   stand on one side of its phrase. So a passage is confirmed if its phrase recurs together
   with the seven words before it, or with the seven after it; no other can be a repeat.
2. Each document gets the confirmed phrases that it holds. Those of some documents at a time are
   compiled into an Aho-Corasick automaton, and these documents stream through it. That locates
   every place that may be repeated. Each document is streamed once, however many phrases recur.
3. The windows around a phrase form one passage. Of equal passages only the first is looked
   at further: its windows are compared one by one with those of other passages that
   have the same phrase. So a passage that very many documents share costs little.

A null text has no words; one with fewer than 20 words loses nothing. Ids must be unique.
Repeated rows, and other columns, are kept. An empty table gives no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanline.llm.tables import dropped, kept, read_table
from spanline.llm.wordhash import Words, mixed, run_hashes, slices, words_of

WINDOW = 20
PHRASE = 6
#: Words next to a phrase that must recur with it.
BESIDE = 7
#: Bits of a word's hash that stand for the word in a phrase, and bits for the words beside the phrase.
LETTER_BITS = 7
BESIDE_BITS = 64 - PHRASE * LETTER_BITS
#: Low bits that hold a place while phrases are compared by hash.
PLACE_BITS = np.uint64(28)


class Passages(NamedTuple):
    """Runs of windows that one phrase marks: place of the phrase, first window and number of windows."""

    phrases: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def letters_of(words: Words) -> np.ndarray:
    """One small letter for each word."""
    return (words.hashes >> np.uint64(64 - LETTER_BITS)).astype(np.uint8)


def phrase_keys(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The letters of the phrases at the places, as one number each."""
    keys = np.zeros(len(places), np.uint64)
    for k in range(PHRASE):
        keys = keys << np.uint64(LETTER_BITS) | letters[places + k]
    return keys


def passages_of(words: Words) -> Passages:
    owners = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if len(owners) < WINDOW:
        return Passages(*[np.empty(0, np.int64)] * 3)
    rank = run_hashes(words.hashes, PHRASE)
    rank = rank >> PLACE_BITS << PLACE_BITS | np.arange(len(rank), dtype=np.uint64)
    width, reach = 1, WINDOW - PHRASE + 1
    while width < reach:  # the least of ever more phrases
        step = min(width, reach - width)
        rank, width = np.minimum(rank[:-step], rank[step:]), width + step
    place = (rank & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    windows = np.flatnonzero(owners[: len(place)] == owners[WINDOW - 1 :])
    place = place[windows]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return Passages(place[starts], windows[starts], np.diff(np.append(starts, len(place))))


def confirmed_phrases(documents: DataFrame) -> DataFrame:
    """Per document, its phrases that occur twice or more with the same words on one side; a phrase may be listed twice.

    Documents that are read together send one row for a phrase that several of them share, so a
    phrase of very many documents has few rows.
    """

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"))
            places, runs = passages_of(words).phrases, run_hashes(words.hashes, BESIDE)
            phrases = phrase_keys(letters_of(words), places) << np.uint64(BESIDE_BITS)
            document, keys, holders = np.searchsorted(words.bounds, places, "right") - 1, [], []
            after, before = places + PHRASE + BESIDE <= words.bounds[document + 1], places - BESIDE >= words.bounds[document]
            for side, (at, inside) in enumerate(((places + PHRASE, after), (places - BESIDE, before))):
                beside = runs[at[inside]] >> np.uint64(65 - BESIDE_BITS) << np.uint64(1) | np.uint64(side)
                keys.append(phrases[inside] | beside)
                holders.append(document[inside])
            keys, holders = np.concatenate(keys), np.concatenate(holders)
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], batch.column("doc_id").take(pa.array(holders[order]))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            counts = np.diff(np.append(first, len(keys)))
            several = np.repeat(counts > 1, counts)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(counts > 1, counts, 0))]), pa.int32()),
                                             ids.filter(pa.array(several)), mask=pa.array(counts == 1))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), ids.take(pa.array(first)), lists], ["key", "doc_id", "holders"])

    found = documents.mapInArrow(sides, "key long, doc_id long, holders array<long>")
    again = found.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1 or holders is not null")
    phrase = F.shiftrightunsigned("key", BESIDE_BITS).alias("phrase")
    held = again.select(phrase, F.explode(F.coalesce("holders", F.array("doc_id"))).alias("doc_id"))
    return held.groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))


def automaton_of(phrases: np.ndarray) -> ahocorasick.Automaton:
    """The automaton of some phrases, one at least."""
    automaton = ahocorasick.Automaton()
    shifts = np.arange(PHRASE - 1, -1, -1) * LETTER_BITS
    letters = (phrases[:, None] >> shifts & (1 << LETTER_BITS) - 1).astype(np.uint8).tobytes().decode("latin-1")
    for at in range(0, len(letters), PHRASE):
        automaton.add_word(letters[at : at + PHRASE], 1)
    automaton.make_automaton()
    return automaton


def locate(documents: DataFrame) -> DataFrame:
    """Every passage marked by one of the ``phrases`` of the documents, with the hashes of its windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            automaton = automaton_of(np.unique(batch.column("phrases").flatten().to_numpy()))
            words = words_of(batch.column("text"))
            found, letters = passages_of(words), letters_of(words)
            ends = np.fromiter((end for end, _ in automaton.iter(letters.tobytes().decode("latin-1"))), np.int64)
            here = np.zeros(len(letters) + 1, bool)
            here[ends - PHRASE + 1] = True
            here = here[found.phrases]
            names = run_hashes(words.hashes, PHRASE)
            places, starts, counts = (x[here] for x in found)
            hashes = run_hashes(words.hashes, WINDOW)
            doc = np.searchsorted(words.bounds, starts, "right") - 1
            same = mixed(hashes[starts] + mixed(hashes[starts + counts - 1] + counts.astype(np.uint64))).view(np.int64) if len(starts) else starts
            offsets = np.concatenate([[0], np.cumsum(counts)])
            inside = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            windows = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[inside].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[places].view(np.int64)), pa.array(same), batch.column("doc_id").take(pa.array(doc)),
                 pa.array((starts - words.bounds[doc]).astype(np.int32)), windows], ["phrase", "passage", "doc_id", "start", "windows"])

    return documents.mapInArrow(find, "phrase long, passage long, doc_id long, start int, windows array<long>")


def repeats(documents: DataFrame) -> DataFrame:
    """Runs of repeated windows: document, first window and number of windows."""
    phrases = confirmed_phrases(documents).withColumnRenamed("doc_id", "_id")
    holding = documents.join(phrases, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    located = kept(locate(holding), "located")

    at = F.struct("doc_id", "start")
    first = located.groupBy("phrase", "passage").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    first = kept(first.select("phrase", "passage", "first.*"), "first_passages")
    place = first.select("phrase", "passage", at.alias("first"))
    again = located.select("phrase", "passage", "doc_id", "start", F.size("windows").alias("n"))
    again = again.join(place, ["phrase", "passage"]).filter(at != F.col("first")).select("doc_id", "start", "n")

    several = first.groupBy("phrase").agg(F.min("passage").alias("low"), F.max("passage").alias("high")).filter("low != high")
    windows = first.join(several.select("phrase"), "phrase").select("doc_id", "start", F.posexplode("windows").alias("k", "window"))
    windows = windows.select("window", "doc_id", (F.col("start") + F.col("k")).alias("start"))
    earliest = windows.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = windows.join(earliest.select("window", "first"), "window").filter(at != F.col("first"))
    found = kept(again.union(later.select("doc_id", "start", F.lit(1).alias("n"))), "repeats")
    dropped(first, located)
    return found


def without_repeats(documents: DataFrame, words: str = "n_words", removed: str = "n_removed") -> DataFrame:
    """The documents without their repeated words, and two columns with the words they had and lost.

    What is left of a text stays as it was; a space stands where words were removed.
    """
    runs = repeats(documents.select(F.col("doc_id").cast("long"), "text"))
    by_document = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "n")).alias("_runs"))
    rows = documents.drop(words, removed).join(by_document, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    names = [name for name in rows.columns if name != "_runs"]
    schema = StructType([field for field in rows.schema if field.name != "_runs"]).add(words, "long").add(removed, "long")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = words_of(batch.column("text"))
            text, texts, lost = found.data.tobytes(), batch.column("text").to_pylist(), []
            for k, runs in enumerate(batch.column("_runs")):
                count = int(found.bounds[k + 1] - found.bounds[k])
                if not runs.is_valid:
                    lost.append(0)
                    continue
                runs = runs.values.flatten()
                edges = np.zeros(count + 1, np.int64)
                np.add.at(edges, runs[0].to_numpy(), 1)
                np.add.at(edges, runs[0].to_numpy() + runs[1].to_numpy() + WINDOW - 1, -1)
                gone = np.concatenate([[True], np.cumsum(edges[:-1]) > 0, [True]])
                begins = found.starts[found.bounds[k] + np.flatnonzero(gone[:-1] & ~gone[1:])[: count + 1]] if not gone.all() else []
                ends = found.ends[found.bounds[k] + np.flatnonzero(~gone[:-1] & gone[1:]) - 1] if not gone.all() else []
                texts[k] = b" ".join([text[a:b] for a, b in zip(begins, ends)]).decode()
                lost.append(int(gone[1:-1].sum()))
            columns = [pa.array(texts, batch.schema.field(name).type) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(found.bounds)), pa.array(lost, pa.int64())],
                                             [*names, words, removed])

    return rows.mapInArrow(remove, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents and describe what is left of each."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (b" ".join((text.as_py() or "").encode().split()) for text in batch.column("text"))
            sums = pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), sums],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    rows = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
