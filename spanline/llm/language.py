"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is bound into
one vector: the first letter's vector moved by two places, times the second's moved by
one, times the third's. The runs of all texts of a language, added up, are its prototype.
A text is given the language whose prototype has the greatest cosine with its own sum.

As the prototypes are fixed once learned, each run's product with each of them is looked
up in a table. Vectors of different runs are at right angles but for noise, so the length
of a text's sum follows from how often each run occurs.

A null text, or one without a letter, is ``und`` with score 0, as is every text when no
language was learned. Equal cosines go to the language first in order. Texts to learn
from without a language are left out. Other columns are kept by ``predict``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.tables import read_table
from spanline.llm.wordhash import slices

DIMENSIONS = 2048
#: 0 is what parts words, 1 to 26 are a to z, and all other letters share the rest.
LETTERS = 64
RUNS = LETTERS**3
UNKNOWN = "und"
SEED = 20
#: Least cosine of a text in a learned language, for texts of at least so many runs. Random letters and unrelated
#: languages stay below it, but shorter texts cannot be told apart.
LEAST_COSINES = {0: 0.0, 32: 0.06, 64: 0.125, 1024: 0.15, 4096: 0.2, 16384: 0.3}


class Profiles(NamedTuple):
    """Learned languages and, for each, the cosine part that a run of letters adds."""

    languages: list[str]
    products: np.ndarray


@functools.cache
def letter_numbers() -> np.ndarray:
    """The number of every code point's letter, upper and lower case alike."""
    numbers = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            lower = ord(chr(point).lower()[0])
            numbers[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 2**32 % (LETTERS - 27)
    return numbers


@functools.cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors in the first, second and third place of a run."""
    vectors = np.random.default_rng(SEED).choice(np.array([-1.0, 1.0]), (LETTERS, DIMENSIONS))
    return np.roll(vectors, 2, 1), np.roll(vectors, 1, 1), vectors


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each run of three letters, and where each text's runs begin and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(f" {text} " for text in texts.to_pylist()).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths + 2)]).astype(np.int64)
    letters = letter_numbers()[points]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    keep[starts[:-1]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[starts]
    letters = letters[keep].astype(np.int32)
    runs = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:] if len(letters) > 2 else np.empty(0, np.int32)
    inside = np.ones(len(runs), bool)
    for last in (bounds[1:] - 1, bounds[1:] - 2):
        inside[last[(last >= 0) & (last < len(runs))]] = False
    bounds = np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(runs))]
    return runs[inside], bounds


def bundle(counts: np.ndarray) -> np.ndarray:
    """The sum of the vectors of all runs, from how often each run occurs."""
    first, second, third = letter_vectors()
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return sum(first[a] * (second * (counts[a] @ third)).sum(0) for a in range(LETTERS) if counts[a].any())


def learn(labelled: DataFrame) -> Profiles:
    """Learn one prototype for each value of ``lang`` from the column ``text``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in slices(whole)):
            runs, bounds = letter_runs(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            owners = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
            for at, lang in enumerate(langs.dictionary.to_pylist()):
                counts[lang] = counts.get(lang, 0) + np.bincount(runs[owners == at], minlength=RUNS)
        for lang, count in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)),
                                              pa.array(np.broadcast_to(bundle(count), DIMENSIONS).astype(np.int64))],
                                             ["lang", "place", "value"])

    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    parts = known.mapInArrow(sums, "lang string, place long, value long")
    # One vector for each language.
    rows = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    table = rows.pivot(index="lang", columns="place", values="value").sort_index()
    prototypes = table.to_numpy(np.float64).reshape(len(table), DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    first, second, third = letter_vectors()
    products = np.empty((len(table), LETTERS, LETTERS, LETTERS), np.float32)
    for at, prototype in enumerate(prototypes / np.maximum(lengths, 1)):
        for a in range(LETTERS):
            products[at, a] = (second * (first[a] * prototype)) @ third.T
    return Profiles(list(table.index), products.reshape(len(table), RUNS))


def score(texts: pa.Array, profiles: Profiles, sure: bool = False) -> tuple[list[str], np.ndarray]:
    """The language of each text and its cosine; if ``sure``, a text below the least cosine for its length has none."""
    runs, bounds = letter_runs(texts)
    lengths = np.diff(bounds)
    owners = np.repeat(np.arange(len(texts)), lengths)
    keys = np.sort(owners * RUNS + runs)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    times = np.diff(np.append(edges, len(keys))).astype(np.float64)
    owners, runs = keys[edges] // RUNS, keys[edges] % RUNS
    squares = np.bincount(owners, times**2, len(texts))
    found = squares > 0
    if not profiles.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    sums = np.array([np.bincount(owners, times * row[runs], len(texts)) for row in profiles.products])
    best = sums.argmax(0)
    cosines = sums.max(0) / np.sqrt(np.maximum(squares, 1) * DIMENSIONS)
    least = np.array(list(LEAST_COSINES.values()))[np.searchsorted(list(LEAST_COSINES), lengths, "right") - 1]
    named = found & (cosines >= least) if sure else found
    return [profiles.languages[k] if ok else UNKNOWN for k, ok in zip(best, named)], np.where(found, cosines.clip(0, 1), 0)


def predict(documents: DataFrame, profiles: Profiles, language: str = "lang_pred", cosine: str = "score",
            sure: bool = False) -> DataFrame:
    """Add the predicted language and its cosine; columns of these names are replaced."""
    rows = documents.drop(language, cosine)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", `{language}` string, `{cosine}` double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            langs, cosines = score(batch.column("text"), profiles, sure)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(cosines, pa.float64())],
                                             [*batch.schema.names, language, cosine])

    return rows.mapInArrow(add, schema)


def remainder(column: str, divisor: int) -> F.Column:
    """The checksum of an id's text, modulo a divisor; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    profiles = learn(documents.filter(~F.col("held_out")))
    return predict(documents.select("doc_id", "held_out", "text"), profiles).drop("text")
