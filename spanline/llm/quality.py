"""Quality rules: counts of a text's faults, and bands for how far it compresses.

Repetitive text compresses too well, random characters hardly at all. The ratio of text
bytes to zstandard bytes is taken over the whole text and over fixed chunks of it. Short
texts compress less, so each length class has its own band. A text is kept if it passes
the basic rules, its whole ratio is in its band, and no more than a quarter of its chunks
are outside theirs.

A null or empty text has no words and fails. Repeated rows get equal results, other
columns are ignored, and an empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.tables import read_table
from spanline.llm.wordhash import SPACES, Words, mixed, run_hashes, slices, words_of

#: Least ratio and greatest ratio for texts of at least so many bytes. From 2,048 bytes on, words of random letters
#: stay below the least ratio (they reach 1.72, later 1.75). Shorter prose compresses no better than they do.
BANDS = {0: (0.0, 2.0), 64: (0.0, 2.6), 256: (1.1, 3.0), 1024: (1.3, 3.6), 2048: (1.74, 3.6), 4096: (1.8, 4.2), 16384: (1.9, 5.0)}
CHUNK_BYTES = 4096
#: Of a text's chunks, the part that may lie outside the band.
ODD_CHUNKS = 0.25
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = b"#*$%&|<>"

COLUMNS = {"doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
           "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
           "compression_ratio": pa.float64(), "odd_chunks": pa.int64()}
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, compression_ratio double, odd_chunks long")

BAND_STARTS = np.array(list(BANDS))
SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Bytes that begin a character of a word.
WORD_CHAR = ~SPACES & (np.arange(256) & 0xC0 != 0x80)


def in_band(size: int, packed: int) -> bool:
    least, most = BANDS[int(BAND_STARTS[np.searchsorted(BAND_STARTS, size, "right") - 1])]
    return least <= size / packed <= most


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Per document, the words inside runs of ``window`` words that it has twice or more."""
    owners = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    runs = run_hashes(words.hashes, window)
    inside = np.flatnonzero(owners[: len(runs)] == owners[window - 1 :]) if len(runs) else np.empty(0, np.int64)
    keys = mixed(runs[inside] + owners[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes), bool)
    for shift in range(window):
        covered[inside[twice] + shift] = True
    return np.bincount(owners[covered], minlength=len(words.bounds) - 1)


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def measure(documents: DataFrame) -> DataFrame:
    """The faults, ratios and verdict of every text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"))
            n_words, repeated = np.diff(words.bounds), repeated_words(words)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            data, ends = words.data.tobytes(), words.text_bounds.tolist()
            lines, ratios, odd, kept = [], [], [], []
            for start, end, bad in zip(ends, ends[1:], failed.tolist()):
                text = data[start:end]
                lines.append(repeated_lines(text))
                packed = len(compressor.compress(text))
                chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
                strange = sum(not in_band(len(chunk), len(compressor.compress(chunk))) for chunk in chunks)
                ratios.append(len(text) / packed)
                odd.append(strange)
                kept.append(not bad and in_band(len(text), packed) and strange <= ODD_CHUNKS * len(chunks))
            values = [batch.column("doc_id"), n_words, per_document(WORD_CHAR[words.data], words.text_bounds),
                      per_document(SYMBOL[words.data], words.text_bounds), lines, repeated, failed, kept, ratios, odd]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) if not isinstance(x, pa.Array) else x.cast(kind)
                                              for x, kind in zip(values, COLUMNS.values())], list(COLUMNS))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document."""
    return measure(read_table(spark, folder, "documents"))
