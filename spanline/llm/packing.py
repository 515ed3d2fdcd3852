"""Packing documents into training sequences by the sum-of-squares rule.

A document with more tokens than a sequence is cut into full sequences, after a first
piece with the rest. Short pieces go into shared sequences: each goes where the sum of
the squared counts of open sequences per free length becomes smallest. The rule keeps
many different gaps open, so that later pieces fill them exactly. A new sequence is opened
only for a piece that no open one has room for.

Short pieces are dealt at random to groups of bounded size, which are packed side by side.
A null text counts as empty and holds the end id alone. Null and repeated ids and repeated rows are packed
like any others, other columns are ignored, and an empty table gives no piece.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.tables import kept, read_table
from spanline.llm.tokens import text_encoder

SEQUENCE = 2048
END_ID = 0
#: Short pieces packed by one task, so that its work stays bounded.
GROUP_PIECES = 25_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def cut(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Encode each document, append the end id and cut what is longer than a sequence."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode([text.as_py()])[0] + end
                count = len(ids) // 4
                bounds = [0, *range(count % sequence or sequence, count + 1, sequence)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def place(lengths: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest pieces first."""
    open_by_gap: list[list[int]] = [[] for _ in range(sequence + 1)]
    counts = np.zeros(sequence + 1, np.int64)  # of open sequences by gap; a full one counts as none
    numbers, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        after = 2 * counts[: sequence - length + 1] + 1
        after[0] = 0
        change = after - 2 * counts[length:] + 1
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = np.iinfo(np.int64).max - 1  # a new sequence, where no open one has room
        gap = length + int(np.argmin(change))
        if gap == sequence:
            number, opened = opened, opened + 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        numbers[at], offsets[at] = number, sequence - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
            counts[gap - length] += 1
    return numbers, offsets


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece a sequence and an offset there."""
    full, short = pieces.filter(F.col("length") == sequence), pieces.filter(F.col("length") < sequence)
    groups = max(1, -(-short.count() // GROUP_PIECES))
    row = F.monotonically_increasing_id()
    dealt = short.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", row), F.lit(groups)))

    def pack_group(rows: pa.Table) -> pa.Table:
        numbers, offsets = place(rows["length"].to_numpy(), sequence)
        numbers += rows["group"].to_numpy() << 32
        return rows.drop_columns("group").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    packed = dealt.groupBy("group").applyInArrow(pack_group, PLACED)
    alone = full.withColumn("sequence_id", -1 - row).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    return pack(kept(cut(documents, tokenizer), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
