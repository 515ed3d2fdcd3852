"""Token-id files: frequency-ranked ids with separate control bytes.

A file row is a block of consecutive documents. Each block ranks its ids by frequency,
so that common ids need one byte and most others two. Two bits per id, kept apart in
control bytes, give its length. Decoding looks each control byte up in a table that
says where the data bytes of four ids belong.

Documents lie in ascending ``doc_id`` order over all files (a null id first, equal ids
in any order). A null text counts as empty, so such a document holds the end id alone.
Other columns are ignored, and an empty table gives empty files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.tables import kept, read_table
from spanline.llm.tokens import text_encoder

#: Ids after which a block is closed; one document is never split.
BLOCK_IDS = 1 << 20
END_ID = 2

BLOCKS = "part int, start long, doc_ids array<long>, lengths array<long>, ids binary, control binary, data binary"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"

LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: For each control byte, which of the 16 bytes of four 32-bit ids are in the data.
PRESENT = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    ranked = present[np.argsort(-counts[present], kind="stable")]
    ranks = np.zeros(len(counts), "<u4")
    ranks[ranked] = np.arange(len(ranked))
    values = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    values[: len(ids)] = ranks[ids]
    codes = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8)[PRESENT[control].ravel()]
    return ranked.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    present = PRESENT[np.frombuffer(control, np.uint8)].ravel()
    values = np.zeros(len(present), np.uint8)
    values[present] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[values.view("<u4")[:count]]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents, in ``doc_id`` order, and return the written blocks."""
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()), ("control", pa.binary()),
                        ("data", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [part, start, doc_ids, [len(x) // 4 for x in parts], *pack_ids(ids)]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, schema.types)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode([text.as_py()])[0] + end
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, parts, size = start + size, [], [], 0
        if parts:
            yield block()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    return kept(ordered.mapInArrow(encode, BLOCKS), "token_files")


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Decode the blocks: per document its place in the whole stream, length and checksum."""
    ends = F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
    # One number for each written part.
    sizes = {r["part"]: r["size"] for r in blocks.groupBy("part").agg(ends.alias("size")).collect()}
    parts = sorted(sizes)
    before = dict(zip(parts, np.cumsum([0] + [sizes[p] for p in parts]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(row["ids"], row["control"], row["data"], int(ends[-1])).astype("<u4").tobytes()
                starts = ends - lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"] + before[row["part"]]),
                     pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, DIGESTS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read back each one's place, length and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), tokenizer))
