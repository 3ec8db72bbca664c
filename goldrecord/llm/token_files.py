"""Token files: ids ranked by frequency, in one to four bytes each.

A file row (a segment) holds a run of whole documents in ascending order of their
ids. Its table lists the vocabulary ids by falling frequency within the segment, so
frequent ids get small ranks. Each rank takes as many bytes as it needs. The byte
counts lie apart from the bytes, two bits each and four to a control byte, so a
reader looks the layout of four ranks up in a table and gathers all bytes at once.
Segments are rows of Parquet files, which any Spark file system can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import slices
from goldrecord.llm.frames import documents
from goldrecord.llm.tokens import ENCODED_BYTES, encode_with_end, vocabulary_file
from goldrecord.session import work_folder

#: A segment ends with the document that reaches so many ids.
SEGMENT_IDS = 1 << 21

SEGMENTS = ("part int, segment int, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
            "ranked_ids binary, control binary, data binary")
DECODED = "part int, segment int, doc_id bigint, before bigint, n_tokens bigint, ids binary"

#: For each control byte, which of the 4 x 4 bytes of four ranks are stored.
STORED = np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    more = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    four = more.reshape(-1, 4).astype(np.uint8)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4, 4)[STORED[control]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that `encode_ranks` stored."""
    stored = STORED[np.frombuffer(control, np.uint8)]
    out = np.zeros(stored.shape, np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:n]


def segment_row(part: int, segment: int, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> dict:
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = encode_ranks(rank[ids])
    return {"part": part, "segment": segment, "n_ids": len(ids), "doc_ids": doc_ids, "doc_sizes": sizes.tolist(),
            "ranked_ids": ranked.astype("<u4").tobytes(), "control": control, "data": data}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode all texts and write them to `path` in ascending order of `doc_id`.

    A null or empty text is its end id alone. Rows without an id come first, and rows
    that share an id follow the order of their texts. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
                            ("ranked_ids", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def flush():
            row = segment_row(part, segment, [d for h in held for d in h[0]],
                              np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]))
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for rows in slices(batch, "text", ENCODED_BYTES):
                ids, sizes = encode_with_end(rows.column(1), tokenizer, end_id)
                held.append((rows.column(0).to_pylist(), sizes, ids))
                if sum(len(h[2]) for h in held) >= SEGMENT_IDS:
                    yield flush()
                    segment += 1
        if held:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: `doc_id`, `start` (ids of all documents before it),
    `n_tokens`, and `ids` (little-endian unsigned 32-bit)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, segment, n, _, _, ranked, control, data = (c[0].as_py() if k not in (3, 4) else None
                                                                 for k, c in enumerate(row.columns))
                ids = np.frombuffer(ranked, "<u4")[decode_ranks(control, data, n)]
                doc_ids = row.column(3).flatten()
                sizes = row.column(4).flatten().to_numpy()
                stops = np.concatenate([[0], np.cumsum(sizes)])
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer((stops * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                same = np.ones(len(sizes), np.int32)
                yield pa.record_batch([
                    pa.array(same * part), pa.array(same * segment), doc_ids, pa.array(stops[:-1]),
                    pa.array(sizes), packed], ["part", "segment", "doc_id", "before", "n_tokens", "ids"])

    files = spark.read.schema(SEGMENTS).parquet(path)
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(over_parts), F.lit(0)).alias("part_start"))
    segments = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("s")) \
        .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("s")).alias("segment_start"))
    return files.mapInArrow(run, DECODED).join(segments, ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's checksum."""
    path = work_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, vocabulary_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
