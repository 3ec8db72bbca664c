"""Packing of documents into fixed training windows, in order.

Each partition's documents form one stream of token ids. Windows are cut where a
document or a sentence ends. Dynamic programming picks the cuts that cost least:
padding of every window plus a penalty for every document that a cut divides. The
best start of a window that ends at a given place is the minimum over the places
up to one window before it, which a monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import slices
from goldrecord.llm.frames import documents
from goldrecord.llm.tokens import ENCODED_BYTES, encode_with_end, encoder, vocabulary_file

WINDOW = 4096
#: Cost of dividing a document, in padding ids: at a sentence's end, and inside a sentence.
SENTENCE_PENALTY, INSIDE_PENALTY = 16, 64
#: Stretches without any end get a place to cut after so many ids.
LONGEST_STRETCH = 256
#: Partitions are joined up to about so many bytes of text, as the last window of each is padded.
PARTITION_BYTES = 1 << 23
#: Ids that are held before windows are cut.
CHUNK_IDS = 1 << 21

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint, ids binary")


def choose_cuts(places: list[int], penalties: list[int], window: int, last: bool) -> list[int]:
    """Indexes into `places` where windows end, from the first place to the last.

    `places` rise from 0 in steps of at most `window`. Without `last`, the stream goes on:
    the windows then end at the cheapest place within one window of the end.
    """
    n = len(places)
    best, back, value = [0] * n, [0] * n, [0] * n
    queue = deque([0])
    for i in range(1, n):
        place = places[i]
        while places[queue[0]] < place - window:
            queue.popleft()
        back[i] = queue[0]
        best[i] = cost = value[queue[0]] + window - place + penalties[i]
        value[i] = cost = cost + place
        while queue and value[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    at = n - 1
    if not last:
        near = range(max(1, int(np.searchsorted(places, places[-1] - window, "right"))), n)
        at = min(near, key=lambda i: value[i] - places[i] * (1 + 1 / window))
    cuts = []
    while at > 0:
        cuts.append(at)
        at = back[at]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window may end, with the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    penalty[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    extra = (np.diff(places) - 1) // LONGEST_STRETCH
    of = np.repeat(np.arange(len(extra)), extra)
    step = np.arange(len(of)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    more = places[of] + step * LONGEST_STRETCH
    penalty[more] = INSIDE_PENALTY
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def sentence_ends(path: str) -> np.ndarray:
    """For each id, whether its piece ends a sentence."""
    library = encoder(path).library
    out = np.zeros(library.get_vocab_size(with_added_tokens=True) + 1, bool)
    for piece, i in library.get_vocab().items():
        out[i] = piece.removesuffix("</w>")[-1:] in (".", "!", "?")
    return out


class _Stream:
    """The ids of one partition that no window has taken yet, and the documents they belong to."""

    def __init__(self, window: int, ends: np.ndarray, first_sequence: int):
        self.window, self.ends, self.sequence = window, ends, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.doc_id = np.zeros(0, np.int64)
        self.doc_null = np.zeros(0, bool)
        self.begins = np.zeros(0, np.int64)  # may lie before the first id held
        self.tokens = np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, ids])
        self.tokens = np.concatenate([self.tokens, sizes])
        self.doc_null = np.concatenate([self.doc_null, doc_ids.is_null().to_numpy(zero_copy_only=False)])
        self.doc_id = np.concatenate([self.doc_id, doc_ids.fill_null(0).to_numpy().astype(np.int64)])

    def windows(self, last: bool) -> pa.RecordBatch:
        places, penalties = cut_places(
            self.ids, (self.begins + self.tokens)[self.begins + self.tokens <= len(self.ids)], self.ends)
        cuts = places[[0, *choose_cuts(places.tolist(), penalties.tolist(), self.window, last)]]
        stop = int(cuts[-1])
        bounds = np.union1d(cuts, self.begins[(self.begins > 0) & (self.begins < stop)])
        at, size = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(self.begins, at, "right") - 1
        window = np.searchsorted(cuts, at, "right") - 1
        packed = pa.Array.from_buffers(pa.binary(), len(at), [
            None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(self.ids[:stop].astype("<u4"))])
        out = pa.record_batch([
            pa.array(self.doc_id[doc], mask=self.doc_null[doc]), pa.array(at - self.begins[doc]), pa.array(size),
            pa.array(self.tokens[doc]), pa.array(self.sequence + window), pa.array(at - cuts[window]), packed,
        ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts) - 1
        kept = self.begins + self.tokens > stop
        self.ids, self.begins = self.ids[stop:], self.begins[kept] - stop
        self.doc_id, self.doc_null, self.tokens = self.doc_id[kept], self.doc_null[kept], self.tokens[kept]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pack all texts into windows of at most `window` ids.

    Returns one row per piece of a document: `doc_id`, `start` (ids of the document
    before it), `length`, `doc_tokens` (ids of the document with its end id),
    `sequence_id`, `offset` in that sequence, and `ids` (little-endian unsigned 32-bit).

    Documents keep their order by id within each partition of `docs`, and sequences
    never hold documents of two partitions. A null or empty text is its end id alone.
    Repeated ids and equal texts are packed one by one. A document longer than a window
    is divided. Other columns of `docs` are ignored. Small partitions are joined first, so
    that few windows stay unfilled. Nothing is shuffled, and a task holds a few million ids
    at a time besides the longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(window, sentence_ends(tokenizer), TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                stream.add(part.column(0), *encode_with_end(part.column(1), tokenizer, end_id))
                if len(stream.ids) >= CHUNK_IDS:
                    yield stream.windows(last=False)
        if len(stream.ids):
            yield stream.windows(last=True)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return rows.coalesce(size // PARTITION_BYTES + 1).sortWithinPartitions("doc_id", "text").mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 ids, one row per piece with its checksum."""
    pieces = pack_documents(documents(spark, folder), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
