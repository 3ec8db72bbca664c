"""Fill-in-the-middle training texts: prefix and suffix first, the middle to be told from them.

Cuts fall between lines. All texts of a batch lie in one buffer, cut into blocks of a fixed
size. Fenwick trees over the blocks hold how many line ends and code points each one has, so
the block of any cut is found by descending the tree, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.bytewords import slices, utf8
from goldrecord.llm.frames import documents, utf8_bytes

BLOCK = 256
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"


class BlockCounts:
    """Fenwick trees of the line ends and code points in the blocks of a buffer."""

    def __init__(self, data: np.ndarray):
        size = len(data) // BLOCK + 1
        # The rest of the last block is filled with a byte that is neither.
        self.blocks = np.concatenate([data, np.full(size * BLOCK - len(data), 0x80, np.uint8)]).reshape(size, BLOCK)
        self.tree = np.zeros((2, size + 1), np.int64)
        self.tree[:, 1:] = self.counts(self.blocks)
        step = 1
        while 2 * step <= size:
            parents = self.tree[:, 2 * step::2 * step]
            parents += self.tree[:, step::2 * step][:, :parents.shape[1]]
            step *= 2

    @staticmethod
    def counts(blocks: np.ndarray, within: np.ndarray | bool = True) -> np.ndarray:
        """Line ends and code points of each row of bytes, where `within` is true."""
        return np.stack([((blocks == 0x0A) & within).sum(axis=1), ((blocks & 0xC0 != 0x80) & within).sum(axis=1)])

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Line ends and code points before each byte offset."""
        node = offsets // BLOCK
        total = self.counts(self.blocks[node], np.arange(BLOCK) < (offsets % BLOCK)[:, None])
        while node.any():
            total += self.tree[:, node]
            node = node & node - 1
        return total

    def after_line(self, number: np.ndarray) -> np.ndarray:
        """The byte offset after each given line end of the buffer, counted from 1."""
        left, node = number.copy(), np.zeros(len(number), np.int64)
        step = 1 << (self.tree.shape[1] - 1).bit_length()
        while step := step // 2:
            next_node = np.minimum(node + step, self.tree.shape[1] - 1)
            down = (node + step < self.tree.shape[1]) & (self.tree[0, next_node] < left)
            left -= np.where(down, self.tree[0, next_node], 0)
            node += np.where(down, step, 0)
        ends = np.cumsum(self.blocks[node] == 0x0A, axis=1, dtype=np.int16)
        return node * BLOCK + (ends >= left[:, None]).argmax(axis=1) + 1


def lines_and_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of each text, the byte offsets of its two cuts, and code points of prefix and middle."""
    counts = BlockCounts(data)
    start, end = offsets[:-1], offsets[1:]
    ends_before, chars_before = counts.before(offsets)
    ended = np.diff(ends_before)
    lines = ended + ((end > start) & (np.append(data, 0)[end - 1] != 0x0A))
    units = np.sort(draws % (lines + 1), axis=0)
    cuts = np.where(units > 0, end, start)
    inner = (units > 0) & (units <= ended)
    cuts[inner] = counts.after_line((ends_before[:-1] + units)[inner])
    chars = np.stack([counts.before(c)[1] for c in cuts])
    return lines, cuts, chars[0] - chars_before[:-1], chars[1] - chars[0]


def draws(seed: int) -> list[Column]:
    """Four numbers of 32 bits for each row, which depend on `seed` and `doc_id` alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange `rate` per cent of the texts of `docs` for filling in their middle.

    Returns `doc_id`, `n` (lines), `form`, `prefix_chars`, `middle_chars` (code points) and
    `output`. Form `psm` is prefix, suffix, middle; `spm`, for `suffix_first` per cent of them,
    begins with the suffix. A mark stands before each part. Parts are whole lines and may be
    empty. Texts that are null or empty, hold a mark themselves or are not drawn stay `plain`,
    without part sizes. The draws depend on the id, so repeated ids are cut by equal draws.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column(1)
                data, offsets = utf8(texts)
                drawn = np.stack([np.asarray(part.column(i)) for i in range(2, 6)])
                lines, cuts, prefix, middle = lines_and_cuts(data, offsets, drawn[:2])
                plain = (np.diff(offsets) == 0) | (drawn[2] % 100 >= rate)
                for mark in MARKS:
                    plain |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
                spm = drawn[3] % 100 < suffix_first
                raw, output = data.tobytes(), []
                p, s, m = (mark.encode() for mark in MARKS)
                for a, b, c, d, whole, first in zip(offsets[:-1].tolist(), *cuts.tolist(), offsets[1:].tolist(),
                                                    plain.tolist(), spm.tolist(), strict=True):
                    output.append(raw[a:d] if whole else b"".join(
                        (s, raw[c:d], p, raw[a:b], m, raw[b:c]) if first else (p, raw[a:b], s, raw[c:d], m, raw[b:c])))
                yield pa.record_batch([
                    part.column(0), pa.array(lines), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                    pa.array(prefix, mask=plain), pa.array(middle, mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws(seed)).mapInArrow(
        run, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made `output` from."""
    parts = F.split(output, "|".join(MARKS), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents made for filling in their middle, and of the texts rebuilt from them."""
    def digest(text: Column) -> Column:
        return F.sha2(utf8_bytes(text), 256)

    return fill_in_middle(documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
