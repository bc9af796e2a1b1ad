"""Remove passages of 35 or more words that occur more than once.

Fixed-block anchors: every document is cut into non-overlapping blocks of 18
words, which form the index, and every rolling window of 18 words of every
document probes it. A repeated passage of 35 words always holds a whole
block of its other occurrence, so it holds a hit. Hits are then extended:
the 35-word windows around them are compared exactly, and overlapping
repeated windows join into maximal repeats.

Documents are dealt to parts of about ``PART_BYTES`` of text. A part sends
each distinct window hash once to the bucket that owns the hash, and gets one
bit per hash back, so a passage that a third of the documents share counts
once per part, and no pairs of occurrences are ever made.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.wordhash import Words

WINDOW = 35
BLOCK = (WINDOW + 1) // 2  # the longest block that every window must hold whole
PART_BYTES = 6 << 20

_SENT = "bucket int, part int, hashes binary, often binary, indexed binary"
_ANSWER = "part int, step int, bucket int, hit binary"


class _Keys:
    """The distinct window hashes of one part, ordered by bucket.

    ``bits`` of every hash are sent: the leading ``bucket_bits`` name the
    bucket and are not repeated in the payload.
    """

    def __init__(self, hashes: np.ndarray, bits: int, bucket_bits: int):
        self.dtype = np.dtype(np.uint32 if bits - bucket_bits <= 32 else np.uint64)
        keys, self.place, self.count = np.unique(
            hashes >> np.uint64(64 - bits), return_inverse=True, return_counts=True
        )
        buckets = np.arange((1 << bucket_bits) + 1, dtype=np.uint64) << np.uint64(bits - bucket_bits)
        self.cuts = np.searchsorted(keys, buckets[:-1]).tolist() + [len(keys)]
        self.low = (keys & np.uint64((1 << (bits - bucket_bits)) - 1)).astype(self.dtype)

    def rows(self, part: int, indexed: np.ndarray) -> pa.Table:
        """One row per bucket; ``indexed`` tells which windows are blocks."""
        block = np.zeros(len(self.low), bool)
        block[self.place[indexed]] = True
        spans = [(b, i, j) for b, (i, j) in enumerate(zip(self.cuts, self.cuts[1:])) if j > i]
        return pa.table(
            {
                "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                "part": pa.array([part] * len(spans), pa.int32()),
                "hashes": pa.array([self.low[i:j].tobytes() for _, i, j in spans], pa.binary()),
                "often": pa.array([np.packbits(self.count[i:j] > 1).tobytes() for _, i, j in spans], pa.binary()),
                "indexed": pa.array([np.packbits(block[i:j]).tobytes() for _, i, j in spans], pa.binary()),
            }
        )

    def hits(self, answers: pa.Table) -> np.ndarray:
        """Whether each window was found elsewhere, from the buckets' answers."""
        hit = np.zeros(len(self.low), bool)
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("hit")):
            i, j = self.cuts[bucket], self.cuts[bucket + 1]
            hit[i:j] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=j - i)
        return hit[self.place]


def _meet(step: int, dtype: type):
    """Per bucket: which hashes are indexed and occur at least twice."""

    def met(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), dtype) for x in rows.column("hashes")]
        flags = {
            name: np.concatenate(
                [
                    np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(h))
                    for x, h in zip(rows.column(name), sent)
                ]
            )
            for name in ("often", "indexed")
        }
        hashes = np.concatenate(sent)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        sizes = np.diff(np.append(starts, len(ranked)))
        often = (sizes > 1) | (np.maximum.reduceat(flags["often"][order], starts) > 0)
        found = often & (np.maximum.reduceat(flags["indexed"][order], starts) > 0)
        hit = np.empty(len(hashes), bool)
        hit[order] = np.repeat(found, sizes)
        cuts = np.cumsum([0] + [len(h) for h in sent])
        return pa.table(
            {
                "part": rows.column("part"),
                "step": pa.array([step] * len(sent), pa.int32()),
                "bucket": rows.column("bucket"),
                "hit": pa.array([np.packbits(hit[i:j]).tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    return met


class _Part:
    """The words of one part and its windows in both steps."""

    def __init__(self, texts: pa.ChunkedArray, bucket_bits: int):
        self.words = Words(texts)
        self.bucket_bits = bucket_bits

    def anchors(self) -> tuple[np.ndarray, np.ndarray, _Keys]:
        start, hashes = self.words.windows(BLOCK)
        offset = start - np.repeat(self.words.first[:-1], np.diff(self.words.first))[start]
        # 32 bits besides the bucket's: a false hit costs an exact comparison later
        return start, offset % BLOCK == 0, _Keys(hashes, 32 + self.bucket_bits, self.bucket_bits)

    def extended(self, answers: pa.Table) -> tuple[np.ndarray, _Keys]:
        """The 35-word windows that hold a hit block."""
        start, _, keys = self.anchors()
        hit = np.zeros(len(self.words.hashes) + 1, np.int64)
        hit[start[keys.hits(answers)] + 1] = 1
        upto = np.cumsum(hit)
        begin, hashes = self.words.windows(WINDOW)
        near = upto[begin + WINDOW - BLOCK + 1] > upto[begin]
        return begin[near], _Keys(hashes[near], 64, self.bucket_bits)


def _step(answers: pa.Table, step: int) -> pa.Table:
    return answers.filter(pc.equal(answers.column("step"), step))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a 35-word window whose exact word
    sequence also starts anywhere else, in the same or another document.

    Returns ``docs`` with the text cut (the words kept stay as they were,
    with the white space after them) and ``n_words`` (before) and
    ``n_removed`` added. All occurrences are judged on the input, so no
    occurrence of a passage stays. A null text stays null and has no words;
    texts of under 35 words stay whole; equal rows of 35 words or more empty
    each other. An empty table gives an empty result. Columns of ``docs``
    named like an added one are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, ceil(total / PART_BYTES))
    bucket_bits = ceil(log2(parts))
    dealt = docs.withColumn("_part", F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(parts)).cast("int"))
    by_part = dealt.groupBy("_part")
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def probe(rows: pa.Table) -> pa.Table:
        _, indexed, keys = _Part(rows.column(text_col), bucket_bits).anchors()
        return keys.rows(rows.column("_part")[0].as_py(), indexed)

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        begin, keys = _Part(rows.column(text_col), bucket_bits).extended(answers)
        return keys.rows(rows.column("_part")[0].as_py(), np.ones(len(begin), bool))

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(rows.column(text_col), bucket_bits)
        words = part.words
        begin, keys = part.extended(_step(answers, 1))
        repeated = begin[keys.hits(_step(answers, 2))]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + WINDOW, -1)
        removed = np.cumsum(cover)[:-1] > 0
        upto = np.concatenate([[0], np.cumsum(removed)])
        texts = words.without(removed, rows.column(text_col))
        at = rows.column_names.index(text_col)
        rows = rows.set_column(at, text_col, texts).drop_columns(["_part"])
        rows = rows.append_column("n_words", pa.array(np.diff(words.first), pa.int64()))
        return rows.append_column("n_removed", pa.array(np.diff(upto[words.first]), pa.int64()))

    hits = by_part.applyInArrow(probe, _SENT).groupBy("bucket").applyInArrow(_meet(1, np.uint32), _ANSWER)
    windows = by_part.cogroup(hits.groupBy("part")).applyInArrow(extend, _SENT)
    repeats = windows.groupBy("bucket").applyInArrow(_meet(2, np.uint64), _ANSWER)
    return by_part.cogroup(hits.union(repeats).groupBy("part")).applyInArrow(cut, schema)
