"""Language-model scores of documents, with a log-frequency Bloom filter.

The counts of all word pairs live in a Bloom filter: a pair with a count of
about ``LEVEL ** j`` is stored once for each level up to j, and its count is
read back by probing levels upwards until one is missing (Talbot and Osborne, "Randomised Language
Modelling for Statistical Machine Translation", 2007). Single words keep their
exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.wordhash import Words, mix, slices
from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

LEVEL = 1.5  # ratio between stored counts
PROBES = 3
BITS_PER_LEVEL = 12  # about 1 % of the pairs never seen look as if seen once
DISCOUNT = 0.5
PRIOR = 300  # tokens that a word's followers are worth before any is counted
PART_BYTES = 6 << 20
_CHUNK = 1 << 19  # bits of the filter that hold a key together
_PIECE = 256  # chunks that are broadcast together, 16 MB
_SHELF = 16  # chunks that one task fills together
_PAIRS = 1 << 20  # pairs that a task counts before it sends them
_END = np.uint64(0x1D8E4E27C47D124F)

_SENT = "bucket int, part int, hashes binary, counts binary"
_ANSWER = "part int, bucket int, counts binary, tokens long, types long"


def _pairs(words: Words) -> np.ndarray:
    """The key of every word with the token after it."""
    after = np.append(words.hashes[1:], _END)
    after[words.first[1:][np.diff(words.first) > 0] - 1] = _END
    return mix(words.hashes * np.uint64(3) + mix(after))


def _cuts(keys: np.ndarray, buckets: int) -> list[int]:
    """Where each bucket starts in sorted keys; leading bits name the bucket."""
    edges = [(b << 64) // buckets for b in range(buckets)]
    return [*np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, byte by byte: the leading bytes
    are mostly zero, so they take little room once compressed."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(rows: pa.ChunkedArray) -> np.ndarray:
    steps = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T for x in rows]
    return np.concatenate([np.cumsum(np.ascontiguousarray(x).view(np.uint64).ravel(), dtype=np.uint64) for x in steps])


def _count_pairs(buckets: int):
    """Pairs with their counts, one row for each bucket of keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chain(slices(batches, "text"), [None]):
            if part is not None:
                held.append(_pairs(Words(part.column("text"), lower=True)))
                size += len(held[-1])
            if size > (_PAIRS if part is not None else 0):
                keys, counts = np.unique(np.concatenate(held), return_counts=True)
                counts, cuts = counts.astype(np.uint32), _cuts(keys, buckets)
                spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
                yield pa.record_batch(
                    {
                        "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                        "keys": pa.array([_packed(keys[i:j]) for _, i, j in spans], pa.binary()),
                        "counts": pa.array([counts[i:j].tobytes() for _, i, j in spans], pa.binary()),
                    }
                )
                held, size = [], 0

    return count


def _levels(rows: pa.Table) -> pa.Table:
    """The number of levels to store for each pair of a bucket."""
    keys, place = np.unique(_unpacked(rows.column("keys")), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("counts")])
    top = np.floor(np.log(np.bincount(place, counts)) / np.log(LEVEL) + 1e-9).astype(np.uint8) + np.uint8(1)
    return pa.table({"keys": [_packed(keys)], "top": [top.tobytes()], "levels": [int(top.sum(dtype=np.int64))]})


class CountFilter:
    """Quantised counts, in pieces of ``_PIECE`` chunks. All bits of a key lie
    in the chunk that it names."""

    def __init__(self, pieces: list, chunks: int):
        self.pieces, self.chunks = pieces, chunks  # broadcast arrays of bits

    @staticmethod
    def places(keys: np.ndarray, level: np.ndarray) -> list[np.ndarray]:
        """The bits of each key and level, counted from the start of the chunk."""
        one = mix(keys + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        two = mix(one) | np.uint64(1)
        return [((one + np.uint64(i) * two) & np.uint64(_CHUNK - 1)).astype(np.int64) for i in range(PROBES)]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for what was never stored.

        A false hit raises a count by one level, since the search goes
        upwards and ends at the first level that is missing.
        """
        out, chunk = np.zeros(len(keys)), keys.view(np.int64) % self.chunks
        for number, piece in enumerate(self.pieces):
            left = np.flatnonzero(chunk // _PIECE == number)
            bits, level = piece.value, 0
            while len(left):
                level += 1
                held, start = np.ones(len(left), bool), chunk[left] % _PIECE * _CHUNK
                for place in self.places(keys[left], np.full(len(left), level)):
                    held &= (bits[(start + place) >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                left = left[held]
                out[left] = np.ceil(LEVEL ** (level - 1.0) - 1e-9)  # the least count stored at this level
        return out


def _parts(texts: DataFrame) -> int:
    """How many parts of about ``PART_BYTES`` the texts make."""
    return max(1, ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))


def fit_count_filter(docs: DataFrame, parts: int | None = None) -> CountFilter:
    """Store the count of every word pair in ``docs``, whose texts make
    ``parts`` parts (counted if not given).

    Counts are summed exactly before they are stored. Pairs travel as packed
    arrays, at five to six bytes each. The filter's size
    follows the number of levels to store, so its error stays the same for a
    corpus of any size. It passes through the driver one piece at a time;
    every worker holds all of it, about two bytes for each distinct pair.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _count_pairs(parts or _parts(docs)), "bucket int, keys binary, counts binary"
    )
    stored = write_version(
        counted.groupBy("bucket").applyInArrow(_levels, "keys binary, top binary, levels long"), folder, "pairs"
    )
    chunks = ceil((stored.agg(F.sum("levels")).first()[0] or 1) * BITS_PER_LEVEL / _CHUNK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys = _unpacked(row.column("keys"))
                top = np.frombuffer(row.column("top")[0].as_buffer(), np.uint8)
                shelf = keys.view(np.int64) % chunks // _SHELF
                order = np.argsort(shelf, kind="stable")  # keys stay sorted within a shelf
                keys, top, shelf = keys[order], top[order], shelf[order]
                cuts = [0, *(np.flatnonzero(np.diff(shelf)) + 1), len(shelf)]
                yield pa.record_batch(
                    {
                        "shelf": pa.array(shelf[cuts[:-1]], pa.int32()),
                        "keys": pa.array([_packed(keys[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary()),
                        "top": pa.array([top[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
                    }
                )

    def fill(rows: pa.Table) -> pa.Table:
        first = rows.column("shelf")[0].as_py() * _SHELF
        keys = _unpacked(rows.column("keys"))
        top = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("top")]).astype(np.int64)
        level = np.arange(top.sum()) - np.repeat(np.cumsum(top) - top, top) + 1
        start = np.repeat((keys.view(np.int64) % chunks - first) * _CHUNK, top)
        held = np.zeros(_SHELF * _CHUNK, np.uint8)
        for places in CountFilter.places(np.repeat(keys, top), level):
            held[start + places] = 1
        packed = np.packbits(held, bitorder="little").reshape(_SHELF, -1)[: chunks - first]
        return pa.table(
            {
                "chunk": pa.array(range(first, first + len(packed)), pa.int32()),
                "bits": pa.array([x.tobytes() for x in packed], pa.binary()),
            }
        )

    dealt = stored.select("keys", "top").mapInArrow(deal, "shelf int, keys binary, top binary")
    filled = write_version(dealt.groupBy("shelf").applyInArrow(fill, "chunk int, bits binary"), folder, "filter")
    pieces = []
    for first in range(0, chunks, _PIECE):
        bits = np.zeros((min(_PIECE, chunks - first), _CHUNK // 8), np.uint8)
        for row in filled.where(F.col("chunk").between(first, first + _PIECE - 1)).toLocalIterator():
            bits[row.chunk - first] = np.frombuffer(row.bits, np.uint8)
        pieces.append(spark.sparkContext.broadcast(bits.ravel()))
    return CountFilter(pieces, chunks)


class _PartWords:
    """The words of one part and its distinct tokens, ordered by bucket."""

    def __init__(self, rows: pa.Table, buckets: int):
        self.words = Words(rows.column("text"), lower=True)
        self.learn = rows.column("learn").to_numpy()
        self.owner = self.words.owner()
        self.types, self.place = np.unique(np.append(self.words.hashes, _END), return_inverse=True)
        self.cuts = _cuts(self.types, buckets)


def _total(rows: pa.Table) -> pa.Table:
    """Add up the counts that the parts sent to one bucket, and answer each."""
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("hashes")]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("counts")])
    types, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, counts, len(types)).astype(np.int64)
    cuts = np.cumsum([0, *map(len, hashes)])
    answers = [totals[place[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])]
    return pa.table(
        {
            "part": rows.column("part"),
            "bucket": rows.column("bucket"),
            "counts": pa.array(answers, pa.binary()),
            "tokens": pa.array([int(totals.sum())] * len(hashes), pa.int64()),
            "types": pa.array([int((totals > 0).sum())] * len(hashes), pa.int64()),
        }
    )


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model learned from the rows where ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the words, A-Z
    lower-cased, and one end per text. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigram log10 probability) and ``score``, the log10 probability
    under the pair model: a token has its stored count after the word before
    it, and its own frequency's share of ``PRIOR`` more (a Dirichlet prior). As
    in the base score, all unseen words are one event; its probability is what
    the discount takes from the seen ones. Null texts are empty and consist
    of the end; where nothing is learned, scores are 0. Repeated rows count
    each time in training; an empty table gives an empty result; other columns
    are ignored.

    Documents are dealt to parts of about ``PART_BYTES`` of text. A part sends
    each distinct token with its count once to the bucket that owns it and
    gets the total back, so frequent words cost no more than rare ones. Both
    steps are one plan, which moves the texts to their parts once.
    """
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    parts = _parts(texts)
    buckets = 1 << ceil(log2(parts))
    pairs = fit_count_filter(texts.where("learn"), parts)
    by_part = texts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int")
    ).groupBy("part")

    def count(rows: pa.Table) -> pa.Table:
        part = _PartWords(rows, buckets)
        learned = np.append(part.learn[part.owner], part.learn.sum()).astype(np.float64)
        counts = np.bincount(part.place, learned, len(part.types)).astype(np.uint32)
        # every bucket is asked, also for no token, since its answer has its share of the corpus
        spans = list(zip(part.cuts, part.cuts[1:]))
        return pa.table(
            {
                "bucket": pa.array(range(buckets), pa.int32()),
                "part": pa.array([rows.column("part")[0].as_py()] * buckets, pa.int32()),
                "hashes": pa.array([part.types[i:j].tobytes() for i, j in spans], pa.binary()),
                "counts": pa.array([counts[i:j].tobytes() for i, j in spans], pa.binary()),
            }
        )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        part, n = _PartWords(rows, buckets), rows.num_rows
        answers = answers.sort_by("bucket")
        tokens, types = (sum(answers.column(c).to_pylist()) for c in ("tokens", "types"))
        counts = np.frombuffer(b"".join(answers.column("counts").to_pylist()), np.int64)
        base = np.log10(counts + 1.0)
        # what the discount takes from the seen tokens is left for all unseen ones
        alone = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * types) / tokens if tokens else np.ones(len(counts))
        before = counts[part.place[:-1]]
        # the token after each word; the last word's is the text's end
        after = np.append(part.place[1:-1], part.place[-1])
        after[part.words.first[1:][np.diff(part.words.first) > 0] - 1] = part.place[-1]
        # a pair is no more frequent than either of its tokens
        paired = np.minimum(pairs.counts(_pairs(part.words)), np.minimum(before, counts[after]))
        follows = np.log10((paired + PRIOR * alone[after]) / (before + PRIOR))
        # a text opens with its first word, or its end, without a context
        opening = np.append(part.place[:-1], part.place[-1])[np.where(np.diff(part.words.first) > 0, part.words.first[:-1], -1)]

        def per_text(values: np.ndarray) -> np.ndarray:
            each = values[part.place]
            return np.bincount(part.owner, each[:-1], n) + each[-1]

        size = np.diff(part.words.first) + 1
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array(size, pa.int64()),
                "n_known": pa.array(per_text((counts > 0).astype(float)).astype(np.int64)),
                "train_tokens": pa.array(np.full(n, tokens), pa.int64()),
                "base_score": pa.array(per_text(base) - size * np.log10(tokens + types + 1.0)),
                "score": pa.array(np.bincount(part.owner, follows, n) + np.log10(alone[opening])),
            }
        )

    totals = by_part.applyInArrow(count, _SENT).groupBy("bucket").applyInArrow(_total, _ANSWER)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_part.cogroup(totals.groupBy("part")).applyInArrow(
        score,
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
