"""Align the tokens of a byte-level BPE tokenizer (A) with those of a
SentencePiece model (B), and count which ids meet across a corpus.

A text is encoded by both. Where a token of each ends at the same byte, both
are cut, which leaves groups; two tokens whose bytes overlap are linked. Most
groups hold one token of each with the same bytes. For these an array gives
the B id of every A id, so their documents are counted in vectors as long as
the vocabulary. Only the other links are counted as pairs, in a shuffle.
Both tokenizers encode each distinct word once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.byte_pairs import BytePairModel
from ledgerloom.llm.wordhash import slices
from ledgerloom.llm.wordtable import WORD, Column, WordTable, per_text
from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

MARK = "▁"  # stands for a space in pieces
SLICE = 1 << 20  # bytes of text aligned at once
WORDS = 300_000  # aligned words that a worker process remembers
SHIFT = 32  # a pair is its A id, shifted, plus its B id


class _Aligner:
    """Aligns columns of texts; remembers the words it has seen."""

    def __init__(self, tokenizer: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = BytePairModel(tokenizer), SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(MARK in p.lstrip(MARK) or (len(p) > 1 and set(p) & {"\n", "\t"}) for p in pieces):
            raise ValueError("only models whose pieces stay inside a word are supported")
        letters = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.text_a, self.text_b = pa.array(self.a.strings, pa.binary()), pa.array(letters, pa.binary())
        self.size_a, self.size_b = (pc.binary_length(t).to_numpy() for t in (self.text_a, self.text_b))
        same = {text: i for i, text in enumerate(letters) if self.b.is_byte(i)}
        same |= {text: i for i, text in enumerate(letters) if not self.b.is_byte(i)}
        self.same = np.array([same.get(text, -1) for text in self.a.strings])
        most = max(len(self.same), len(letters))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(most)], pa.binary())
        self.most = most
        # per word: its counts, links of equal bytes, other links, written groups
        self.table = WordTable(self._align, [np.int64, np.int32, np.int64, np.uint8], WORDS)

    @staticmethod
    def _joined(text: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, text.take(pa.array(ids))), b"")

    def _align(self, words: list[str]) -> tuple[Column, ...]:
        a, n_a = self.a.encode_words(words)
        # a line feed keeps the space that the model adds away from the word; both are two pieces
        pieces = [p[2:] for p in self.b.encode(["\n" + w for w in words], num_threads=1)]
        n_b = np.fromiter(map(len, pieces), np.int64, len(pieces))
        b = np.fromiter(chain.from_iterable(pieces), np.int64, int(n_b.sum()))
        given = pa.array([w.encode() for w in words], pa.binary())
        good = pc.and_(pc.equal(self._joined(self.text_a, a, n_a), given), pc.equal(self._joined(self.text_b, b, n_b), given))
        good = good.to_numpy(zero_copy_only=False)
        a, b, n_a, n_b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)], n_a * good, n_b * good

        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.union1d(end_a, end_b)  # each stretch between two ends is one link
        link_a, link_b = a[np.searchsorted(end_a, ends)], b[np.searchsorted(end_b, ends)]
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        word_end = np.cumsum(pc.binary_length(given).to_numpy() * good)

        def per_word(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, word_end, "right"), prepend=0)

        counts = np.stack([n_a, n_b, per_word(cuts), per_word(ends), ~good], axis=1)
        equal = self.same[link_a] == link_b
        # in writing, A ids of a group come first; the last of each side has its own mark
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        last = np.append(np.diff(side[order]) > 0, True)[: len(order)]
        ids = np.concatenate([a, b])[order] + self.most * np.where(last, 1 + side[order] % 2, 0)
        texts = self.written.take(pa.array(ids, pa.int64()))
        written = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        tokens = np.cumsum(n_a + n_b)
        return (
            (counts.reshape(-1), np.full(len(words), 5)),
            (link_a[equal], per_word(ends[equal])),
            (link_a[~equal].astype(np.int64) << SHIFT | link_b[~equal], per_word(ends[~equal])),
            (written, size[tokens] - size[tokens - n_a - n_b]),
        )

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Counts, digest of the groups, and the distinct links with how often
        each occurs, for every text."""
        words = [WORD.findall(" " + t) if t else [] for t in texts.to_pylist()]
        n = np.fromiter(map(len, words), np.int64, len(words))
        rows = self.table.rows(list(chain.from_iterable(words)))
        counts = self.table.take(0, rows)[0].reshape(-1, 5)
        counts = np.stack([per_text(c, n) for c in counts.T])
        good = counts[4] == 0
        rows, n = rows[np.repeat(good, n)], n * good
        out = [pa.array(c * good) for c in counts[:4]]
        written, size = self.table.take(3, rows)
        data, end = written.tobytes(), np.cumsum(per_text(size, n))
        starts = [0, *end[:-1].tolist()]
        out.append(pa.array([hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(starts, end.tolist())]))
        for column, kind in ((1, pa.int32()), (2, pa.int64())):
            link, size = self.table.take(column, rows)
            size = per_text(size, n)
            number, link = np.unique(link, return_inverse=True)
            key, times = np.unique(np.repeat(np.arange(len(n)), size) * len(number) + link, return_counts=True)
            text = key // max(len(number), 1)
            offsets = pa.array(np.searchsorted(text, np.arange(len(n) + 1)).astype(np.int32))
            distinct = number[key % max(len(number), 1)] if len(key) else number
            out += [pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((distinct, kind), (times, pa.int32()))]
        return out


@lru_cache(maxsize=1)
def _aligner(tokenizer: bytes, model: bytes) -> _Aligner:
    """One aligner per worker process: later tasks reuse its words."""
    return _Aligner(tokenizer, model)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_LINKED = [T.StructField(c, T.LongType()) for c in ("row", *_COUNTS)] + [
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("same", T.ArrayType(T.IntegerType())),
    T.StructField("same_times", T.ArrayType(T.IntegerType())),
    T.StructField("pairs", T.ArrayType(T.LongType())),
    T.StructField("pair_times", T.ArrayType(T.IntegerType())),
]


def _count(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        names = ["a", "pair", "docs"]
        for batch in batches:
            vector += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
            pair, docs = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
            if len(pair):
                yield pa.RecordBatch.from_arrays([pa.array((pair >> SHIFT).astype(np.int32)), pa.array(pair), pa.array(docs)], names)
        used = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.nulls(len(used), pa.int64()), pa.array(vector[used])], names)

    return count


def _rate(docs: np.ndarray, best: np.ndarray):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same"), batch.column("same_times").flatten().to_numpy()
            at = ids.flatten().to_numpy()
            size = pc.list_value_length(ids).to_numpy()
            total, top = per_text(docs[at] * times, size), per_text(best[at] * times, size)
            batch = batch.drop_columns(["same", "same_times"])
            yield batch.append_column("same_sum", pa.array(total)).append_column("same_best", pa.array(top))

    return rate


def align_tokens(
    docs: DataFrame, tokenizer: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align both encodings of every whole text.

    Returns the documents and the links of the corpus. Per document:
    ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the B id that its A id meets in most documents, ties
    included), ``count_sum`` (over its links, the documents that have the
    link) and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2``. Per link: ``a``, ``b`` and ``docs``, the number of
    documents that have it.

    A space is put before each text, as B does by itself. Special tokens in a
    text are plain text. A text that is null, empty or not given back byte by
    byte by both tokenizers has no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own; an empty table gives empty results.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_alignment")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    schema = T.StructType([texts.schema["doc_id"], *_LINKED])
    arrow = to_arrow_schema(schema)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, model)
        for part in slices(batches, "text", SLICE):
            columns = [part.column("doc_id"), part.column("row"), *aligner.align(part.column("text"))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    linked = write_version(texts.mapInArrow(link, schema), folder, "linked")
    same = _aligner(tokenizer, model).same
    counted = linked.select("same", "pairs").mapInArrow(_count(len(same)), "a int, pair long, docs long")
    counts = write_version(counted.groupBy("a", "pair").agg(F.sum("docs").alias("docs")), folder, "counts")

    # one row per A id: no more than the vocabulary has
    top = counts.groupBy("a").agg(F.max("docs").alias("best"), F.max(F.when(F.col("pair").isNull(), F.col("docs"))).alias("docs"))
    held, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for row in top.collect():
        held[row.a], best[row.a] = row.docs or 0, row.best
    kept = linked.drop("pairs", "pair_times")
    sums = [T.StructField(c, T.LongType()) for c in ("same_sum", "same_best")]
    rated = kept.mapInArrow(_rate(held, held == best), T.StructType([*kept.drop("same", "same_times").schema, *sums]))

    others = counts.where("pair is not null").join(top.select("a", "best"), "a")
    others = others.select("pair", "docs", F.expr("if(docs = best, 1, 0)").alias("top"))
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
    sums = links.join(others, "pair").groupBy("row").agg(F.expr("sum(docs * times) as docs"), F.expr("sum(top * times) as top"))
    zero = F.lit(0).cast("bigint")
    documents = rated.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("same_best") + F.coalesce("top", zero)).alias("n_best"),
        (F.col("same_sum") + F.coalesce("docs", zero)).alias("count_sum"),
        "groups_sha256",
    )
    equal = spark.createDataFrame(pa.table({"a": pa.array(range(len(same)), pa.int32()), "same": pa.array(same)}))
    b = F.coalesce(F.col("pair").bitwiseAND((1 << SHIFT) - 1), "same")
    corpus = counts.join(F.broadcast(equal), "a").select("a", b.cast("int").alias("b"), "docs")
    return documents, corpus
