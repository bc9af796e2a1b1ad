"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

White space is marked, texts are cut into marked words, and each distinct
word is segmented once. The distinct words are sorted, which is the
depth-first order of their trie: the forward scores of a word's prefix are
those of the word before it, and only the rest is searched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.wordhash import slices
from ledgerloom.llm.wordtable import Column, WordTable, per_text, reordered

MARK = "▁"  # stands for a space
CACHED_WORDS = 500_000  # segmented words that a worker process remembers


class PieceModel:
    """A SentencePiece model file: unigram, or BPE with byte fallback.

    For a unigram model the best path has the highest sum of piece scores.
    A BPE model allows a piece after another only where its merges would
    leave the two apart, which leaves one path: the model's own encoding.
    """

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb2

        model = pb2.ModelProto.FromString(data)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts unnormalised are supported")
        kind = pb2.ModelProto.SentencePiece
        self.merges = model.trainer_spec.model_type == pb2.TrainerSpec.BPE
        self.prefix = MARK if model.normalizer_spec.add_dummy_prefix else ""
        self.strings: list[bytes] = []
        self.piece: dict[str, tuple[int, float]] = {}
        self.byte = [0] * 256
        self.unknown = 0
        for i, p in enumerate(model.pieces):
            text = p.piece.encode()
            if p.type == kind.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte[value], text = i, bytes([value])
            elif p.type in (kind.NORMAL, kind.USER_DEFINED):
                self.piece[p.piece] = (i, p.score)
            else:
                text = b" \xe2\x81\x87 " if p.type == kind.UNKNOWN else b""
                self.unknown = i if p.type == kind.UNKNOWN else self.unknown
            self.strings.append(text)
        if any(MARK in p.lstrip(MARK) for p in self.piece):
            raise ValueError("only models whose pieces stay inside a word are supported")
        self.bytes_known = bool(any(self.byte))
        self.longest = max(map(len, self.piece), default=1)
        self.lowest = min((s for _, s in self.piece.values()), default=0.0) - 10.0
        # characters that no piece holds stand alone, which keeps words short
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.piece))
        self.words = re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self._apart: dict[str, bool] = {}

    def merge(self, word: str) -> list[str]:
        """Join the neighbours whose union has the best score, leftmost first."""
        parts = list(word)
        while len(parts) > 1:
            scores = [self.piece.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are."""
        key = f"{left} {right}"
        if key not in self._apart:
            if len(self._apart) > CACHED_WORDS:
                self._apart.clear()
            self._apart[key] = self.merge(left + right) == [left, right]
        return self._apart[key]

    def ids(self, piece: str) -> list[int]:
        known = self.piece.get(piece)
        if known:
            return [known[0]]
        return [self.byte[b] for b in piece.encode()] if self.bytes_known else [self.unknown]

    def segment(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The piece ids of the sorted ``words``, end to end, and the number
        of ids of each word."""
        ids: list[int] = []
        sizes: list[int] = []
        score, last, before = [0.0], [""], ""
        piece, longest, merges, known = self.piece, self.longest, self.merges, self._apart
        for word in words:
            sofar = len(ids)
            if merges and word.startswith(MARK * 2):
                # runs of marks tie in score, where order decides instead
                for part in self.merge(word):
                    ids += self.ids(part)
                sizes.append(len(ids) - sofar)
                continue
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del score[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, chosen = -np.inf, ""
                for start in range(end - longest if end > longest else 0, end):
                    part = word[start:end]
                    if part in piece:
                        total = score[start] + piece[part][1]
                    elif end - start == 1:
                        total = score[start] + self.lowest
                    else:
                        continue
                    if not merges:
                        if total > best:
                            best, chosen = total, part
                        continue
                    if start:
                        apart = known.get(f"{last[start]} {part}")
                        if not (self.apart(last[start], part) if apart is None else apart):
                            continue
                    best, chosen = total, part
                    break  # no other piece can end here
                score.append(best)
                last.append(chosen)
            before, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            for part in reversed(path):
                if part in piece:
                    ids.append(piece[part][0])
                else:
                    ids += self.ids(part)
            sizes.append(len(ids) - sofar)
        return ids, sizes


class _Encoder:
    """Encodes columns of texts; remembers the words it has segmented."""

    def __init__(self, model: PieceModel):
        self.model, self.table = model, WordTable(self._learn, [np.int32], CACHED_WORDS)
        self.strings = pa.array([s.replace(MARK.encode(), b" ") for s in model.strings], pa.binary())

    def _learn(self, words: list[str]) -> list[Column]:
        order = sorted(range(len(words)), key=words.__getitem__)
        ids, sizes = self.model.segment([words[i] for i in order])
        return [reordered(np.array(ids, np.int32), np.array(sizes), np.argsort(order))]

    def encode(self, texts: pa.Array) -> pa.Array:
        prefix, split = self.model.prefix, self.model.words.findall
        words = [split(prefix + t.replace(" ", MARK)) if t else [] for t in texts.to_pylist()]
        ids, sizes = self.table.take(0, self.table.rows(list(chain.from_iterable(words))))
        sizes = per_text(sizes, np.fromiter(map(len, words), np.int64, len(words)))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(texts.is_null(), False)), pa.array(ids))


    def decode(self, ids: pa.Array) -> pa.Array:
        start = ids.offsets[0].as_py()
        parts = pc.fill_null(self.strings.take(ids.values.slice(start, ids.offsets[-1].as_py() - start)), b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, start), parts), b"").cast(pa.string())
        if self.model.prefix:
            joined = pc.utf8_slice_codeunits(joined, 1)
        return pc.if_else(ids.is_valid(), joined, None)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> _Encoder:
    """One encoder per worker process: later tasks reuse its words."""
    return _Encoder(PieceModel(model))


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the BPE model in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a model file, or the folder of the default one in TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(df: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``: the piece ids of each whole text.

    ``model`` is the content of a SentencePiece model file; it travels with
    the tasks, so executors need no copy of the file. A null text has null
    ids, an empty text has none. Rows are encoded alone, without a shuffle. A
    column of ``df`` named ``ids_col`` is replaced.
    """
    df = df.drop(ids_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for part in slices(batches, text_col):
            yield part.append_column(ids_col, encoder.encode(part.column(text_col)))

    return df.mapInArrow(encode, T.StructType([*df.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text that the piece ids stand for.

    Gives back every text that ``encode_pieces`` has encoded, but for the
    character U+2581, which comes back as a space. Null ids give null; null
    entries are skipped. A column of ``df`` named ``text_col`` is replaced.
    """
    df = df.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            yield batch.append_column(text_col, encoder.decode(batch.column(ids_col)))

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(text_col, T.StringType())]))


def encode_and_restore(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document, decode it again and report whether the text
    came back: ``doc_id``, ``ids``, ``n_tokens``, ``restored``.

    Null texts count as empty; an empty table gives an empty result. Both
    steps take one pass, so no text leaves its task.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for part in slices(batches, "text"):
            ids = encoder.encode(part.column("text"))
            same = pc.equal(encoder.decode(ids), part.column("text"))
            columns = [part.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()), same]
            yield pa.record_batch(columns, names=["doc_id", "ids", "n_tokens", "restored"])

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    return texts.mapInArrow(both, T.StructType([texts.schema["doc_id"], *fields, T.StructField("restored", T.BooleanType())]))
