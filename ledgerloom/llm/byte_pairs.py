"""Byte-level BPE encoding and decoding.

A text is cut at its special tokens, then into words, and each distinct word
is encoded once. Its bytes form a doubly linked list of symbols. A priority
queue holds the merge ranks of neighbours, lowest first and leftmost among
equals; entries whose neighbours have changed since are skipped. A word of n
bytes so takes n log n steps, however long it is.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.llm.wordhash import slices
from ledgerloom.llm.wordtable import WORD, Column, WordTable, per_text

# how byte-level vocabularies split a text before merging
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE = 1 << 20  # bytes of text encoded at once
PARTS = 300_000  # encoded parts of words that a worker process remembers


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairModel:
    """A byte-level BPE tokenizer from a ``tokenizer.json`` file."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        model, before, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        odd = any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        changed = any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model.get("type", "BPE") != "BPE" or not plain or spec["normalizer"] or odd or changed:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab, letters = model["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in added}
        self.strings = [b""] * (max(chain(vocab.values(), self.special.values())) + 1)
        for text, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in text) if text not in self.special else text.encode()
        for text, i in self.special.items():
            self.strings[i] = text.encode()
        self.byte = [0] * 256
        for letter, b in letters.items():
            self.byte[b] = vocab[letter]
        self.rank: dict[int, int] = {}  # of two neighbours, their ids in one number
        self.joined: list[int] = []  # id of the merged symbol, by rank
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left] << 32 | vocab[right]] = len(self.joined)
            self.joined.append(vocab[left + right])
        self.first = [[self.rank.get(a << 32 | b, -1) for b in self.byte] for a in self.byte]
        self.remembered = lru_cache(PARTS)(self.merge)  # words often differ in punctuation alone
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})") if self.special else None

    def merge(self, part: str) -> array:
        """The ids of one part of a word, as the split leaves it."""
        data = part.encode()
        symbols, first = [self.byte[b] for b in data], self.first
        near = [first[a][b] for a, b in pairwise(data)]  # rank of each symbol with the next, or -1
        queue = [r << 32 | i for i, r in enumerate(near) if r >= 0]
        heapify(queue)
        symbols.append(-1)  # ends the list; no merge has it
        near.append(-1)
        before, after = list(range(-1, len(data))), list(range(1, len(data) + 2))
        rank, joined = self.rank.get, self.joined
        while queue:
            entry = heappop(queue)
            r, i = entry >> 32, entry & 0xFFFFFFFF
            if near[i] != r:
                continue  # one of the two has been merged since
            j = after[i]
            symbols[i], symbols[j], near[j] = joined[r], -1, -1
            k = after[i] = after[j]
            before[k] = i
            r = near[i] = rank(symbols[i] << 32 | symbols[k], -1)
            if r >= 0:
                heappush(queue, r << 32 | i)
            h = before[i]
            if h >= 0:
                r = near[h] = rank(symbols[h] << 32 | symbols[i], -1)
                if r >= 0:
                    heappush(queue, r << 32 | h)
        return array("i", [s for s in symbols if s >= 0])

    def encode_words(self, words: list[str | bytes]) -> Column:
        """The ids of the words, end to end, and their number per word. A
        special token is given as bytes."""
        ids = array("i")
        ends, merge = [0], self.remembered
        for word in words:
            if isinstance(word, bytes):
                ids.append(self.special[word.decode()])
            else:
                for part in SPLIT.findall(word):
                    ids += merge(part)
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends)

    def words(self, text: str) -> list[str | bytes]:
        """The words and special tokens of a text."""
        if self.cut is None or not self.cut.search(text):
            return WORD.findall(text)
        out: list[str | bytes] = []
        for i, part in enumerate(self.cut.split(text)):
            out += [part.encode()] if i % 2 else WORD.findall(part)
        return out


class _Coder:
    """Encodes and decodes columns of texts; remembers the words it has seen."""

    def __init__(self, data: bytes):
        self.model = BytePairModel(data)
        self.table = WordTable(lambda words: [self.model.encode_words(words)], [np.int32])
        self.strings = pa.array(self.model.strings, pa.binary())

    def encode(self, texts: pa.Array) -> Column:
        words = [self.model.words(t) if t else [] for t in texts.to_pylist()]
        ids, sizes = self.table.take(0, self.table.rows(list(chain.from_iterable(words))))
        return ids, per_text(sizes, np.fromiter(map(len, words), np.int64, len(words)))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.strings.take(pa.array(ids))), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that end inside a character
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _coder(data: bytes) -> _Coder:
    """One coder per worker process: later tasks reuse its words."""
    return _Coder(data)


def read_tokenizer(path: str | None = None) -> bytes:
    """The tokenizer file at ``path``, by default the one named
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or the folder of the default one in TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        return f.read()


def _as_column(ids: np.ndarray, sizes: np.ndarray, valid: pa.Array, packed: bool) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(~valid.to_numpy(zero_copy_only=False), False)), pa.array(ids))
    data = [None, pa.py_buffer(offsets * np.int32(4)), pa.py_buffer(ids.astype("<u4"))]
    return pc.if_else(valid, pa.BinaryArray.from_buffers(pa.binary(), len(sizes), data), None)


def _from_column(tokens: pa.Array) -> Column:
    if pa.types.is_binary(tokens.type) or pa.types.is_large_binary(tokens.type):
        sizes = pc.fill_null(pc.binary_length(tokens), 0).to_numpy(zero_copy_only=False) // 4
        return np.frombuffer(b"".join(t for t in tokens.to_pylist() if t), "<u4").astype(np.int64), sizes
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    return tokens.flatten().to_numpy(zero_copy_only=False), sizes


def encode_byte_pairs(
    df: DataFrame,
    tokenizer: bytes,
    text_col: str = "text",
    ids_col: str = "ids",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add ``ids_col``: the token ids of each whole text.

    ``tokenizer`` is the content of a ``tokenizer.json`` file; it travels with
    the tasks, so executors need no copy. Special tokens inside a text become
    their own ids; none are added. With ``packed``, ids are stored as bytes
    (unsigned, 32 bits each, lowest byte first), the form that training
    readers map into memory. ``decoded_col`` names an optional column for the
    text that the ids decode to.

    A null text has null ids, an empty one has none, and an empty table stays
    empty. Rows are encoded alone, without a shuffle, so repeated rows give
    equal results. Columns of ``df`` with the new names are replaced.
    """
    df = df.drop(ids_col, *([decoded_col] if decoded_col else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer)
        for part in slices(batches, text_col, SLICE):
            valid = part.column(text_col).is_valid()
            ids, sizes = coder.encode(part.column(text_col))
            out = part.append_column(ids_col, _as_column(ids, sizes, valid, packed))
            if decoded_col:
                out = out.append_column(decoded_col, pc.if_else(valid, coder.decode(ids, sizes), None))
            yield out

    fields = [*df.schema.fields, T.StructField(ids_col, T.BinaryType() if packed else T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded_col, T.StringType())] if decoded_col else []
    return df.mapInArrow(encode, T.StructType(fields))


def decode_byte_pairs(df: DataFrame, tokenizer: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text that the token ids (an array, or packed)
    stand for.

    Bytes that form no whole character come back as U+FFFD. Null ids give a
    null text. A column of ``df`` named ``text_col`` is replaced.
    """
    df = df.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = coder.decode(*_from_column(part.column(ids_col)))
                yield part.append_column(text_col, pc.if_else(part.column(ids_col).is_valid(), texts, None))

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(text_col, T.StringType())]))
