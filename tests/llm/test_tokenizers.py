"""Tokenizer operators against the public libraries, on texts made up for the tests."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import byte_pairs
from ledgerloom.llm.pieces import read_model
from ledgerloom.llm.token_alignment import align_tokens

PARTS = ["a", "b", "'s", "'", "\r", "\n", " ", "\t", "\xa0", "　", "\x1c", "\x85", "!", "<|endoftext|>", "9", "½"]
PARTS += ["é", "漢", "字", "́", "_", "Ⅷ", " the", " ", "🙂", ";", "}", "▁", "<s>", "in", "tion"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)]
    return [None, "", " ", "same text", "same text", "ab" * 20000 + "漢字" * 5000, "x " * 30000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string").repartition(4)


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_byte_pairs_equal_the_library(docs, texts):
    known = library()
    coded = byte_pairs.encode_byte_pairs(docs, byte_pairs.read_tokenizer())
    for row in byte_pairs.decode_byte_pairs(coded, byte_pairs.read_tokenizer()).collect():
        text = texts[row.doc_id]
        if text is None:
            assert row.ids is None and row.decoded is None
            continue
        expected = known.encode(text, add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == known.decode(expected, skip_special_tokens=False) == text
    assert byte_pairs.encode_byte_pairs(docs.limit(0), byte_pairs.read_tokenizer()).count() == 0


def test_packed_ids_and_broken_characters(spark, docs, texts):
    data = byte_pairs.read_tokenizer()
    packed = byte_pairs.encode_byte_pairs(docs.where("doc_id < 20"), data, packed=True)
    plain = {r.doc_id: r.ids for r in byte_pairs.encode_byte_pairs(docs.where("doc_id < 20"), data).collect()}
    for row in byte_pairs.decode_byte_pairs(packed, data).collect():
        ids = plain[row.doc_id]
        assert row.ids == (None if ids is None else b"".join(i.to_bytes(4, "little") for i in ids))
        assert row.decoded == texts[row.doc_id]
    half = library().encode("漢", add_special_tokens=False).ids[:1]
    ids = spark.createDataFrame([(half,), ([],), (None,)], "ids array<int>")
    got = [r.decoded for r in byte_pairs.decode_byte_pairs(ids, data).collect()]
    assert got == [library().decode(half, skip_special_tokens=False), "", None]


def byte_strings(path):
    """The bytes of each id of a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letter = {chr(b): b for b in shown}
    letter |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(path) as f:
        vocab = json.load(f)["model"]["vocab"]
    return {i: bytes(letter[c] for c in text) for text, i in vocab.items()}


def spans(ids, strings):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(strings[i]), i))
        at = out[-1][1]
    return out


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = library(), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    bytes_a = byte_strings(f"{folder}/byte_bpe_50k.json")
    bytes_b = {}
    for i in range(second.vocab_size()):
        piece = second.id_to_piece(i)
        bytes_b[i] = bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
    rows, docs = {}, Counter()
    for number, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or b"".join(bytes_b[i] for i in b) != (" " + text).encode():
            rows[number] = ([], [], [], [])
            continue
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        links, j = [], 0
        for low, high, i in a:
            while b[j][1] <= low:
                j += 1
            k = j
            while k < len(b) and b[k][0] < high:
                links.append((i, b[k][2]))
                k += 1
        docs.update(set(links))
        rows[number] = (a, b, cuts, links)
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    for number, (a, b, cuts, links) in rows.items():
        groups, i, j = [], 0, 0
        for cut in cuts:
            left, right = [], []
            while i < len(a) and a[i][1] <= cut:
                left.append(str(a[i][2]))
                i += 1
            while j < len(b) and b[j][1] <= cut:
                right.append(str(b[j][2]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        top = sum(docs[link] == best[link[0]] for link in links)
        yield number, len(a), len(b), len(cuts), len(links), top, sum(docs[link] for link in links), digest
    yield docs


def test_alignment_equals_plain_python(spark, docs, texts):
    *expected, links = plain_alignment(texts)
    got, corpus = align_tokens(docs, byte_pairs.read_tokenizer(), read_model())
    rows = {tuple(r) for r in got.collect()}
    assert rows == set(expected)
    assert {(r.a, r.b): r.docs for r in corpus.collect()} == dict(links)
    assert align_tokens(docs.limit(0), byte_pairs.read_tokenizer(), read_model())[0].count() == 0
