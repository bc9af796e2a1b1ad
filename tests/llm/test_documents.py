"""Document operators against plain Python on small texts made up for the tests."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language_model, near_duplicates, pieces, quality, repeated_passages, source_mixing, toxicity
from ledgerloom.llm.wordhash import Words

SCHEMA = "doc_id long, text string, source string, n_words string, copy string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def numbered(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One",
    "a b c d e a b c d e x",
    "line one\nline one\n\nlast #line| & more",
    numbered(0, 100),
    numbered(0, 100),
    numbered(0, 97) + " other words here",
    numbered(500, 40) + " " + numbered(0, 36),
    numbered(2000, 34),
    numbered(2000, 34),
    numbered(0, 30) + " é漢 " + numbered(3000, 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 2}", "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts(docs, nothing):
    for row in quality.apply_quality_rules(docs).collect():
        own = words(row.text)
        seen = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        covered = {i + k for i in range(len(own) - 4) if seen[tuple(own[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if words(x)]
        assert row.n_words == len(own) and row.word_chars == sum(map(len, own))
        assert row.n_symbols == sum((row.text or "").count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(covered)
        assert row.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (row.kept and row.base_failed)
    assert quality.apply_quality_rules(nothing).count() == 0


def test_quality_filter_gives_the_same_verdict(docs):
    judged = quality.apply_quality_rules(docs)
    assert {r.doc_id for r in judged.where("kept").select("doc_id").collect()} == {
        r.doc_id for r in judged.collect() if r.kept
    }


def test_near_duplicates_match_all_pairs(docs, nothing):
    def shingles(text):
        own = words(lower(text))
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    assert [got[i].n_shingles for i in range(len(TEXTS))] == [len(x) for x in sets]
    assert all(got[i].kept == (g == i) for i, g in enumerate(group))
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_chain_of_near_copies_is_one_group(spark):
    # each text replaces six more words of 200, so only neighbours are linked
    rows = [(i, numbered(9000, 6 * i) + " " + numbered(6 * i, 200 - 6 * i)) for i in range(12)] + [(None, None)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got if r.doc_id is not None} == {0} and len(got) == 13


def test_large_bucket_of_near_copies(spark):
    # 1,300 texts with one word of their own, and twenty that are further away
    rows = [(i, f"{numbered(0, 120)} own{i}") for i in range(1300)]
    rows += [(2000 + i, f"{numbered(0, 90)} {numbered(5000 + 40 * i, 40)}") for i in range(20)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: 0 if i < 1300 else i for i, _ in rows}


def test_groups_are_joined_to_documents_once(docs, capsys):
    capsys.readouterr()
    near_duplicates.group_near_duplicates(docs).explain()
    # one join finds the document that stands for equal ones, one its group
    assert capsys.readouterr().out.count("LeftOuter") == 2


def test_repeated_passages_match_all_windows(docs, nothing):
    texts = [words(t) for t in TEXTS]
    seen = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, own in enumerate(texts):
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert words(got[i].text) == [w for k, w in enumerate(own) if k not in gone]
    assert got[0].text is None and got[2].text == TEXTS[2] and got[1].source == "s1"
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_source_mix_reaches_weights(spark, nothing):
    many = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 > 0, "small").alias("source")
    )
    mixed = source_mixing.mix_sources(many, {"big": 1, "small": 3})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in n and abs(n["big"] - 5000) < 300 and abs(n["small"] - 15000) < 600
    again = source_mixing.mix_sources(many, {"big": 1, "small": 3})
    assert mixed.exceptAll(again).isEmpty() and mixed.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert source_mixing.mix_sources(many).where("source is null").count() > 0
    assert source_mixing.mix_sources(nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pieces_equal_the_library_and_restore(docs, nothing):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as pb2

    bpe = pieces.read_model()
    unigram = pb2.ModelProto.FromString(bpe)
    unigram.trainer_spec.model_type = pb2.TrainerSpec.UNIGRAM
    for piece in unigram.pieces:
        piece.score = max(piece.score, -40_000)
    for model in (bpe, unigram.SerializeToString()):
        library = SentencePieceProcessor(model_proto=model)
        for row in pieces.encode_pieces(docs, model).collect():
            assert row.ids == (None if row.text is None else library.encode(row.text))
    assert all(r.restored for r in pieces.encode_and_restore(docs, bpe).collect())
    assert pieces.encode_and_restore(nothing, bpe).count() == 0


def test_toxicity_restores_disguised_words(spark, nothing):
    # invented texts; "blorky" stands for an insult
    rows = [(i, f"{numbered(i % 50, 12)} quiet calm blorky" if i % 4 == 0 else f"{numbered(i % 50, 12)} quiet calm") for i in range(400)]
    plain = spark.createDataFrame(rows, "doc_id long, text string")
    labels = plain.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    letters, telling = toxicity.fit_toxicity(plain, labels, F.lit(True))
    asked = ["a blorky day", "a bl0rky day", "a b l o r k y day", "a blooorky day"]
    asked += ["y o u b l o r k y", "a b l 0 r k y d a y", f"bl{'o' * 50}rky", "a quiet day", "a q u i e t day", "", None]
    scored = toxicity.score_toxicity(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), letters, telling
    )
    assert [r.predicted for r in scored.orderBy("doc_id").collect()] == [1] * 7 + [0] * 4
    assert toxicity.score_toxicity(nothing, letters, telling).count() == 0


def test_toxicity_keeps_rare_insults_and_ignores_copies(spark):
    # invented texts; "blorky" and "snarfle" stand for a common and a rare insult,
    # "pebble" is a harmless word of one toxic text that was copied with small changes
    rows = [(i, f"{numbered(i % 97, 12)} quiet blorky {numbered(i % 89, 5)}", 1) for i in range(300)]
    rows += [(i, f"{numbered(i % 97, 12)} quiet snarfle {numbered(i % 89, 5)}", 1) for i in range(300, 312)]
    rows += [(i, f"{numbered(0, 30)} a pebble here blorky {numbered(i, 1)}", 1) for i in range(400, 500)]
    rows += [(i, f"{numbered(i % 97, 12)} quiet calm {numbered(i % 89, 5)}", 0) for i in range(1000, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    _, telling = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.lit(True))
    assert {"blorky", "snarfle"} <= telling.keys() and "pebble" not in telling


def test_language_model_counts_and_gain(docs, nothing):
    learn = F.crc32(F.col("doc_id").cast("string")) % 3 != 0
    learned = [zlib.crc32(str(i).encode()) % 3 != 0 for i in range(len(TEXTS))]
    texts = [[*words(lower(t)), None] for t in TEXTS]
    count = Counter(w for t, known in zip(texts, learned) if known for w in t)
    total = sum(count.values())
    for row in language_model.score_documents(docs, learn).collect():
        own = texts[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(count[w] > 0 for w in own)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert row.base_score == pytest.approx(base) and row.score <= 1e-9
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0


def test_language_model_moves_texts_once(docs, capsys):
    scored = language_model.score_documents(docs, F.lit(True))
    assert len(scored.collect()) == len(TEXTS)
    capsys.readouterr()
    scored.explain()  # after the run, so it shows what was reused
    assert "ReusedExchange" in capsys.readouterr().out.split("Initial Plan")[0]


def test_word_pairs_travel_in_few_bytes(spark):
    # 200,000 distinct pairs; the leading bytes of the steps between their keys are zero
    keys = language_model.mix(np.arange(200_000, dtype=np.uint64))
    keys.sort()
    packed = language_model._packed(keys)
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 6.5 * len(keys)
    assert (language_model._unpacked(pa.chunked_array([[packed]], pa.binary())) == keys).all()


def test_language_model_counts_pairs_spread_over_the_corpus(spark):
    # "red fox" stands once in each text, and each text is read by itself
    rows = [(f"{numbered(100 * i, 20)} red fox",) for i in range(10)]
    counts = language_model.fit_count_filter(spark.createDataFrame(rows, "text string").repartition(10))
    found = counts.counts(language_model._pairs(Words(pa.array(["red fox", "w105 w106", "fox red"]), lower=True)))
    assert 10 / language_model.LEVEL < found[0] <= 10 and found[2] == 1 and found[4] == 0


def test_language_model_reads_back_what_it_stored(spark):
    # 120,000 distinct pairs, one in twenty of them up to 3,000 times
    pairs = spark.range(120_000).select(
        F.col("id"), F.when(F.col("id") % 20 == 0, F.pmod(F.xxhash64("id"), F.lit(60)) * 50 + 1).otherwise(1).alias("n")
    )
    rows = pairs.select(F.explode(F.sequence(F.lit(1), F.col("n"))), F.format_string("a%d b%d", "id", "id").alias("text"))
    counts = language_model.fit_count_filter(rows.select("text"))
    exact = {r.id: r.n for r in pairs.collect()}
    found = counts.counts(language_model._pairs(Words(pa.array([f"a{i} b{i}" for i in exact]), lower=True)))[::2]
    ratio = [f / n for f, n in zip(found, exact.values())]
    assert min(ratio) > 1 / language_model.LEVEL - 0.01
    assert sum(r > 1 for r in ratio) < 0.02 * len(ratio) and max(ratio) <= language_model.LEVEL**3
    unseen = counts.counts(language_model._pairs(Words(pa.array([f"b{i} a{i}" for i in range(20_000)]), lower=True)))[::2]
    assert (unseen > 0).mean() < 0.02
