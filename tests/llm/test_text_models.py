"""Near-duplicates, fingerprints, language, toxicity, probabilities and pieces on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wiretable.llm import fingerprints, language_id, language_model, near_duplicates, queries, sentencepiece_codec, toxicity, wordhash


def made_up_text(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(words)]


def weighted_jaccard(a: list[str], b: list[str]) -> float:
    a, b = (Counter(tuple(x[k : k + 5]) for k in range(max(1, len(x) - 4))) for x in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_near_duplicates_equal_brute_force(spark):
    base = [made_up_text(s, 120) for s in range(6)]
    texts = [x[: len(x) - cut] + ["new"] * cut for x in base for cut in (0, 3, 9, 40)] + [["a"] * 50, ["a"] * 45, ["a"] * 20, ["one"], ["one"]]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if weighted_jaccard(texts[a], texts[b]) >= 0.8:
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    rows = [(k, " ".join(x)) for k, x in enumerate(texts)] + [(90, None), (91, None), (92, "!"), (93, "?"), (0, " ".join(texts[0]))]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("node", F.lit(1))
    found = near_duplicates.near_duplicate_classes(df, "id", "text").collect()
    assert sorted((x.id, x.class_id) for x in found) == sorted([*enumerate(classes), (90, 90), (91, 91), (92, 92), (93, 93), (0, 0)])
    kept = near_duplicates.drop_near_duplicates(df, "id", "text")
    assert kept.columns == df.columns
    assert sorted(x.id for x in kept.collect()) == sorted({*classes, 90, 91, 92, 93})
    assert near_duplicates.near_duplicate_classes(df.limit(0), "id", "text").count() == 0


def test_different_texts_with_the_same_id_or_none_all_stay(spark):
    texts = [" ".join(made_up_text(s, 60)) for s in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3]), (1, texts[4])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "id long, text string"), "id", "text")
    assert sorted(x.text for x in kept.collect()) == sorted(texts)


def test_texts_around_one_passage_equal_brute_force(spark):
    passage = made_up_text(1, 100)
    texts = [made_up_text(100 + k, 3 * (k % 14)) + passage + made_up_text(200 + k, k % 5) for k in range(60)]
    texts += [[*x[:-9], *["new"] * (k % 4)] for k, x in enumerate(texts[::3])]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if weighted_jaccard(texts[a], texts[b]) >= 0.8 and classes[a] != classes[b]:
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    df = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "id long, text string")
    found = near_duplicates.near_duplicate_classes(df, "id", "text").collect()
    assert [x.class_id for x in sorted(found, key=lambda x: x.id)] == classes
    assert 1 < len(set(classes)) < len(classes)


@pytest.mark.parametrize("words", range(8))
def test_shingles_of_few_words(words):
    rows, found = wordhash.shingles(np.zeros(words, np.int64), np.arange(words, dtype=np.uint64), 5)
    assert len(rows) == len(set(found.tolist())) == min(words, max(1, words - 4))


def test_signatures_estimate_the_weighted_jaccard_index():
    items = np.arange(1, 41, dtype=np.uint64) * np.uint64(7919)
    a, b = np.arange(1, 41), np.arange(40, 0, -1)
    signature = near_duplicates.bag_signatures(np.repeat([0, 1], 40), np.tile(items, 2), np.concatenate([a, b]), 2, 4000)
    assert np.mean(signature[0] == signature[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


@pytest.mark.parametrize("parts", [1, 3])
def test_edited_text_ends_with_the_start_of_the_next_document(spark, parts):
    texts = {5: "é" * 9, 1: "abcdefgh" * 20, 9: "", 7: None, 3: "xyz"}
    found = fingerprints.compare_with_next(spark.createDataFrame(list(texts.items()), "id long, text string"), "id", "text", parts).collect()
    order = sorted(texts)
    following = dict(zip(order, [*order[1:], order[0]], strict=True))
    assert sorted(x.doc_id for x in found) == order
    for x in found:
        own, after = texts[x.doc_id] or "", texts[following[x.doc_id]] or ""
        cut = len(own) // 4
        assert x.edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert x.n_chars == len(own) and bool(x.fingerprint) == bool(own)


def test_containment_of_a_part_in_a_long_text(spark):
    words = " ".join(made_up_text(1, 3000))
    row = spark.createDataFrame([(words[:4000], words)], "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    row = row.select(fingerprints.containment(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")), (fingerprints.merge_fingerprints(F.col("a"), F.col("b")) == F.col("b"))).first()
    assert row[0] == 1 and row[1] == pytest.approx(4000 / len(words), abs=0.08) and row[2]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 2)
    model = language_id.train_languages(docs.filter("not held_out"), "doc_id", "text", "lang")
    found = language_id.identify_languages(docs.filter("held_out"), "text", model)
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 …",), ("the",)], "text string")
    assert [x.lang_pred for x in language_id.identify_languages(odd, "text", model).collect()] == ["und", "und", "und", "en"]
    empty = language_id.train_languages(docs.limit(0), "doc_id", "text", "lang")
    assert {x.lang_pred for x in language_id.identify_languages(odd, "text", empty).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train_toxicity(docs, labels.filter("doc_id % 4 != 2"), "doc_id", "text", ["quality", "toxic"])
    scored = toxicity.score_toxicity(docs.join(labels.filter("doc_id % 4 = 2"), "doc_id"), "text", chain)
    right = {x.toxic: x.right for x in scored.groupBy("toxic").agg(F.avg(((F.col("toxic_score") >= 0.5).cast("int") == F.col("toxic")).cast("int")).alias("right")).collect()}
    # Some 350 toxic texts to learn from; with 1,200 the first share is 0.98.
    assert right[1] >= 0.8 and right[0] >= 0.98


def test_counts_and_probabilities_of_texts(spark):
    texts = ["a b a", "A b c", None, "", "z a"]
    df = spark.createDataFrame([(k, x, k != 4) for k, x in enumerate(texts)], "id long, text string, training boolean")
    counts = Counter({"a": 3, "b": 2, "c": 1, None: 4})
    for size in (2, 100):
        model = language_model.train_text_model(df.filter("training"), "text", 3, words=size, bigrams=size)
        found = {x.id: x for x in language_model.score_texts(df, "id", "text", "training", model, 3).collect()}
        assert model.tokens == 10 and len(found) == 5
        for k, x in enumerate(texts):
            tokens = [*(x or "").lower().split(), None]
            assert found[k].n_tokens == len(tokens) and found[k].n_known == sum(t in counts for t in tokens)
            assert found[k].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / 15) for t in tokens), rel=1e-12)
            assert found[k].score < 0


def test_every_word_has_bigrams_of_its_own(spark):
    texts = ["a b a b", "c d c d e", "a b c d", "e f", "d c new a"]
    df = spark.createDataFrame([(k, x, k != 4) for k, x in enumerate(texts)], "id long, text string, training boolean")
    tokens = [[None, *x.split(), None] for x in texts]
    words = Counter(t for x in tokens[:4] for t in x[1:])
    bigrams = Counter(p for x in tokens[:4] for p in zip(x, x[1:], strict=False))
    # The tables of frequent words and bigrams have no influence on the result.
    for size in (1, 3, 100):
        model = language_model.train_text_model(df.filter("training"), "text", 3, words=size, bigrams=size)
        weights = model.weights if size == 1 else weights
        assert model.weights == pytest.approx(weights)
        for x in language_model.score_texts(df, "id", "text", "training", model, 3).collect():
            score = 0
            for a, b in zip(tokens[x.id], tokens[x.id][1:], strict=False):
                after, alone, even = weights[int(math.log2(words[a] + 1))]
                score += math.log10(after * bigrams[a, b] / max(words[a], 1) + alone * words[b] / words.total() + even / (len(words) + 1))
            assert x.score == pytest.approx(score, rel=1e-9)


def test_more_text_is_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_BYTES", 10)
    df = spark.createDataFrame([("é" * 10,), (None,), ("abc",)], "text string")
    assert [language_model.text_buckets(x, "text", 2) for x in (df, df.limit(0))] == [3, 2]


def test_pieces_decode_to_the_text_and_paths_agree(spark):
    pieces = sentencepiece_codec.load_pieces()
    texts = ["Hello world", "  two  spaces ", "line\n\nbreak ", "漢字 \x00 🎉 é", "", None, "x" * 3000]
    df = spark.createDataFrame([(x, 1) for x in texts], "text string, ids int")
    found = sentencepiece_codec.encode_texts(df, "text", "ids", pieces)
    assert [x[0] for x in found.select(sentencepiece_codec.decode_ids(F.col("ids"), spark, pieces)).collect()] == texts
    words = ["▁unbelievable", "▁漢🎉é", "▁▁▁", "\n", "internationalization"]
    by_table = sentencepiece_codec.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces)
    assert {x.word: x.ids for x in by_table.collect()} == {w: sentencepiece_codec.encode_word(w, pieces) for w in words}


def test_shared_starts_of_words_change_no_path():
    pieces, begun = sentencepiece_codec.load_pieces(), {}
    words = ["▁international", "▁internal", "▁inter", "▁in", "▁interessant", "漢🎉é", "漢🎉éabc", "\n", "▁international"]
    assert [sentencepiece_codec.encode_word(w, pieces, begun) for w in words] == [sentencepiece_codec.encode_word(w, pieces) for w in words]
    assert "▁inte" in begun


def test_sorted_words_share_the_edges_of_their_common_start(spark, monkeypatch):
    pieces = sentencepiece_codec.load_pieces()
    words = ["▁international", "▁internal", "▁inter", "▁interna", "▁漢", "▁漢🎉é", "ab", "ab\x00c", "x" * 2500, "x" * 2501, "\n"]
    monkeypatch.setattr(sentencepiece_codec, "HELD_EDGES", 3)
    for size in (3, 100):
        monkeypatch.setattr(sentencepiece_codec, "SORTED_WORDS", size)
        found = sentencepiece_codec.encode_words(spark.createDataFrame([(w,) for w in words], "word string").coalesce(1), pieces)
        assert {x.word: x.ids for x in found.collect()} == {w: sentencepiece_codec.encode_word(w, pieces) for w in words}
    ((listed, shared),) = sentencepiece_codec._sorted_words(words[:4])
    rows = spark.createDataFrame(list(zip(listed.to_pylist(), shared.to_pylist(), strict=True)), "word string, shared int").coalesce(1)
    single = {k for p, (k, _) in pieces.scores.items() if len(p) == 1}
    edges = sentencepiece_codec.word_edges(rows, pieces).collect()
    assert sum(x.id in single for x in edges) == len({w[:k] for w in words[:4] for k in range(1, len(w) + 1)})


def test_texts_are_cut_at_single_spaces_as_at_many(spark):
    pieces = sentencepiece_codec.load_pieces()
    texts = [" a\n b \n\n c ", "\n", " ", "a \n", "one\ntwo three\n", "one  two \n\n  three", "\t a\r\n b\u00a0c", "a▁b c"]
    found = sentencepiece_codec.encode_texts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", "ids", pieces)
    for x in found.collect():
        words = re.findall(sentencepiece_codec.WORD, "▁" + texts[x.id].replace(" ", "▁"))
        ids = [k for w in words for k in sentencepiece_codec.encode_word(w, pieces)]
        assert x.ids == [k for i in ids for k in ([i] if i >= 0 else [pieces.byte_ids[b] for b in chr(-1 - i).encode()])]


def test_documents_are_encoded_and_checked_in_one_python_pass(spark, tmp_path):
    texts = ["Hello world", " two  spaces", "漢字 \x00 🎉", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_pieces(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts) and all(r.same_text for r in rows.values())
    assert rows[4].ids is None and rows[3].ids == [] and rows[0].n_pieces == len(rows[0].ids) > 0


def test_every_word_goes_through_the_table_of_pieces(spark, monkeypatch):
    pieces = sentencepiece_codec.load_pieces()
    long = "".join(made_up_text(5, 600))
    texts = ["unbelievable words", "words 漢🎉é once", None, "", long, "unbelievable"]
    split = re.compile(sentencepiece_codec.WORD)
    spaced = [x and "▁" + x.replace(" ", "▁") for x in texts]
    # None is frequent, and a task soon forgets the words that it has met.
    monkeypatch.setattr(sentencepiece_codec, "frequent_words", lambda *_: {})
    monkeypatch.setattr(sentencepiece_codec, "HELD_WORDS", 1)
    monkeypatch.setattr(sentencepiece_codec, "HELD_EDGES", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
        found = sentencepiece_codec.encode_texts(df, "text", "ids", pieces, "same_text")
        assert found._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") == 2
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(x.id, x.text, x.same_text) for x in rows] == [(k, x, True) for k, x in enumerate(texts)]
    for x, text in zip(rows, spaced, strict=True):
        ids = [k for w in split.findall(text or "") for k in sentencepiece_codec.encode_word(w, pieces)]
        assert (x.ids or []) == [k for i in ids for k in ([i] if i >= 0 else [pieces.byte_ids[b] for b in chr(-1 - i).encode()])]
    assert len(long) > 2 * sentencepiece_codec.PART
