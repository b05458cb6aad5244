"""Collocations, compared with plain counting of all phrases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from wiretable.llm import collocations


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    longer[p[k : k + n]] = max(longer[p[k : k + n]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_small_texts_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "The", "of", "x", "été", "a-b", "No", "漢字", "q\x1f", "of"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\r\n", ","]) for _ in range(rng.randrange(80)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", "!?"), ("en", "same text here " * 400)]
    df = spark.createDataFrame(rows, "l string, t string").selectExpr("l", "t", "1 as words", "2 as range").repartition(5)
    # Small parts and more ranges than there are words make phrases go over the ends of ranges.
    monkeypatch.setattr(collocations, "PART", 500)
    for parts in (1, 40):
        found = collocations.mine_collocations(df, "l", "t", parts, least=5, top=50)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 50)
    assert collocations.mine_collocations(df.limit(0), "l", "t", 3).count() == 0


def test_documents_equal_plain_counts(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        file = f"{data_dir}/{folder}/documents.parquet"
        table = pq.read_table(file, columns=["lang", "text"])
        rows = list(zip(table["lang"].to_pylist(), table["text"].to_pylist()))
        found = collocations.mine_collocations(spark.read.parquet(file), "lang", "text", 8)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30, 2000)
