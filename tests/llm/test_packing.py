"""Packing: whole documents come back from their pieces, and sequences have no gaps or padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wiretable.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def put_together(rows) -> dict:
    """The ids of each document, from its pieces in order."""
    docs = defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    found = {}
    for name, pieces in docs.items():
        ids = []
        for start, piece, total in sorted(pieces):
            assert start == len(ids)
            ids += piece
        assert total == len(ids)
        found[name] = ids
    return found


def test_documents_come_back_whole(spark):
    rng = random.Random(3)
    signs = "ab c'sD1 .,!?<|>\n\t́éİΣ漢\U0001f642 \u0085"
    texts = [None, "", " ", "It's 3.5, don't!", "x<|endoftext|>y", "word " * 9000, "same", "same"]
    texts += ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "text", "1 as ids", "2 as offset")
    rows = packing.pack_documents(df.repartition(3), "id", "text", FILE, capacity=64).collect()
    plain = Tokenizer.from_file(FILE)
    assert put_together(rows) == {k: [*plain.encode(x or "", add_special_tokens=False).ids, 1] for k, x in enumerate(texts)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 64 and end & (end - 1) == 0
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 6 * 3


def test_rows_without_or_with_the_same_id(spark):
    df = spark.createDataFrame([(None, "one two"), (None, "three"), (5, "four"), (5, "four")], "id long, text string")
    rows = packing.pack_documents(df.coalesce(1), "id", "text", FILE).collect()
    assert sum(len(r.ids) // 4 for r in rows) == 9
    assert packing.pack_documents(df.limit(0), "id", "text", FILE).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(df, "id", "text", FILE, capacity=100)
