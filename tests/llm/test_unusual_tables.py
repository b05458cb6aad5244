"""All corpus jobs on empty tables, and on tables with odd rows and columns that jobs use for themselves."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wiretable.llm import queries

#: Jobs with one result for each row of a table, and the column that names the row.
EACH_ROW = {
    queries.url_verdicts: ("pages", "page_id"),
    queries.page_texts: ("pages", "page_id"),
    queries.document_languages: ("documents", "doc_id"),
    queries.document_fingerprints: ("documents", "doc_id"),
    queries.document_toxicity: ("documents", "doc_id"),
    queries.document_near_duplicates: ("documents", "doc_id"),
    queries.benchmark_passages: ("documents", "doc_id"),
    queries.document_secrets: ("documents", "doc_id"),
    queries.document_probabilities: ("documents", "doc_id"),
    queries.document_pieces: ("documents", "doc_id"),
}
OTHERS = [queries.packed_documents, queries.document_collocations, corpus_pipeline.run]
OWN_NAMES = ["id", "ids", "word", "n", "term", "position", "text_key", "row", "row_id", "blob", "secrets", "kind", "bucket", "held_out", "training", "class_id", "score", "lang_pred", "start", "offset"]

# Made-up texts; the third is long, the last ones are no language.
TEXTS = ["the cat sat on the mat and the dog was in the house", "le chat est sur la table et le chien dans la maison", "the long text of a made up book " * 20_000, None, "", " \n ", "x" * 100_000, "…", "\x00"]


def write_tables(spark, folder: str, rows: bool) -> dict[str, Counter]:
    ids = [*range(1, len(TEXTS) + 1)]
    documents = [(k, x, "en" if k == 1 else "fr" if k == 2 else None, "web", len(x or "")) for k, x in zip(ids, TEXTS, strict=True)]
    documents += [documents[0], (None, TEXTS[0], "en", None, 1), (None, None, None, None, None), (2, TEXTS[0], "en", "web", 1)]
    tables = {
        "documents": ("doc_id long, text string, lang string, source string, n_chars long", documents),
        "benchmark": ("item_id long, text string", [(1, TEXTS[0]), (None, TEXTS[1]), (2, None), (3, ""), (1, TEXTS[0])]),
        "pages": ("page_id long, url string, html string", [(k, f"https://h.example/{k}", x and f"<p>{x}</p>") for k, x in enumerate(TEXTS)] + [(1, None, "<p"), (None, "://", None)]),
        "labels": ("doc_id long, quality int, toxic int", [(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (1, 1, 0)]),
    }
    for name, (schema, values) in tables.items():
        df = spark.createDataFrame(values if rows else [], schema)
        df = df.select("*", *[F.lit("own").alias(c) for c in OWN_NAMES if rows and c not in df.columns])
        df.write.parquet(f"{folder}/{name}.parquet")
    return {name: Counter(x[0] for x in values) if rows else Counter() for name, (_, values) in tables.items()}


@pytest.mark.parametrize("rows", [False, True], ids=["empty", "odd"])
def test_every_job_gives_each_row_a_result(spark, tmp_path, rows):
    wanted = write_tables(spark, str(tmp_path), rows)
    with ThreadPoolExecutor(6) as pool:
        running = {job: pool.submit(lambda job=job: job(spark, str(tmp_path)).collect()) for job in (*EACH_ROW, *OTHERS)}
        found = {job: x.result() for job, x in running.items()}
    for job, (table, key) in EACH_ROW.items():
        assert Counter(x[key] for x in found[job]) == wanted[table], job.__name__
    pieces = Counter()
    for x in found[queries.packed_documents]:
        pieces[x.doc_id] += x.length
    assert set(pieces) == set(wanted["documents"])
    if rows:
        assert all(x.same_text for x in found[queries.document_pieces])
        # What the benchmark holds, and texts without a language, don't get through.
        assert not {x.text for x in found[corpus_pipeline.run]} & {TEXTS[0], TEXTS[1], *TEXTS[3:6]}
