"""URL rules, page text, secrets and benchmark passages on small rows."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wiretable.llm import decontamination, html_text, queries, secret_scan, url_rules

RULES = [url_rules.UrlRule("block", "net"), url_rules.UrlRule("allow", "example.net", "/en/"), url_rules.UrlRule("block", "example.net", "/en/old")]


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("http://a.example.net/en/1", "example.net/en/", "allow"),
        ("http://A.EXAMPLE.NET/en/older?x=/", "example.net/en/old", "block"),
        ("http://a.example.net/fr/", "net/", "block"),
        ("http://example.network/en/", None, "allow"),
        ("http://example.net", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
        ("", None, "allow"),
    ],
)
def test_longest_url_rule_wins(spark, url, rule, verdict):
    row = url_rules.judge_urls(spark.createDataFrame([(url, "old")], "url string, host string"), "url", RULES).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    long = "This is the text of an article that was written for the test and is long enough to be kept by the rules. " * 3
    page = (
        f"<title>No</title><script>var a='<p>no</p>'</script><nav><a href=x>No</a></nav><div class='cookie-notice'>{long}</div><h1>A &amp; B</h1>"
        f"<p>{long}<p>Short<br>one.</p><p>{long}</p><div id=comments><p>{long}</p></div><footer>No</footer>"
    )
    df = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    texts = [x[0] for x in df.select(html_text.main_text(F.col("html"))).collect()]
    assert texts[0] == "\n\n".join(["A & B", long.strip(), "Short one.", long.strip()])
    assert "No" not in texts[0] and texts[1:3] == ["", ""]


def test_articles_are_found_without_their_mark(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("html", F.regexp_replace("html", "</?article[^>]*>", "").alias("bare"))
    rows = pages.select("html", html_text.main_text(F.col("html")).alias("text"), html_text.main_text(F.col("bare")).alias("bare")).collect()
    for x in rows:
        article = re.search("<article>(.*)</article>", x.html, re.S)[1]
        wanted = [b.text for b in html_text.page_blocks(article)]
        assert x.text == x.bare == "\n\n".join(wanted)


def test_class_words_and_links_inside_the_text_keep_it():
    # A made-up page without a marked article.
    long = "The price of the shares was up by a tenth on the day that it was in the news. " * 4
    page = (
        f"<div class='nav-bar left'>Home</div><p>{long}</p><p class='share-price'>It is at 12 and on the way to 14.</p>"
        "<table class='search-results-table'><tr><td>Monday</td><td>12</td></tr></table><ul><li>One more thing</li></ul>"
        f"<p>This is in <a href=/r>the yearly report of the company and its owners</a>.</p><p>{long}</p>"
        "<div class='share-buttons'>Send</div><p><a href=/x>Why the others are down</a></p><p>© 2024 Made Up Press. All rights reserved.</p>"
    )
    blocks = [b for b in html_text.page_blocks(page) if not b.aside]
    labels = html_text.last_labels(blocks, html_text.first_labels(blocks, 70, 200, 0.05, 0.2))
    kept = [b.text for b, keep in zip(blocks, labels, strict=True) if keep]
    report = "This is in the yearly report of the company and its owners."
    assert kept == [long.strip(), "It is at 12 and on the way to 14.", "Monday", "12", "One more thing", report, long.strip()]



@pytest.mark.parametrize("around", ["<form id=aspnetForm>{}</form>", "<div class='has-sidebar'>{}</div>", "<aside><article>{}</article></aside>"])
def test_wrappers_around_the_page_keep_its_text(spark, around):
    text = "This is the text of an article that was written for the test and is long enough to be kept by the rules. " * 3
    page = "<nav>No</nav>" + around.format(f"<div class=sidebar>No</div><h1>Title</h1><p>{text}</p>") + f"<div id=comments><article>{text * 3}</article></div>"
    assert spark.createDataFrame([(page,)], "html string").select(html_text.main_text(F.col("html"))).first()[0] == f"Title\n\n{text.strip()}"


#: Made up for the test; none of these is a real credential.
SECRET = 'x token: "abcdef12" é AKIA' + "A1" * 8 + " " + "0a" * 12 + " password=abc"


def test_secrets_are_scanned_once_per_content_and_rule_version(spark, tmp_path):
    ledger = f"{tmp_path}/{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1, SECRET, "a"), (2, SECRET, "b"), (3, None, "c"), (4, "", "d")], "id int, text string, secrets string")
    for _ in range(2):
        found = {x.id: [(s.kind, SECRET[s.start : s.end]) for s in x.secrets] for x in secret_scan.scan_versions(df, "text", ledger).collect()}
        assert found[1] == found[2] == [("assign", 'token: "abcdef12'), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)]
        assert found[3] == found[4] == []
        # Two contents under four rules, also after the second run.
        assert spark.read.parquet(ledger).count() == 8
    changed = (*secret_scan.RULES[:-1], secret_scan.SecretRule("private_key", "é", version=secret_scan.RULES[-1].version + 1))
    assert secret_scan.scan_versions(df, "text", ledger, changed).filter("id = 1").first().secrets[1].kind == "private_key"
    assert spark.read.parquet(ledger).count() == 10


def test_later_runs_scan_only_new_texts(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    docs = spark.createDataFrame([(1, SECRET, 1), (2, "x", 1)], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        assert queries.document_secrets(spark, str(tmp_path), ledger).filter("n_hex = 1").count() == 1
        assert corpus_pipeline.redact_secrets(spark, docs, str(tmp_path), ledger).filter("text like '%[secret]%'").count() == 1
        assert spark.read.parquet(ledger).count() == 2 * len(secret_scan.RULES)


def test_nothing_of_a_private_key_is_left(spark, tmp_path):
    # Made up for the test: random-looking lines that are no real key.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = ["MIIx" + "Ab3/+Zq9" * 7 + "Qw12"] * 30 + ["Zz9Q=="]
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    keys = [sep.join([begin, *head, *body, *last]) for sep in ("\n", "\r\n", "\\n") for head in ([], fields) for last in ([end], [])]
    keys += [" ".join([begin, *body, end]), f"{begin}\nMIIx"]
    df = spark.createDataFrame([(k, f"Before {x}\nand after it.") for k, x in enumerate(keys)], "id int, text string")
    found = secret_scan.scan_versions(df, "text", f"{tmp_path}/{uuid.uuid4().hex}")
    texts = [x[0] for x in found.select(secret_scan.redact(F.col("text"), F.col("secrets"))).collect()]
    assert texts == ["Before [secret]\nand after it."] * len(keys)


def test_passages_equal_a_search_for_every_window(spark):
    words = [f"w{k}" for k in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:15])), (2, "Short é item"), (3, None), (4, "...")], "item long, text string")
    texts = [" ".join(words[:12]), " ".join(words[2:11]), "a short, É short É ITEM short é item", " ".join([*words[:10], "x", *words[5:15]]), None, "", " ".join(reversed(words[:10]))]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[0])], "id long, text string")
    rows = decontamination.find_passages(docs, "id", "text", items, "item", "text").withColumn("hit", decontamination.covered(F.col("starts"))).collect()
    found = sorted((x.id if x.id is not None else -1, x.hit, x.items) for x in rows)
    assert found == [(-1, 12, ["1"]), (0, 12, ["1"]), (0, 12, ["1"]), (1, 0, []), (2, 3, ["2"]), (3, 20, ["1"]), (4, 0, []), (5, 0, []), (6, 0, [])]
    assert [x.near_items for x in rows if x.id == 6] == [["1"]]
    kept = decontamination.drop_contaminated(docs, "id", "text", items, "item", "text")
    assert sorted(x.id for x in kept.collect()) == [1, 4, 5, 6]


def test_passages_of_items_without_id_count(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(12))
    spark.createDataFrame([(1, passage), (2, "other words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(None, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {x.doc_id: (x.n_hit, x.contaminated) for x in queries.benchmark_passages(spark, str(tmp_path)).collect()} == {1: (12, True), 2: (0, False)}
    docs, items = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark"))
    assert [x.doc_id for x in decontamination.drop_contaminated(docs, "doc_id", "text", items, "item_id", "text").collect()] == [2]


def test_words_are_runs_of_digits_letters_and_non_ascii(spark):
    text = "Ab-c9 ÉÀ_x\n漢字!"
    row = spark.createDataFrame([(text,)], "text string").select(decontamination.text_words(F.col("text"))).first()
    assert row[0] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "ab-c9 ÉÀ_x\n漢字!")
