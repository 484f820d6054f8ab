"""Encoding, mixing, near copies, neighbours, pages and URLs, against plain versions of the same."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from rivulet.llm import bpe, html_text, mixing, simhash, urls


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(spark, vocabulary_file):
    rng = random.Random(3)
    pieces = ["the", " ", "  ", "\n", "'s", "é", "12", "!?", "<|endoftext|>", "日本", "\x1c", "\u2028", "🙂", "antidisestablish"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(300)] + ["ab" * 20_000, "", None, "the", "the"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("a column of that name"))
    encoded = bpe.encode_documents(df, vocabulary_file)
    decode = bpe.BytePairs(spark, vocabulary_file).decode
    tokenizer = Tokenizer.from_file(vocabulary_file)
    rows = encoded.select("*", decode(F.col("ids")).alias("text")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.n_tokens == len(expected)
        assert r.text == (texts[r.doc_id] or "") == tokenizer.decode(expected, skip_special_tokens=False)
    assert bpe.encode_documents(df.limit(0), vocabulary_file).count() == 0


def plain_targets(sizes, weights):
    """Fill by weight; whoever reaches three times its size stops, and its excess is dealt again."""
    targets, capped, total = {}, set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = [s for s in sizes if s not in capped]
        targets = {s: left * weights[s] / sum(weights[f] for f in free) for s in free} | {s: 3 * sizes[s] for s in capped}
        over = {s for s in free if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    names = [None, "b", "a", "ä", "Z", "c"]
    docs = [(i, rng.choices(names, [1, 9, 2, 5, 1, 20])[0], "word " * rng.randrange(60)) for i in range(3000)]
    docs += [(9000, "a", None), (9001, None, ""), (0, docs[0][1], docs[0][2])]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("size", F.lit("of that name"))
    rows = mixing.mix(df).select("row.*", F.col("size").alias("words"), "source_size", "target", "positions").collect()
    assert len(rows) == len(docs)
    sizes = {s: sum((t or "").count("word") for _, x, t in docs if x == s) for s in names}
    order = sorted((s for s in names if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    expected = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for s in names:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(expected[s])
        assert abs(sum(r.words * len(r.positions) for r in own) - expected[s]) <= 60
    assert max(len(r.positions) for r in rows) <= 3
    assert all(0 <= p <= 1 for r in rows for p in r.positions)
    ordered = mixing.training_order(df)
    assert ordered.columns == df.columns and ordered.count() == sum(len(r.positions) for r in rows)
    assert mixing.mix(df.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=200) for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for _ in range(260):
        copy = list(rng.choice(base[:6]))
        copy[rng.randrange(200)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", "one two", "ONE\ttwo"]
    docs = [(i + 10, t) for i, t in enumerate(texts)] + [(10, texts[0])]
    prints = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        hashes = [xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(len(w) - 2, 1))] if w else [0]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed, group[a] = changed or least < group[a], min(least, group[a])
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for crowd in (64, 2):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        rows = simhash.near_duplicates(df).select("doc_id", simhash.hexadecimal(F.col("fp")).alias("fp"), "component_id").collect()
        assert len(rows) == len(docs)
        assert {(r.doc_id, r.fp, r.component_id) for r in rows} == {(i, f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in simhash.components(links).collect()} == {0}


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
%s<div id="comments"><p>First! What a long comment this is, longer than you would think.</div>
<form><input name=q><button>Go</button></form><footer>&copy; all of us</footer></body></html>"""


def test_main_text_of_pages():
    story = ("<h1>A walk</h1><p>It was a <b>fine</b>&nbsp;day &amp; the river\n ran high, higher than in any year before.<p>So.<br>"
             "<p>We crossed it by the old bridge, which nobody had repaired since the flood.")
    text = ("A walk It was a fine day & the river ran high, higher than in any year before. So. "
            "We crossed it by the old bridge, which nobody had repaired since the flood.")
    assert html_text.main_text(PAGE % f"<article>{story}</article>") == text
    assert html_text.main_text(PAGE % f"<div class=post>{story}</div>") == text
    for empty in (None, "", "<nav>menu</nav>", "<script>x", "<!-- a"):
        assert html_text.main_text(empty) == ""
    assert html_text.main_text("plain <i>text</i>") == "plain text"


LONG = "The river ran high, higher than in any year before, and the old bridge was gone by the evening."


def test_whole_articles_stay():
    inside = (f'<div class="article-header"><h1>Title</h1></div><p>{LONG}<section id="search-for-life"><p>{LONG}</section>'
              f'<div class="share-buttons">Share this</div><p>End.')
    assert html_text.main_text(PAGE % f"<article>{inside}</article>") == f"Title {LONG} {LONG} End."
    several = f"<main><article><h2>One</h2><p>{LONG}</article><article><h2>Two</h2><p>{LONG}<p>{LONG}</article></main>"
    assert html_text.main_text(PAGE % several) == f"One {LONG} Two {LONG} {LONG}"


def test_density_finds_the_text_of_pages_without_articles(monkeypatch):
    links = "".join(f"<div><a href=/{i}>link {i}</a></div>" for i in range(12))
    page = f"<body><div>{links}</div><div><h1>Title</h1><p>{LONG}<p>So.<p>{LONG}</div><div>{links}</div></body>"
    assert html_text.main_text(page) == f"Title {LONG} So. {LONG}"
    monkeypatch.setattr(html_text, "smooth", lambda values: np.ones(len(values)))
    assert html_text.main_text(page) != f"Title {LONG} So. {LONG}"


def test_deep_and_broken_pages_take_linear_time():
    started = time.process_time()
    assert html_text.main_text("<div>" * 100_000 + "deep") == "deep"
    assert html_text.main_text("<div>text</p></div></ul>" * 50_000) == " ".join(["text"] * 50_000)
    assert time.process_time() - started < 20  # minutes, if each tag looked at all those around it


def test_urls_by_rule_and_reputation(spark):
    spam = [(i, f"http://spam.example.org/{i}", 1) for i in range(30)]
    fine = [(100 + i, f"http://host{i % 40}.example.org/{i}", 0) for i in range(400)]
    odd = [(900, None, None), (901, "no scheme", 0), (902, "https://WWW.Example.com/en/x?q#f", 1), (903, "http://a.net/es/", 0),
           (904, "http://a.net?/es/", 0), (905, "http://example.com/en/1", 0), (906, "http://once.example.org/", 1),
           (907, "x://notnet/es/://y", 0)]
    pages = spark.createDataFrame(spam + fine + odd, "page_id long, url string, bad int").withColumn("host", F.lit("clash"))
    outcomes = pages.select(urls.host_and_path(F.col("url"))[0].alias("host"), "bad")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(pages, outcomes).collect()}
    assert len(got) == pages.count()
    assert got[900] == ("", "", None, "allow") and got[901] == ("", "", None, "allow")
    assert got[902] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[903] == ("a.net", "/es/", "net/es/", "block") and got[904] == ("a.net", "", None, "allow")
    assert got[905][2:] == ("example.com/en/", "block") and got[907][:3] == ("notnet", "/es/://y", None)
    assert all(got[i][3] == "block" for i in range(30)) and all(got[100 + i][3] == "allow" for i in range(400))
    assert got[906][3] == "allow"  # one bad page proves little
    assert urls.judge(pages.limit(0), outcomes.limit(0)).count() == 0


def test_hosts_far_worse_than_most_are_blocked(spark):
    bad = {f"site{i}.example.net": 1 for i in range(20)} | {"worse.example.net": 14}
    rows = [(host, int(i < n)) for host, n in bad.items() for i in range(40)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(bad)], "page_id long, url string")
    assert [r.host for r in urls.judge(pages, outcomes, rules=()).collect() if r.verdict == "block"] == ["worse.example.net"]


def test_large_hosts_near_the_overall_rate_are_allowed(spark):
    rates = {f"large{i}.example.org": 900 + 200 * (i % 2) for i in range(20)} | {"spam.example.org": 30_000}
    outcomes = (spark.createDataFrame(list(rates.items()), "host string, some long")
                .select("host", F.explode(F.sequence(F.lit(1), F.lit(100_000))).alias("n"), "some")
                .select("host", (F.col("n") <= F.col("some")).cast("int").alias("bad")))
    found = {r.host: r for r in urls.reputation(outcomes).collect()}
    assert found["large1.example.org"].least_rate < urls.WORSE * found["large1.example.org"].overall
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(rates)], "page_id long, url string")
    assert [r.host for r in urls.judge(pages, outcomes, rules=()).collect() if r.verdict == "block"] == ["spam.example.org"]


def test_digests_are_of_little_endian_ids(spark, vocabulary_file):
    df = spark.createDataFrame([(1, "the river")], "doc_id long, text string")
    ids = Tokenizer.from_file(vocabulary_file).encode("the river").ids
    digest = bpe.encode_documents(df, vocabulary_file).select(F.sha2("ids", 256)).first()[0]
    assert digest == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
