"""Toxicity, language, perplexity and quality rules on small made-up corpora."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, quality, toxicity

WORDS = {
    "en": "the of and to in that river stone walks under bridge seven green lanterns evening market".split(),
    "de": "der die und das ist nicht haus garten brücke schläft über grüne straße abend laterne".split(),
}


def sentences(lang, n, seed, extra=()):
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS[lang], k=9)).capitalize() + "." for _ in range(n)]
    for word in extra:
        at = rng.randrange(n)
        made[at] = made[at].replace(" ", f" {word} ", 1)
    return " ".join(made)


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in two languages; every third is labelled toxic for one made-up insult among its sentences."""
    docs = [(i, sentences("en" if i % 2 else "de", 8, i, ["zorkface"] if i % 3 == 0 else ()), "en" if i % 2 else "de", 1)
            for i in range(240)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, score int").cache(),
            spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(200)], "doc_id long, toxic int, quality int"))


ODD = [(1, None, None), (2, "", "en"), (3, "  \n\t ", "en"), (4, "12 34 !!", None), (5, "the river", "en"), (5, "the river", "en"),
       (None, "der garten", "de")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string")


def test_toxicity_finds_the_sentence_in_documents_it_has_not_seen(spark, corpus, odd):
    docs, labels = corpus
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    rows = docs.where("doc_id >= 200").select("doc_id", "text", score("text").alias("t")).collect()
    assert all((r.t.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows)
    for r in rows:
        assert all("zorkface" in r.text[s.start:s.end] for s in r.t.sentences)
        assert bool(r.t.sentences) == (r.doc_id % 3 == 0)
    assert all(r.t.score < 0.5 for r in odd.select(score("text").alias("t")).collect())


def test_toxicity_without_labels_of_both_kinds(corpus):
    docs, labels = corpus
    assert toxicity.train(docs, labels.where("toxic = 0")).score("zorkface")["score"] < 0.01
    assert toxicity.train(docs.limit(0), labels).weights == {}


def test_language_of_unseen_documents_and_words(spark, corpus, odd):
    docs, _ = corpus
    predict = language.predictor(spark, language.train(docs.where("doc_id < 120")))
    rows = docs.where("doc_id >= 120").select("lang", predict("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and r.p.score > 0.9 for r in rows)
    unseen = spark.createDataFrame([("brückenhaus gärten",), ("underbridges walked",)], "text string")
    assert [r.p.lang for r in unseen.select(predict("text").alias("p")).collect()] == ["de", "en"]
    found = [(r.p.lang, r.p.score) for r in odd.select(predict("text").alias("p")).collect()]
    assert found[:4] == [("und", 0.0)] * 4 and found[4][0] == "en" and found[6][0] == "de"
    empty = language.train(docs.limit(0))
    assert empty.predict("the river")["lang"] == "und"


def test_languages_learn_from_whole_words_and_about_so_many_documents(spark):
    rng = random.Random(9)
    clause = lambda end: "".join(rng.choices("abcdefgh", k=60)) + end * 10
    docs = spark.createDataFrame([(i, clause("𐐀xyz" if i % 2 else "uvw"), "odd" if i % 2 else "even") for i in range(200)],
                                 "doc_id long, text string, lang string").withColumn("letters", F.lit("of that name"))
    model = language.train(docs)
    assert "xyz" in model.grams and "uvw" in model.grams
    assert [model.predict(t)["lang"] for t in ("uvwuvw", "xyzxyz")] == ["even", "odd"]
    few = language.train(docs, most_docs=30, most_words=None, most_grams=None)
    assert len(few.grams) < len(model.grams) and few.langs == model.langs
    assert len(language.train(docs, most_grams=5).grams) <= 2 * 5 * 5


def brute_force_kneser_ney(texts):
    """The chance of a word after two others, by the textbook formula."""
    padded = [["<", "<", *text.split(), ">"] for text in texts]
    levels = {3: Counter(tuple(x[i:i + 3]) for x in padded for i in range(len(x) - 2))}
    for k in (2, 1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    off = {}
    for k, level in levels.items():
        n = [sum(c == i for c in level.values()) + 1 for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off[k] = [0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]

    def chance(*gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        k = len(gram)
        after = {g: n for g, n in levels[k].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(*gram[1:])
        left = sum(off[k][min(n, 3)] for n in after.values())
        n = after.get(gram, 0)
        return (n - off[k][min(n, 3)] + left * chance(*gram[1:])) / sum(after.values())

    return chance, [w for w, in levels[1]]


def brute_force_measures(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_brute_force(spark, corpus, odd):
    docs, _ = corpus
    extra = [(2000, "a b c a b c a b c", "en"), (2001, "x\n\n x\nx\ny|\ny|", "en"), (2002, "une é\x1cè\x0bçà #" * 40, "fr")]
    every = docs.select("doc_id", "text", "lang").unionAll(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    for df in (every, odd, docs.limit(0)):
        rows = quality.judge(df).join(df.select("doc_id", "text").distinct(), "doc_id").collect()
        assert all(tuple(r)[1:6] == brute_force_measures(r.text) for r in rows)
    verdicts = {r.doc_id: r.kept for r in quality.judge(every).collect()}
    assert sum(verdicts[i] for i in range(240)) >= 235 and not verdicts[2000] and not verdicts[2002]


def test_common_words_are_counted_in_all_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(20)) for _ in range(1500)]
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "doc_id long, text string, lang string")
    counts = Counter(" ".join(texts).split())
    assert quality.common_words(docs) == sorted(sorted(counts, key=lambda w: (-counts[w], w))[:quality.COMMON])


def test_lists_of_keywords_fail(spark):
    rng = random.Random(4)
    rare = [a + b + c for a in ("bra", "sto", "mil", "ken", "dru") for b in ("ven", "lor", "tis", "gan") for c in ("d", "ry", "el", "ow", "st")]
    common = WORDS["en"][:quality.COMMON]
    texts = [" ".join(rng.choice(common if rng.random() < 0.3 else rare) for _ in range(120)) for _ in range(100)]
    texts.append(" ".join(rng.sample(rare, 80)))
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert not kept[100] and all(kept[i] for i in range(100))
    # Where common words are rare, as in scripts without spaces, a text may have none.
    clauses = spark.createDataFrame([(i, " ".join(f"{w}{i}" for w in rare), "zh") for i in range(20)],
                                    "doc_id long, text string, lang string")
    assert all(r.kept for r in quality.judge(clauses).collect())
