"""The jobs over a folder of tables, each on small made-up rows, against plain versions of their columns."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import bpe, language, mixing, quality, simhash, toxicity

ENGLISH = "the river ran high and the old bridge was gone by the evening when seven lanterns went out over green water"
GERMAN = "der fluss war hoch und die alte brücke war am abend fort als sieben laternen über dem grünen wasser ausgingen"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = []
    for i in range(150):
        words = (GERMAN if i % 3 == 0 else ENGLISH).split()
        turned = words[i % 20:] + words[:i % 20]
        text = f"{' '.join(turned * 3)} n{i}. " + ("You zorkface. " if i % 4 == 0 else "") + " ".join(turned)
        docs.append((i, text, "de" if i % 3 == 0 else "en", "ab"[i % 2]))
    docs += [(200, None, None, None), (201, "", "en", "a"), (202, "12 $$ 7", "en", "a"), (203, docs[3][1], "de", "b")]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(150)]
    pages = [(1, "http://A.example.com/en/x?y", f"<article><p>{ENGLISH}</article>"), (2, None, None), (3, "none", "<nav>x</nav>")]
    vectors = [(i, np.random.default_rng(i).normal(size=8).tolist()) for i in range(120)]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("pages", pages, "page_id long, url string, html string"),
                               ("embeddings", vectors, "vec_id long, embedding array<double>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), {d[0]: d for d in docs}


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_toxicity_and_language_columns(spark, data):
    folder, docs = data
    toxic, langs = by_id(toxicity.score_documents(spark, folder)), by_id(language.identify_documents(spark, folder))
    assert toxic.keys() == langs.keys() == docs.keys()
    for i, (_, text, lang, _) in docs.items():
        assert toxic[i].held_out == (remainder(i, 5) == 0) and langs[i].held_out == (remainder(i, 3) == 1)
        assert toxic[i].predicted == (toxic[i].score >= 0.5) == ("zorkface" in (text or ""))
        assert 0 <= toxic[i].score <= 1 and 0 <= langs[i].score <= 1
        assert langs[i].lang_pred == (lang if re.search("[a-z]", text or "") else "und")


def test_round_trip_columns(spark, data):
    folder, docs = data
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(bpe.round_trip(spark, folder)).items():
        ids = tokenizer.encode(docs[i][1] or "", add_special_tokens=False).ids
        assert tuple(r) == (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                            hashlib.sha256((docs[i][1] or "").encode()).hexdigest())


def test_mixing_quality_and_near_copy_columns(spark, data):
    folder, docs = data
    mixed, judged, groups = (by_id(job(spark, folder)) for job in (
        mixing.mix_documents, quality.judge_documents, simhash.group_documents))
    assert mixed.keys() == judged.keys() == groups.keys() == docs.keys()
    for i, (_, text, _, source) in docs.items():
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        assert mixed[i]["size"] == judged[i].n_words == len(words)
        assert mixed[i].source_size == sum(mixed[j]["size"] for j, d in docs.items() if d[3] == source)
        assert mixed[i].taken in [k * len(words) for k in range(4)]
        assert judged[i].word_chars == sum(map(len, words)) and not (judged[i].base_failed and judged[i].kept)
        assert f"{simhash.fingerprint(text, 3):016x}" == groups[i].fingerprint
    assert groups[203].component_id == groups[3].component_id and groups[200].component_id == groups[201].component_id == 200
