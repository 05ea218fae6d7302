import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dayline.llm.language_id import held_out, identify_languages
from dayline.llm.quality_rules import divergence, judge_quality, repeated_words, text_counts
from dayline.llm.toxicity import score_toxicity
from dayline.llm.url_filter import judge_urls


def test_repeated_words_counts_words_in_repeated_runs():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice(b"abc".decode()).encode() for _ in range(rng.randint(0, 30))]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        assert repeated_words(words) == len({i + j for i, r in enumerate(runs) if seen[r] > 1 for j in range(5)})


def test_text_counts():
    assert text_counts("") == (0, 0, 0, 0, 0)
    assert text_counts("é b c #*\n \n \nx\nx\n") == (5, 8, 2, 1, 0)


def test_divergence_bounds():
    import numpy as np
    assert divergence(np.array([1.0, 0]), np.array([1.0, 0])) == 0
    assert divergence(np.array([1.0, 0]), np.array([0, 1.0])) == 1


def test_quality_keeps_prose_and_rejects_junk(documents):
    rng = random.Random(2)
    prose = [" ".join(rng.choice(["the", "of", "and", "river", "house", "walked", "slowly", "tree", "in"]) + rng.choice(["", "", ","]) for _ in range(90)) for _ in range(40)]
    junk = "".join(f"{rng.randint(0, 99999)}### " for _ in range(90))
    docs = documents([*prose, junk, None, "", "too short"])
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(got[i].kept for i in range(40))
    assert not got[40].kept and not got[40].base_failed
    assert all(got[i].base_failed and not got[i].kept and got[i].word_distance is None for i in (41, 42, 43))
    assert judge_quality(docs.limit(0)).count() == 0
    assert judge_quality(docs.withColumn("lang", F.lit(None).cast("string"))).where("kept").count() == 41


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out())).where(held_out() & (F.length("text") > 100))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(documents):
    docs = documents([None, "", "123 ...", "hello"], lang=["en", "en", None, "en"])
    assert [r.lang_pred for r in identify_languages(docs, docs).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark, documents):
    # invented texts: "vile" words mark the toxic ones
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    plain = lambda: [rng.choice(words) for _ in range(60)]
    texts, toxic = [], []
    for i in range(600):
        bad = i % 6 == 0
        texts.append(" ".join(plain() + (rng.sample(["vileone", "viletwo", "nastyone"], 2) if bad else [])))
        toxic.append(int(bad))
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] * 2, "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    right = sum(got[i].predicted == toxic[i] for i in range(400, 600))
    assert right >= 195 and got[600].score < 0.5 and got[601].score < 0.5
    assert all(r.score < 0.01 for r in score_toxicity(docs, labels.limit(0)).collect())


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://A.example.COM/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/"),
    ("http://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/"),
    ("ftp://b.net/es/a#b", "b.net", "/es/a", "net/es/"), ("http://b.net/de/://c", "b.net", "/de/://c", None),
    ("http://c.com", "c.com", "", None), ("c.com/x", "", "", None), (None, "", "", None), ("", "", "", None)])
def test_url_rules(spark, url, host, path, rule):
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ("allow", "block")


def test_url_trees_follow_the_rules_examples(spark):
    urls = [(i, f"http://h{i % 9}.example.com/{'en' if i % 2 else 'fr'}/{i}") for i in range(200)]
    others = [(1000 + i, f"http://k{i}.example.org/{'en' if i % 2 else 'fr'}/{i}") for i in range(40)]
    got = judge_urls(spark.createDataFrame(urls + others, "page_id long, url string")).where("page_id >= 1000").collect()
    assert all(r.rule is None and r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)
