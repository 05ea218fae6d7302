"""Benchmark passages, spelling groups and filter overlaps against brute-force versions."""

import itertools
import os
import random
import re

import pytest

from dayline.llm.contamination import shared_passages, word_count
from dayline.llm.filter_audit import audit_filters
from dayline.llm.language_id import words_of
from dayline.llm.metric_tree import nearest_by_product, whole_vectors
from dayline.llm.spelling_groups import group_spellings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_passages_equal_a_direct_search(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abÉ7") for _ in range(draw.randint(1, 3)))
    items = [[word() for _ in range(n)] for n in (1, 4, 9, 10, 11, 40)] + [["a"] * 30]
    items.append(items[5])
    texts = [None, "", "--", "a " * 50]
    for item in items * 3:
        noise = [[word() for _ in range(draw.randint(0, 30))] for _ in range(2)]
        cut = draw.randint(0, len(item) // 3)
        texts.append("; ".join(noise[0] + item[cut:] + noise[1]).upper())
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    benchmark = [*((f"i{i}", " ".join(w)) for i, w in enumerate(items)), ("null", None), ("empty", " "), (None, "zz zz")]
    windows = {}
    for i, text in benchmark:
        words = WORD.findall(lower(text))
        for j in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[j:j + 10]), set()).add(i)
    expected = []
    for i, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[j:j + size])):
                    hit.update(range(j, j + size))
                    found |= ids - {None}
        expected.append((i, len(words), len(hit), sorted(found)))
    out = shared_passages(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, span int"),
                          spark.createDataFrame(benchmark, "item_id string, text string"))
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in out.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    same = len(a) == len(b)
    return a != b and any(a[:i] == b[:i] and a[i + same:] == b[i + 1:] for i in range(len(b)))


def test_words_are_counted_by_their_bytes():
    for text in ("", " ", "a", " Ab-1 \u00e9_x\u2003y", "\x00a\x7fb", "ab, " * (1 << 20)):
        assert word_count(text.encode()) == len(WORD.findall(lower(text)))
    assert word_count(None) == 0


def test_spellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abÿ") for _ in range(draw.randint(4, 8))) for _ in range(150)} | {"é" * 5_000, "é" * 4_999}
    counts = {w: draw.choice((1, 2, 3, 4, 7, 20, 50)) for w in words}
    texts = [f"{w.replace('a', 'A')}-" * n for w, n in counts.items()] + [None, "", "β 12"]
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    out = group_spellings(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {tuple(r) for r in out.collect()} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert group_spellings(spark.createDataFrame([], "text string")).isEmpty()


def test_audit_equals_filtering_in_every_order(spark, scratch):
    draw = random.Random(5)
    texts = ["", None, "x # y", "A B C", "word " * 250, " ".join(f"w{i}" for i in range(300))]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None])) for i in draw.sample(range(1000), 200)]
    rows += [rows[0], (None, "", "en"), (None, "alone", "en")]
    path = os.path.join(scratch, "audited.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(9).write.parquet(path)
    labels = {i: (i % 2, i % 3 == 0) for i, _, _ in rows[::2] if i is not None}
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")

    known = [(1 << 63 if i is None else i, t or "", lang or "") for i, t, lang in rows]
    first = {}
    for i, text, _ in known:
        first[text] = min(i, first.get(text, i))
    parts = {}
    for i, text, lang in known:
        words = text.split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": first[text] < i,
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        parts.setdefault(lang, []).append(({f for f, bad in fails.items() if bad}, *labels.get(i, (0, False))))
    expected = {}
    for part, docs in parts.items():
        removed = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                before = set(order[:step - 1])
                gone = [d for d in docs if f in d[0] and not d[0] & before]
                removed[f] += len(gone)
                expected[part, "".join(order), step] = [
                    sum(not d[0] & {*before, f} for d in docs), len(gone), sum(f in d[0] and bool(d[0] & before) for d in docs),
                    sum(d[0] == {f} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] for d in gone)]
        for key, row in expected.items():
            if key[0] == part:
                row.append(removed[key[1][key[2] - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(spark, path, marks, batches=4).collect()}
    assert got == expected


def test_letters_keep_their_marks_and_numerals_are_none():
    assert words_of("½ ² Ⅻ 7_") == [] and words_of("हिन्दी Été½x") == ["हिन्दी", "été", "x"]


def test_large_components_have_exact_products(spark):
    rows = [(0, [1.0, 0.5]), (1, [1e9, -1.0]), (2, [1e9, 1.0]), (3, [1e9, 3.0]), (4, [0.0, float("nan")]), (5, None)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest_by_product(vectors, vectors.where("vec_id = 0"), k=3).orderBy("rank").collect()
    big = 64 * 64 * 10 ** 9
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, big + 32 * 192), (2, big + 32 * 64), (1, big - 32 * 64)]
