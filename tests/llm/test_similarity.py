import random

from dayline.llm.components import components
from dayline.llm.shingle_join import similar_documents


def _expected(texts, percent=75):
    """Shingle sets and components by comparing all pairs."""
    sets = []
    for t in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))]


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5)))
    base = [[word() for _ in range(n)] for n in (3, 5, 8, 40, 90, 150)]
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)]) for _ in range(50)]
    return texts


def test_groups_equal_those_of_all_pairs(documents):
    texts = _texts()
    want = _expected(texts)
    for options in ({}, {"part_bytes": 4000, "block_shingles": 60}):
        got = similar_documents(documents(texts), **options).collect()
        assert sorted(map(tuple, got)) == want


def test_repeated_rows_and_missing_ids(spark, documents):
    few = documents(["a b c d e f g h", "a b c d e f g h", "other words"])
    odd = few.union(few).union(few.selectExpr("cast(null as long)", *few.columns[1:]))
    assert sorted(map(tuple, similar_documents(odd).collect())) == [(0, 4, 0), (1, 4, 0), (2, 1, 2)]
    assert similar_documents(few.limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
