import hashlib
import math
import random
from collections import Counter

import pytest

from dayline.llm.backoff_score import score_documents
from dayline.llm.piece_codec import PieceCodec, default_model, encode_documents, token_digests


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(default_model())


def test_ids_equal_the_librarys(codec):
    rng = random.Random(3)
    letters = " ▁  abcdetionsh\n\t0123éß日本語🙂aaaa‘’\u0000ﬁ=/*<s>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    for text in [*texts, "a" * 5000, "ab" * 3000, " " * 999, "the" * 999, "-=" * 500]:
        assert codec.encode(text) == codec.model.encode(text, add_eos=True)


def test_digests_and_columns(documents, codec):
    texts = [None, "", "Hello  wörld\n", "long " * 30_000]
    docs = documents(texts)
    got = {r.doc_id: r for r in token_digests(docs).collect()}
    for i, text in enumerate(texts):
        ids = codec.model.encode(text or "", add_eos=True)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(codec.model.decode(ids).encode()).hexdigest()
    assert encode_documents(docs).columns == [*docs.columns, "ids"]
    assert encode_documents(docs.limit(0)).count() == 0


def _direct(texts, order):
    docs = [(t or "").lower().encode().split() for t in texts]
    grams = lambda w: Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    own, total = list(map(grams, docs)), sum(map(len, docs))
    every = sum(own, Counter())
    for w, mine in zip(docs, own, strict=True):
        score = 0.0
        for i in range(len(w)):
            for steps, n in enumerate(range(min(order, i + 1), 0, -1)):
                gram = tuple(w[i - n + 1:i + 1])
                count = every[gram] - mine[gram]
                if n == 1 or count:
                    below = total if n == 1 else every[gram[:-1]] - mine[gram[:-1]]
                    score += steps * math.log10(0.4) + math.log10(max(count, 0.5) / below)
                    break
        yield len(w), score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_direct_count(documents, order):
    rng = random.Random(order)
    texts = [None, "", "once", *(" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 80))) for _ in range(60))]
    got = {r.doc_id: r for r in score_documents(documents(texts), order, block_bytes=500, part_bytes=700).collect()}
    for i, (n, score) in enumerate(_direct(texts, order)):
        assert got[i].n_words == n
        assert got[i].log10_score == pytest.approx(score)
    assert score_documents(documents(texts).limit(0)).count() == 0


def test_scores_look_two_words_back(documents):
    # "c" always follows "a b" and only half of the "b"s
    texts = ["a b c", "a b c", "x b d", "x b d"]
    got = {r.doc_id: r.log10_score for r in score_documents(documents(texts)).collect()}
    # elsewhere "a" occurs once (of 12 words in all), and then "b" and "c" always follow
    assert got[0] == pytest.approx(math.log10(1 / 12))
