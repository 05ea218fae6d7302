"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Nobody has confirmed that an unlabelled text is harmless. Non-negative
positive-unlabelled learning takes this into account: with the share of toxic
texts known, the risk on harmless texts is the risk on unlabelled texts less
what toxic ones contribute to it. That difference can't really be negative;
where the estimate is, training steps back instead of fitting it.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.texts import with_text_columns

_LETTERS = re.compile(r"[^\W\d_]+")
_SPACE = 1 << 20
_REMEMBERED = 200_000


class Features:
    """Numbers for the words of a text and for their first letters, which inflected words share."""

    def __init__(self) -> None:
        self.remembered: dict[str, tuple[int, int]] = {}

    def __call__(self, text: str) -> np.ndarray:
        found: set[int] = set()
        for word in set(_LETTERS.findall(text.lower())):
            pair = self.remembered.get(word)
            if pair is None:
                if len(self.remembered) >= _REMEMBERED:
                    self.remembered.clear()
                pair = self.remembered[word] = (zlib.crc32(word.encode()) % _SPACE, zlib.crc32(f"{word[:4]}*".encode()) % _SPACE)
            found.update(pair)
        return np.fromiter(found, np.int32, len(found))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            least_texts: int = 5, least_deviation: float = 4.0, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights (by feature number) and bias of a linear classifier.

    Minimises ``prior * R(positive, as toxic) + max(0, R(unlabelled, as harmless)
    - prior * R(positive, as harmless))`` with logistic losses. A feature gets a
    weight if ``least_texts`` texts have it and its shares in the two groups
    differ by ``least_deviation`` standard errors; chance alone would otherwise
    explain the few confirmed texts.
    """
    weights = np.zeros(_SPACE, np.float32)
    if not positive or not unlabelled:
        return weights, -10.0
    texts = positive + unlabelled
    columns, rows = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    a, b = (np.bincount(np.concatenate(t), minlength=_SPACE) for t in (positive, unlabelled))
    share = (a + b) / len(texts)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / len(positive) + 1 / len(unlabelled)))
    telling = (a + b >= least_texts) & (np.abs(a / len(positive) - b / len(unlabelled)) >= least_deviation * error)
    names, kept = np.flatnonzero(telling), telling[columns]
    columns, rows = np.searchsorted(names, columns[kept]), rows[kept]
    toxic = np.arange(len(texts)) < len(positive)
    share = np.where(toxic, 1 / len(positive), 1 / len(unlabelled))
    w = np.zeros(len(names) + 1)  # the last is the bias
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(rows, w[columns], len(texts)) + w[-1]
        p = _sigmoid(score)
        # as toxic the loss is -log p, as harmless -log(1 - p)
        as_toxic = np.where(toxic, prior * share * (p - 1), 0)
        as_harmless = np.where(toxic, -prior, 1) * share * p
        risk = np.sum(np.where(toxic, -prior, 1) * share * np.logaddexp(0, score))
        slope = as_toxic + as_harmless if risk >= 0 else -as_harmless
        gradient = np.append(np.bincount(columns, slope[rows], len(names)), slope.sum())
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights[names] = w[:-1]
    return weights, float(w[-1])


def score_toxicity(documents: DataFrame, labels: DataFrame, max_positive: int = 3000, max_unlabelled: int = 9000) -> DataFrame:
    """``documents`` with ``score``, 0 to 1, and ``predicted``, 1 from a score of 0.5.

    ``labels`` has doc_id and toxic (1: confirmed). The classifier is fitted on
    at most ``max_positive`` confirmed texts and ``max_unlabelled`` others,
    chosen by a hash of their id; the share of toxic texts is taken from all
    rows of ``labels``. Without a confirmed text every score is near 0. A null
    text counts as empty. Repeated label rows count once. Only ``text`` is
    looked at; columns of the new names are replaced.
    """
    known = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL").distinct()
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(by_hash, "doc_id").limit(n) for t, n in ((1, max_positive), (0, max_unlabelled))]
    # the unlabelled part is a mixture: confirmed texts are in it in their usual share
    mixed = int(max_unlabelled * prior)
    some = known.where("toxic = 1").orderBy(by_hash.desc(), "doc_id").limit(mixed).withColumn("toxic", F.lit(0))
    sample = F.broadcast(chosen[0].union(chosen[1]).union(some))

    def read():
        features = Features()
        return lambda texts: [[features(t) for t in texts]]

    texts = documents.select("doc_id", "text").join(sample, "doc_id")
    rows = with_text_columns(texts, "features array<int>", read).select("toxic", "features").toArrow()
    lists = [np.asarray(f.values, np.int32) for f in rows.column("features").combine_chunks()] if len(rows) else []
    toxic = rows.column("toxic").to_pylist()
    weights, bias = fit_positive_unlabelled([f for f, t in zip(lists, toxic, strict=True) if t == 1],
                                            [f for f, t in zip(lists, toxic, strict=True) if t == 0], min(max(prior, 1e-6), 0.999))
    shared = documents.sparkSession.sparkContext.broadcast((weights, bias))

    def start():
        features, (w, b) = Features(), shared.value
        return lambda texts: [_sigmoid(np.array([w[features(t)].sum() + b for t in texts], np.float64))]

    scored = with_text_columns(documents, "score double", start)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
