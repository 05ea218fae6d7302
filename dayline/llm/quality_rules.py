"""Quality rules: counts that speak against a text, and its distance from its language.

A text is rejected if it is too short, repeats itself, or looks unlike prose of
every language in the corpus. The likeness is the Jensen-Shannon distance
between two histograms of the text and those of a language: one of character
classes, one of the language's common words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored
from dayline.llm.texts import counts_by_language, frequent_items, with_text_columns

SYMBOLS = "#*$%&|<>"
#: Character classes, by byte of the UTF-8 text.
CLASSES = ("other", "lower", "upper", "digit", "space", "sentence", "symbol", "beyond_ascii")
_CLASS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r",
                                  b".,;:'\"()-", b"#*$%&|<>!?@+=/\\^_`{}[]~", bytes(range(128, 256))), 1):
    _CLASS[list(_bytes)] = _number
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _classes(data: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES))


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a run of ``size`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen, covered, end = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS``. Words are the runs of characters that are not ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, from 0 to 1."""
    mean = (p + q) / 2
    parts = [np.sum(x[x > 0] * np.log2(x[x > 0] / mean[x > 0])) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def language_references(documents: DataFrame, common_share: float = 0.002) -> dict[str, tuple[np.ndarray, dict[str, float]]]:
    """Per language the shares of the character classes and of the common words.

    All texts with a language count. A word is common if it makes up at least
    ``common_share`` of its language's words, so there are at most
    ``1 / common_share`` of them.
    """
    def count(text: str) -> dict[str, dict]:
        data = text.encode()
        return {"class": dict(zip(CLASSES, _classes(data).tolist(), strict=True)),
                "word": Counter(w.decode() for w in data.split())}

    counts = stored(counts_by_language(documents, count), "counts")
    found: dict[str, tuple[np.ndarray, dict[str, float]]] = {}
    for row in frequent_items(counts, {"class": 0.0, "word": common_share}).select("lang", "kind", "item", "share").toLocalIterator():
        classes, words = found.setdefault(row.lang, (np.zeros(len(CLASSES)), {}))
        if row.kind == "class":
            classes[CLASSES.index(row.item)] = row.share
        else:
            words[row.item] = row.share
    return found


def judge_quality(documents: DataFrame, min_words: int = 10, max_repeated_percent: int = 20, guard_words: int = 50,
                  max_class_distance: float = 0.32, max_word_distance: float = 0.42) -> DataFrame:
    """``documents`` with ``COUNTS``, ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated runs of five. ``kept``: not so,
    and both distances to the nearest language within their limits. Texts of
    fewer than ``guard_words`` words are too short for a histogram and pass that
    part; their distances are null. So do all texts if no row has a language.
    A null text counts as empty. Rows stay as they are, repeated ones included;
    columns of the new names are replaced.
    """
    references = [(classes, [w.encode() for w in words], np.append(list(words.values()), max(0.0, 1 - sum(words.values()))))
                  for classes, words in language_references(documents).values()]

    def distances(text: str) -> tuple[float, float]:
        data = text.encode()
        classes, seen = _classes(data) / len(data), Counter(data.split())
        total, best = sum(seen.values()), (1.0, 1.0)
        for language_classes, common, shares in references:
            own = np.array([seen[w] for w in common], float) / total
            best = min(best, (divergence(np.append(own, max(0.0, 1 - own.sum())), shares), divergence(classes, language_classes)))
        return best[1], best[0]

    def start():
        def compute(texts: list[str]) -> list:
            counts = [text_counts(t) for t in texts]
            far = [distances(t) if references and c[0] >= guard_words else (None, None) for t, c in zip(texts, counts, strict=True)]
            return [*zip(*counts, strict=True), *zip(*far, strict=True)]
        return compute

    judged = with_text_columns(documents, ", ".join(f"{c} long" for c in COUNTS) + ", class_distance double, word_distance double", start)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near)
