"""Language identification by words first, then by ever shorter character n-grams.

A word that the training texts contain is scored by its relative frequency in
each language. One that they don't is scored by its character n-grams: by the
longest ones if any of these is known, else by the next shorter ones. A text
gets the language with the best mean over its words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored
from dayline.llm.texts import counts_by_language, frequent_items, with_text_columns



def _characters(kinds: tuple[str, ...], end: int = 0x110000) -> str:
    """The characters below ``end`` of some Unicode categories, as ranges for a pattern."""
    inside = [unicodedata.category(chr(c)) in kinds for c in range(end)] + [False]
    edges = [c for c in range(end + 1) if inside[c] != (c > 0 and inside[c - 1])]
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2], strict=True))


#: ``re`` counts numerals like the half sign as word characters, and combining marks not.
_NUMERALS, _MARKS = ("Nl", "No"), ("Mn", "Mc", "Me")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Texts with none of these need only the quick pattern; characters of high numbers are slow to tell apart.
_RARE = re.compile(f"[{_characters(_NUMERALS + _MARKS, 0x10000)}\U00010000-\U0010FFFF]")
UNDETERMINED = "und"
_REMEMBERED = 100_000


@cache
def _marked() -> re.Pattern:
    return re.compile(rf"(?:[^\W\d_{_characters(_NUMERALS)}][{_characters(_MARKS)}]*)+")


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters of a text, with the marks that letters carry."""
    text = text.lower()
    pattern = _LETTERS if text.isascii() or not _RARE.search(text) else _marked()
    return pattern.findall(text)


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, rows: list[tuple[str, str, str, float]], longest: int, missing: float) -> None:
        """``rows``: lang, kind (``word`` or the n-gram's size), item, share. ``missing``: the
        share that an item has in a language whose texts lack it."""
        self.languages = sorted({r[0] for r in rows})
        self.longest = longest
        self.items: dict[str, int] = {}  # a word in bars, or an n-gram, to its row in scores
        for _, kind, item, _ in rows:
            self.items.setdefault(_key(item, kind), len(self.items))
        self.scores = np.full((len(self.items), len(self.languages)), math.log(missing), np.float32)
        for lang, kind, item, share in rows:
            self.scores[self.items[_key(item, kind)], self.languages.index(lang)] = math.log(share)
        self.places: dict[str, int] = {}  # words met lately to their row in met
        self.met = np.zeros((_REMEMBERED, len(self.languages)), np.float32)

    def word_score(self, word: str) -> np.ndarray | float:
        """The word's log frequencies, or the mean of its longest n-grams that are known."""
        known = self.items.get(_key(word, "word"))
        if known is not None:
            return self.scores[known]
        for size in range(self.longest, 0, -1):
            if found := [row for g in _grams(word, size) if (row := self.items.get(g)) is not None]:
                return self.scores[found].sum(0) / len(found)
        return 0.0

    def _place(self, word: str) -> int:
        place = self.places.get(word)
        if place is None:
            place = self.places[word] = len(self.places)
            self.met[place] = self.word_score(word)
        return place

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its weight among all languages, from 0 to 1."""
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), _REMEMBERED // 2):
            part = words[start:start + _REMEMBERED // 2]
            if len(self.places) + len(part) > _REMEMBERED:
                self.places.clear()
            places = list(map(self.places.get, part))
            if None in places:
                places = [self._place(w) if p is None else p for p, w in zip(places, part, strict=True)]
            total += self.met[places].sum(0, dtype=np.float64)
        weights = np.exp((total - total.max()) / len(words))
        best = int(total.argmax())
        return self.languages[best], float(weights[best] / weights.sum())


def _key(item: str, kind: str) -> str:
    return f"|{item}|" if kind == "word" else item


def _gram_counts(words: DataFrame, longest: int) -> DataFrame:
    """How often the n-grams of all sizes occur, from how often the words do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int, str], int] = {}
        for batch in batches:
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "item", "n")), strict=True):
                for size in range(1, longest + 1):
                    for gram in _grams(word, size):
                        key = lang, size, gram
                        held[key] = held.get(key, 0) + n
            if len(held) > _REMEMBERED:
                yield _gram_rows(held)
                held.clear()
        yield _gram_rows(held)

    return (words.mapInArrow(run, "lang string, kind string, item string, n long")
            .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))


def _gram_rows(held: dict[tuple[str, int, str], int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.array([k[0] for k in held], pa.string()), "kind": pa.array([str(k[1]) for k in held], pa.string()),
                                       "item": pa.array([k[2] for k in held], pa.string()), "n": pa.array(held.values(), pa.int64())})


def learn_languages(labelled: DataFrame, least_share: float = 2e-5, longest: int = 4) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of all rows that have both.

    Words and n-grams of a share under ``least_share`` in a language are not
    kept for it. This bounds the model: at most ``1 / least_share`` items of
    each kind and language.
    """
    words = stored(counts_by_language(labelled, lambda text: {"word": words_of(text)}), "words")
    counts = words.union(_gram_counts(words, longest))
    shares = {kind: least_share for kind in ("word", *map(str, range(1, longest + 1)))}
    rows = frequent_items(counts, shares).select("lang", "kind", "item", "share").toLocalIterator()
    return LanguageModel([tuple(r) for r in rows], longest, least_share / 10)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled``.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if ``labelled`` has none to learn from. Ties go to the language first
    in the alphabet. Only ``text`` is looked at. Rows stay as they are; columns
    of the new names are replaced.
    """
    model = learn_languages(labelled)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        predict = shared.value.predict
        return lambda texts: list(zip(*map(predict, texts), strict=True))

    return with_text_columns(documents, "lang_pred string, score double", start)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set aside for measuring: a fifth, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
