"""Groups the spellings of a word: rare forms follow a frequent one that is one edit away.

Pairs of words at edit distance one are found with grams of variable length. A
dictionary holds the grams that many words share; a word is cut into grams by adding
letters until a gram is no longer in it, once from the start and once from the end.
An edit changes one gram of either cut at most: the one it falls into. So for every
place of an edit, the letters outside these two grams stay as they are, and words one
edit apart agree on them. Words that agree so are brought together and compared.

The cut depends only on letters that the gram itself holds. That makes an edit's
neighbours fall into the same grams in both words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored

#: Letters of Latin-1 as bytes, A-Z in lower case; everything else becomes a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Distinct words counted in a task before their counts are passed on.
_DISTINCT = 400_000
#: A gram is in the dictionary, and thus gets another letter, if more than one in this many words holds it.
SHARED = 10
#: Letters of the longest gram.
LONGEST = 3


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters A-Z and U+00C0 to U+00FF in order, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(documents: DataFrame, letters: int = 5) -> DataFrame:
    """``(word, n)`` for all words of at least ``letters`` letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            kept = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= letters]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(letter_runs(text.as_py()))
                if len(held) > _DISTINCT:
                    yield rows()
        yield rows()

    texts = documents.select(F.col("text").cast("string")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame, total: int) -> set[str]:
    """Grams that more than one in ``SHARED`` of the ``total`` words holds.

    No word adds more than ``LONGEST`` grams a letter, so the dictionary is bounded
    whatever the number of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                held.update({word[i:i + size] for size in range(1, LONGEST) for i in range(len(word) - size + 1)})
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                         names=["gram", "n"])

    counts = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"] for r in counts.where(F.col("n") * SHARED > total).toLocalIterator()}


def cuts(word: str, dictionary: set[str]) -> list[int]:
    """Where grams begin, read from the start; the last entry is the word's end."""
    places, at = [0], 0
    while at < len(word):
        size = 1
        while size < LONGEST and at + size < len(word) and word[at:at + size] in dictionary:
            size += 1
        at += size
        places.append(at)
    return places


def outside_parts(word: str, dictionary: set[str], backward: set[str]) -> set[tuple[str, str]]:
    """The parts of ``word`` before and after the grams that one edit can change, for every place of an edit."""
    n = len(word)
    starts, ends = cuts(word, dictionary), sorted(n - p for p in cuts(word[::-1], backward))
    begin, end, a, b = [0] * (n + 1), [0] * (n + 1), 0, 0
    for i in range(n + 1):
        # the last cut from the start at or before i, the first cut from the end at or after it
        a += a + 1 < len(starts) and starts[a + 1] <= i
        b += ends[b] < i
        begin[i], end[i] = starts[a], ends[b]
    gaps = {(begin[i], end[i]) for i in range(n + 1)} | {(begin[i], end[i + 1]) for i in range(n)}
    return {(word[:i], word[j:]) for i, j in gaps}


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs, both ways, one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` and ``n``.
    """
    total = words.count()
    dictionary = gram_dictionary(words, total)
    backward = {g[::-1] for g in dictionary}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts = [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                for before, after in outside_parts(word, dictionary, backward):
                    at.append(i)
                    parts.append(f"{before} {after}")
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), *(c.take(pa.array(at, pa.int64())) for c in batch.columns)],
                                             names=["parts", "word", "n"])

    # written once, so that both sides of the join are shuffled for it alone and hot parts can be split
    keyed = stored(words.select("word", "n").mapInArrow(run, "parts string, word string, n long")
                   .select(F.xxhash64("parts").alias("parts"), "word", "n"), "word-parts")
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.abs(F.length("a.word") - F.length("b.word")) <= 1
    pairs = a.join(b, (F.col("a.parts") == F.col("b.parts")) & (F.col("a.word") < F.col("b.word")) & apart
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = pairs.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"),
                         F.col("b.n").alias("near_n")).distinct()
    way = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(way("word", "near", "near_n"), way("near", "word", "n"))))


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: where the forms lead in the end.

    Each round doubles the steps taken. A form is at least twice as frequent as its
    word, so chains have at most as many steps as a count has bits.
    """
    heads = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = heads.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(heads.join(beyond, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        heads = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return heads


def group_spellings(documents: DataFrame, letters: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that occurs ``least`` times.

    A word's ``form`` is the most frequent word one letter apart, the first of equal
    ones, if it is at least ``factor`` times as frequent. ``root`` is the last form that
    forms lead to, or the word itself. Words with fewer than ``letters`` letters do not
    count.

    Reads ``text``; other columns are ignored. Null and empty texts have no words,
    repeated rows count each time, and an empty table gives no rows.
    """
    words = stored(count_words(documents, letters).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    near = stored(near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")), "near")
    joined = words.join(near, "word", "left")
    frequent = F.col("form_n") >= factor * F.col("n")
    formed = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
                                  F.when(frequent, F.col("form_n")).alias("form_n")), "forms")
    roots = _follow(formed.where("form IS NOT NULL"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
