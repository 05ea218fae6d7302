"""Finds the passages of benchmark texts that documents hold, by winnowed fingerprints.

A passage is a run of words that a document and a benchmark item share. Of every
``window`` consecutive words, the smallest hash of ``gram`` words in a row is kept as
a fingerprint. Two texts that share a window keep the same fingerprint of it, so a
join on fingerprints misses no shared window, though it moves only some of the
words. Each match is then extended: the windows around it are looked up among the
windows of the items. An item with fewer words than a window is one window itself,
and is looked up at every word.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case. They and their runs are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.hashing import WordHasher, ngrams
from dayline.llm.scratch import stored

#: Bytes of UTF-8 that belong to words, lower-cased; all others become blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Text bytes hashed at a time.
_PIECE = 3 << 20
_ROWS = 256


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut between words into pieces of bounded size, or as long as one word."""
    start = 0
    while start < len(data) or not start:
        cut = data.find(b" ", start + _PIECE)
        end = len(data) if cut < 0 else cut + 1
        yield data[start:end]
        start = end or 1


def word_hashes(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    hashes, counts, waiting, held = [], np.zeros(len(texts) + 1, np.int64), [], 0

    def flush() -> None:
        words, starts = hasher([piece for _, piece in waiting])
        hashes.append(words)
        np.add.at(counts, [i + 1 for i, _ in waiting], np.diff(starts))
        waiting.clear()

    for i, text in enumerate(texts):
        for piece in _pieces((text or "").encode().translate(_PLAIN)):
            waiting.append((i, piece))
            held += len(piece)
            if held >= _PIECE:
                flush()
                held = 0
    if waiting:
        flush()
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.cumsum(counts)


def word_count(text: bytes | None) -> int:
    """Words in UTF-8 text: one begins wherever a byte of a word follows a blank or nothing."""
    count = 0
    for piece in _pieces((text or b"").translate(_PLAIN)):
        inside = np.frombuffer(piece, np.uint8) != 32
        count += int(np.count_nonzero(inside[1:] > inside[:-1])) + int(inside[:1].any())
    return count


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batches(batches):
        counts = pa.array([word_count(text) for text in batch.column(2).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "text_key", "n_words"])


def winnow(words: np.ndarray, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints: the smallest gram of every window, the last of equal ones."""
    spans = max(0, len(words) - window + 1)
    grams = ngrams(words, gram)
    first = np.arange(spans)
    at, least = first.copy(), grams[:spans].copy()
    for shift in range(1, window - gram + 1):
        other = grams[shift:shift + spans]
        smaller = other <= least
        least[smaller], at[smaller] = other[smaller], first[smaller] + shift
    ends = np.repeat(starts[1:], np.diff(starts))[:spans]
    at = at[first + window <= ends]
    at = at[np.diff(at, prepend=-1) != 0]
    return at, grams[at]


def _whole_runs(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all ``size`` words in a row that lie inside one text."""
    runs = ngrams(words, size)
    at = np.flatnonzero(np.arange(len(runs)) + size <= np.repeat(starts[1:], np.diff(starts))[:len(runs)])
    return at, runs[at]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64), pa.int64())


def _one_list(values: np.ndarray) -> pa.Array:
    values = _longs(np.unique(values))
    return pa.ListArray.from_arrays([0, len(values)], values)


def _document_fingerprints(window: int, gram: int, short: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _batches(batches):
            words, starts = word_hashes(hasher, batch.column(2).to_pylist())
            for span, (at, prints) in ((window, winnow(words, starts, window, gram)),
                                       *((n, _whole_runs(words, starts, n)) for n in short)):
                owner = np.searchsorted(starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(np.full(len(at), span, np.int32)),
                     pa.array((at - starts[owner]).astype(np.int64)), _longs(prints)],
                    names=["doc_id", "text_key", "span", "at", "fingerprint"])
    return run


def _item_prints(window: int, gram: int):
    """Of each item: its fingerprints and its windows, both under the hash of its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                words, starts = word_hashes(hasher, [text])
                if not len(words):
                    continue
                size = min(window, len(words))
                windows = ngrams(words, size)
                prints = winnow(words, starts, window, gram)[1] if size == window else windows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), _longs(ngrams(words, len(words))), pa.array([size], pa.int32()),
                     _one_list(prints), _one_list(windows)],
                    names=["item_id", "passage", "size", "prints", "windows"])
    return run


def _windows_around(window: int, gram: int):
    """The windows of a document that hold one of its matching fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, (text, span, places) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)), strict=True)):
                runs = ngrams(word_hashes(hasher, [text])[0], span)
                reach = np.arange(window - gram + 1) if span == window else np.zeros(1, np.int64)
                first = np.unique(np.asarray(places)[:, None] - reach)
                first = first[(first >= 0) & (first < len(runs))]
                same = pa.array(np.full(len(first), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), pa.array(first), pa.array(first + span), _longs(runs[first])],
                    names=["doc_id", "text_key", "first", "end", "hash"])
    return run


def shared_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """``(doc_id, n_words, n_hit, spans, items)`` for every row of ``documents``.

    ``spans`` are the first word and the end of each window of ``window`` words that
    an item has too, ``n_hit`` the words inside any of them, and ``items`` the ids of
    these items as text, in order.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Texts that are null or without words hold
    nothing and are found nowhere. Repeated documents each get a row; a null doc_id is
    an id like others. Items with equal texts are all listed, an item given twice once;
    an item without id marks words but is not listed. Without documents there is no
    row, without items no hit. Long texts are hashed in pieces.
    """
    key = F.xxhash64("text").alias("text_key")
    docs = documents.select("doc_id", key, F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()

    items = stored(benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(
        _item_prints(window, gram),
        f"item_id {item_type}, passage long, size int, prints array<bigint>, windows array<bigint>"), "items")
    # at most window - 1 numbers
    short = sorted(r["size"] for r in items.where(F.col("size") < window).select("size").distinct().collect())
    prints = stored(items.select(F.explode("prints").alias("fingerprint")).distinct(), "item-prints")
    windows = stored(items.select(F.explode("windows").alias("hash"), "passage").distinct(), "item-windows")
    named = items.groupBy("passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))

    found = (docs.mapInArrow(_document_fingerprints(window, gram, short),
                             f"doc_id {id_type}, text_key long, span int, at long, fingerprint long")
             .join(prints, "fingerprint", "left_semi")
             .groupBy("doc_id", "text_key", "span").agg(F.collect_set("at").alias("places")))
    found = stored(found, "found").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    around = (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
              .select("doc_id", "text_key", "text", "span", "places")
              .mapInArrow(_windows_around(window, gram), f"doc_id {id_type}, text_key long, first long, end long, hash long"))
    hits = stored(around.join(windows, "hash").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"), F.collect_set("passage").alias("passages")), "hits")
    listed = (hits.select("doc_id", "text_key", F.explode("passages").alias("passage")).join(named, "passage")
              .groupBy("doc_id", "text_key")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items")))

    # each span adds the words beyond the furthest end so far
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["first"]))).alias("n")), lambda a: a["n"])
    both = (hits.withColumn("n_hit", covered).drop("passages").alias("h")
            .join(listed.alias("l"), F.expr("h.doc_id <=> l.doc_id AND h.text_key = l.text_key"))
            .select(F.col("h.doc_id").alias("_id"), F.col("h.text_key").alias("_key"), "n_hit", "spans", "items"))
    counted = (docs.select("doc_id", "text_key", F.col("text").cast("binary"))
               .mapInArrow(_word_counts, f"doc_id {id_type}, text_key long, n_words long"))
    return (counted.join(both, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<first:bigint,end:bigint>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
