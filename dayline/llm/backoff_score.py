"""Language-model scores of documents by Stupid Backoff over the corpus's own n-grams.

A word is scored by how often it follows the words before it, relative to how
often these occur. If the n-gram occurs nowhere else, the shorter one counts
instead, times 0.4 for each step. A document is scored by all others: its own
occurrences are taken off the counts, or every sentence would know itself.

The n-gram counts form a table partitioned by ranges of the hash. Documents are
dealt into blocks. Each block sends every distinct n-gram once, with its count,
to the n-gram's partition and gets back how often it occurs in other blocks, in
the same order. So the most frequent n-gram costs one entry per block. The
hashes travel in ascending order as the gaps between them, which are shorter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.hashing import WordHasher, ngrams

_BACKOFF = 0.4
#: An n-gram is known by the upper 52 bits of its hash; among 10^10 n-grams one in 400,000 shares them with another.
_DROPPED_BITS = np.uint64(12)
_HASHER = WordHasher()


def _grams(texts: list[bytes], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Per size from 1 the number of each n-gram among the distinct ones, by its first word;
    where each text's words begin; the distinct n-grams' hashes; their counts.

    An n-gram that runs into the next text has the number -1.
    """
    words, starts = _HASHER([t.lower() for t in texts])
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words))  # words from here to the text's end
    hashes = [ngrams(words, n)[left[:max(0, len(words) - n + 1)] >= n] for n in range(1, order + 1)]
    values, number, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    numbers, at = [], 0
    for n, h in enumerate(hashes, 1):
        own = np.full(len(words), -1)
        own[left >= n] = number[at:at + len(h)]
        numbers.append(own)
        at += len(h)
    return numbers, starts, values, counts


def _ranges(values: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's share of the ascending hashes begins, and the last one's end."""
    part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on, compressed."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _texts(block: pa.Table) -> list[bytes]:
    return [(t or "").encode() for t in block.column("text").to_pylist()]


def _scores(numbers: list[np.ndarray], starts: np.ndarray, elsewhere: np.ndarray, total: float) -> np.ndarray:
    """Each text's sum of log10 scores; ``elsewhere``: per n-gram the count in the block and all others."""
    sums = np.zeros(len(starts) - 1)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if a == b:
            continue
        counts = []
        for own in numbers:
            have = own[a:b]
            _, at, times = np.unique(have, return_inverse=True, return_counts=True)
            counts.append(np.where(have >= 0, elsewhere[have] - times[at], 0))
        score = np.log10(np.maximum(counts[0], 0.5) / total)
        penalty = np.log10(_BACKOFF)
        for n in range(2, len(numbers) + 1):  # a longer n-gram seen elsewhere takes over
            m = b - a - n + 1
            if m <= 0:
                score[n - 1:] += penalty
                continue
            seen, before = counts[n - 1][:m], counts[n - 2][:m]
            score[n - 1:] = np.where(seen > 0, np.log10(np.maximum(seen, 1) / np.maximum(before, 1)), score[n - 1:] + penalty)
        sums[i] = score.sum()
    return sums


def score_documents(documents: DataFrame, order: int = 3, block_bytes: int = 3 << 20, part_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, n_words, log10_score, log10_per_word)``.

    Words are separated by ASCII white space, A-Z lower-cased. ``order`` is the
    longest n-gram's number of words. A word that no other document has counts
    as half an occurrence. A text that is null or has no words scores 0, with a
    null ``log10_per_word``. A repeated row is a document of its own, so copies
    score high, as frequent text does. An empty table gives an empty result.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    size, total = docs.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(r"[^ \t-\r]+")))).first()
    blocks, parts = (size or 0) // block_bytes + 1, (size or 0) // part_bytes + 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def count(block: pa.Table) -> pa.Table:
        _, _, values, counts = _grams(_texts(block), order)
        begins, keys, number = _ranges(values, parts), values >> _DROPPED_BITS, block.column("block")[0].as_py()
        rows = [(p, number, b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                for p, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)) if a < b]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)],
                                    names=["part", "block", "entries", "gaps", "counts"])

    def add(part: pa.Table) -> pa.Table:
        sizes = part.column("entries").to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(g, n)) for g, n in zip(part.column("gaps").to_pylist(), sizes, strict=True)])
        counts = np.concatenate([_unpacked(c, n) for c, n in zip(part.column("counts").to_pylist(), sizes, strict=True)]).astype(np.int64)
        _, at = np.unique(keys, return_inverse=True)
        others = np.bincount(at, counts)[at].astype(np.int64) - counts
        return pa.table({"block": part.column("block"), "part": part.column("part"), "others": pa.array(
            [_packed(o) for o in np.split(others, np.cumsum(sizes)[:-1])], pa.binary())})

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        numbers, starts, values, counts = _grams(_texts(block), order)
        begins, elsewhere = _ranges(values, parts), counts.astype(np.int64)
        for p, others in zip(found.column("part").to_pylist(), found.column("others").to_pylist(), strict=True):
            a, b = begins[p:p + 2]
            elsewhere[a:b] += _unpacked(others, int(b - a)).astype(np.int64)
        return pa.table({"doc_id": block.column("doc_id"), "n_words": pa.array(np.diff(starts), pa.int64()),
                         "log10_score": _scores(numbers, starts, elsewhere, float(total or 1))})

    table = (dealt.groupBy("block").applyInArrow(count, "part int, block int, entries int, gaps binary, counts binary")
             .groupBy("part").applyInArrow(add, "block int, part int, others binary"))
    kind = dict(docs.dtypes)["doc_id"]
    scored = dealt.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words long, log10_score double")
    return scored.withColumn("log10_per_word", F.when(F.col("n_words") > 0, F.col("log10_score") / F.col("n_words")))
