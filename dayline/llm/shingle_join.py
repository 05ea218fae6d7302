"""Exact similarity join on word shingles, and the groups that its links form.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Such a pair must share a token within a short prefix of both sets,
whatever order all tokens are put in. The join uses three orders at once:

* by rarity: tokens found in few documents first. A passage that thousands of
  documents share comes last and leads to no comparison;
* by hash, ascending, and by a second hash: a candidate must share a prefix
  token under these two as well before the sets are compared.

Steps: hash the shingles of each document; count in how many documents each
occurs; give each document its shared shingles, rarest first; bring documents
together that share a rarity-prefix token; compare inside those groups, in
blocks of bounded size. Equal sets are compared once, as one.

Shingles are 48-bit fingerprints. They travel as packed columns, one row for
many shingles, so that the shuffles carry little more than the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.components import components
from dayline.llm.hashing import WordHasher, mix, ngrams
from dayline.llm.scratch import stored

_BITS = np.uint64(16)
_SECOND = np.uint64(0xD6E8FEB86659FD93)
#: Rarity rank of a shingle that fills many documents of one block.
_COMMON = np.uint32(0xFFFFFFFF)
#: Documents of one block that a shingle may occur in before it counts as common.
_MANY = 32
#: Text bytes hashed at a time.
_BLOCK_BYTES = 3 << 20
_INFO = np.dtype([("doc", "i8"), ("n", "i8"), ("key1", "u8"), ("key2", "u8"), ("cut1", "u8"), ("cut2", "u8")])
_HIT = np.dtype([("doc", "i8"), ("low", "u4"), ("high", "u2"), ("df", "u4")])


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _second(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens * _SECOND)


def prefix_length(n, percent: int):
    """How many first tokens of a set of ``n`` a partner at ``percent`` must touch."""
    return n - -(-percent * n // 100) + 1


def shingle_sets(texts: list[bytes], size: int, hasher: WordHasher) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text, A-Z lower-cased.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words, starts = hasher([t.lower() for t in texts])
    grams = ngrams(words, size) >> _BITS
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        else:
            sets.append(ngrams(words[a:b], b - a) >> _BITS if b > a else words[:0])
    return sets


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc.as_py())
            texts.append((text.as_py() or "").encode())
            held += len(texts[-1])
            if held >= _BLOCK_BYTES:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def _index_rows(size: int, percent: int, parts: int):
    """Packed rows by fingerprint range: the shingles of a block and their documents.

    A shingle that fills many documents of a block is sent once, as a mark, and
    its documents in rows of their own, which may go anywhere. So no key
    gathers more than a small share of the documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for ids, texts in _blocks(batches):
            sets = shingle_sets(texts, size, hasher)
            info = np.zeros(len(ids), _INFO)
            info["doc"], info["n"] = ids, [len(s) for s in sets]
            for row, s in zip(info, sets, strict=True):
                if len(s):
                    k, other = prefix_length(len(s), percent), _second(s)
                    row["key1"], row["key2"] = mix(s).sum(), np.bitwise_xor.reduce(other)
                    row["cut1"], row["cut2"] = s[k - 1], np.partition(other, k - 1)[k - 1]
            tokens = np.concatenate(sets)
            docs = np.repeat(info["doc"], info["n"])
            values, at, count = np.unique(tokens, return_inverse=True, return_counts=True)
            common = (count >= _MANY)[at]
            rows = [(ids[0] % parts, "info", info.tobytes(), b"", b"")]
            if common.any():
                rows.append((ids[-1] % parts, "common", _pack(tokens[common]), docs[common].tobytes(), b""))
                marks = values[count >= _MANY]
                tokens, docs = np.concatenate([tokens[~common], marks]), np.concatenate([docs[~common], np.full(len(marks), -1)])
                del values, at
            part = (tokens % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            tokens, docs, part = tokens[order], docs[order], part[order]
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                runs = np.flatnonzero(np.diff(docs[a:b], prepend=docs[a] - 1))
                rows.append((int(part[a]), "index", _pack(tokens[a:b]), docs[a:b][runs].tobytes(),
                             np.diff(runs, append=b - a).astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                names=["part", "kind", "tokens", "docs", "runs"])
    return run


def _by_document(found: np.ndarray, info: np.ndarray, parts: int) -> Iterator[tuple]:
    for kind, rows in (("info", info), ("hits", found)):
        part = (mix(rows["doc"].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        rows, part = rows[order], part[order]
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield int(part[a]), kind, rows[a:b].tobytes()


def _hits(docs: np.ndarray, tokens: np.ndarray, df: np.ndarray) -> np.ndarray:
    out = np.zeros(len(docs), _HIT)
    out["doc"], out["low"], out["high"], out["df"] = docs, tokens & np.uint64(0xFFFFFFFF), tokens >> np.uint64(32), df
    return out


def _count_documents(parts: int):
    """Of one fingerprint range: the shingles that two or more documents have, by document."""
    def run(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("kind", "tokens", "docs", "runs")]
        info, found, tokens, docs = [np.zeros(0, _INFO)], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for kind, t, d, r in zip(*columns, strict=True):
            if kind == "info":
                info.append(np.frombuffer(t, _INFO))
            elif kind == "common":
                found.append(_hits(np.frombuffer(d, np.int64), _unpack(t), _COMMON))
            else:
                tokens.append(_unpack(t))
                docs.append(np.repeat(np.frombuffer(d, np.int64), np.frombuffer(r, np.uint32)))
        del columns
        tokens, docs = np.concatenate(tokens), np.concatenate(docs)
        order = np.argsort(tokens)
        tokens, docs = tokens[order], docs[order]
        first = np.flatnonzero(np.diff(tokens, prepend=tokens[:1] + np.uint64(1)))
        if len(first):
            count = np.diff(first, append=len(tokens))
            df = np.where(np.minimum.reduceat(docs, first) < 0, _COMMON, count).astype(np.uint32)
            keep = np.repeat(df > 1, count) & (docs >= 0)
            found.append(_hits(docs[keep], tokens[keep], np.repeat(df, count)[keep]))
        rows = list(_by_document(np.concatenate(found) if found else np.zeros(0, _HIT), np.concatenate(info), parts))
        return _table(rows, _BY_DOC)
    return run


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_BY_DOC = pa.schema([("part", pa.int32()), ("kind", pa.string()), ("data", pa.binary())])
_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()),
                      ("cut1", pa.int64()), ("cut2", pa.int64()), ("prefix", pa.list_(pa.int64())), ("shared", pa.binary())])


def _profiles(percent: int):
    """Per document its size and keys and, where a partner is possible, its shared shingles.

    Shingles of one document alone come first by rarity. If they fill the
    prefix, the document has no partner.
    """
    def run(table: pa.Table) -> pa.Table:
        kinds, data = table.column("kind").to_pylist(), table.column("data").to_pylist()
        join = lambda kind, dtype: np.frombuffer(b"".join(d for k, d in zip(kinds, data, strict=True) if k == kind), dtype)
        info, hits = join("info", _INFO), join("hits", _HIT)
        info, hits = info[np.unique(info["doc"], return_index=True)[1]], np.unique(hits)
        rows = []
        starts, ends = (np.searchsorted(hits["doc"], info["doc"], side) for side in ("left", "right"))
        for one, a, b in zip(info, starts, ends, strict=True):
            n = int(one["n"])
            reach = prefix_length(n, percent) - (n - int(b - a))
            prefix = shared = None
            if n and reach > 0:
                own = hits[a:b]
                tokens = own["low"] | own["high"].astype(np.uint64) << np.uint64(32)
                order = np.lexsort((tokens, own["df"]))
                prefix, shared = tokens[order[:reach]].astype(np.int64), tokens.tobytes()
            rows.append((int(one["doc"]), n, *(int(one[k].astype(np.int64)) for k in ("key1", "key2", "cut1", "cut2")), prefix, shared))
        return _table(rows, _PROFILE)
    return run


def links_in_block(block: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of the block which links connect at all.

    ``block`` has doc_id, n_shingles, cut1, cut2, shared, and part: documents of
    equal parts are compared in the block that holds this part alone. Documents
    already connected are not compared again.
    """
    ids, sizes, part = (block[c].to_numpy() for c in ("doc_id", "n_shingles", "part"))
    sets = [np.frombuffer(s, np.uint64) for s in block["shared"]]
    alone = len(set(part)) == 1
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    values = np.concatenate(sets)
    order = np.argsort(token, kind="stable")
    posting, begin = owner[order], np.searchsorted(token[order], np.arange(token.max(initial=-1) + 2))
    in_prefix = [values <= block["cut1"].to_numpy().astype(np.uint64)[owner],
                 _second(values) <= block["cut2"].to_numpy().astype(np.uint64)[owner]]
    short = []
    for mask in in_prefix:  # the postings of each order's prefixes
        kept = order[mask[order]]
        short.append((owner[kept], np.searchsorted(token[kept], np.arange(token.max(initial=-1) + 2))))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])

    def sharing(tokens: np.ndarray, lists: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """How many of ``tokens`` each document has."""
        length = begin[tokens + 1] - begin[tokens]
        at = np.arange(length.sum()) + np.repeat(begin[tokens] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        return np.bincount(lists[at], minlength=len(ids))

    root, links = np.arange(len(ids)), []
    for i in range(len(ids)):
        own = slice(bounds[i], bounds[i + 1])
        candidate = root != root[i]
        if not alone:
            candidate &= part != part[i]
        candidate &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        for mask, lists in zip(in_prefix, short, strict=True):
            if candidate.any():
                candidate &= sharing(token[own][mask[own]], *lists) > 0
        if not candidate.any():
            continue
        both = sharing(token[own], posting, begin)
        for j in np.flatnonzero(candidate & (100 * both >= percent * (sizes + sizes[i] - both))):
            if root[j] != root[i]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def similar_documents(documents: DataFrame, percent: int = 75, shingle_words: int = 5,
                      part_bytes: int = 8 << 20, block_shingles: int = 400_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the size of each document's shingle set
    and the smallest doc_id that links lead to, itself included.

    Reads ``doc_id`` and ``text``; other columns are ignored. Repeated rows count
    as one document. A text that is null, empty or without words has no shingle
    and is its own component. Rows with a null doc_id are left out. An empty
    table gives an empty result.

    ``part_bytes`` is the text behind one range of fingerprints, which one task
    counts; ``block_shingles`` bounds what one comparison task holds.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    index = docs.mapInArrow(_index_rows(shingle_words, percent, parts), "part int, kind string, tokens binary, docs binary, runs binary")
    counted = index.groupBy("part").applyInArrow(_count_documents(parts), "part int, kind string, data binary")
    profiles = stored(counted.groupBy("part").applyInArrow(
        _profiles(percent), "doc_id long, n_shingles long, key1 long, key2 long, cut1 long, cut2 long, prefix array<bigint>, shared binary"), "profiles")

    keys = ["n_shingles", "key1", "key2"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    alive = stored(profiles.where("prefix IS NOT NULL").join(firsts, "doc_id", "left_semi").drop("key1", "key2"), "alive")

    tokens = alive.select("doc_id", F.explode("prefix").alias("token"))
    lowest = stored(tokens.groupBy("token").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n"), "tokens")
    near = components(tokens.join(lowest, "token").where("doc_id <> low"), "doc_id", "low")
    grouped = stored(alive.drop("prefix").join(near.withColumnRenamed("node", "doc_id"), "doc_id"), "grouped")
    blocks = grouped.groupBy("component").agg(F.ceil(F.sum(F.octet_length("shared")) / (8 * block_shingles)).cast("int").alias("parts"))
    cut = (grouped.join(stored(blocks, "blocks"), "component")
           .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
           .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
           .select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                   "part", "doc_id", "n_shingles", "cut1", "cut2", "shared"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_in_block(block, percent), columns=["a", "b"], dtype="int64")

    linked = components(cut.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long"))
    named = stored(classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
                   .select(*keys, F.coalesce("component", "first_id").alias("component_id")), "named")
    return (profiles.select("doc_id", *keys).join(named, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
