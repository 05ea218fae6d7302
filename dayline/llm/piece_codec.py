"""SentencePiece BPE encoding by a table of last tokens, and decoding.

Merging pairs step by step gives every prefix of a text one encoding, and that
of a longer prefix extends that of a shorter one by one token. So it is enough
to store the last token of each prefix. An automaton over the vocabulary finds
the tokens that end at a position. The one to store is the token that the
merges would leave standing beside the last token before it; this test on two
tokens is done once for each pair and remembered. The ids are then read off
backwards. The work is linear in the length of a text, also where it has no
spaces.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words and token pairs remembered per process, about 100 MB; the memory is emptied when full.
_REMEMBERED = 400_000


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.pieces = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {p: self.model.get_score(i) for p, i in self.pieces.items()}
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # no piece has a space after another character, so no merge crosses a word's start
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            if len(piece) == 1 or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair, leftmost first, again and again."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(heap, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            j = after[i]
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens standing side by side."""
        if len(self.pairs) >= _REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return fits

    def last_tokens(self, text: str) -> list[str]:
        """The last token of each prefix of ``text``, from one character on."""
        last, done, known = list(text), -1, self.pairs.get  # a character outside the vocabulary stands alone
        for end, (piece, size) in self.automaton.iter(text):  # at each end the longest first
            if end == done:
                continue
            start = end - size
            if start >= 0:
                fits = known((last[start], piece))
                if fits is None:
                    fits = self.compatible(last[start], piece)
                if not fits:
                    continue
            last[end], done = piece, end
        return last

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of normalised text, read backwards from its last token."""
        last, end, ids = self.last_tokens(word), len(word), []
        while end:
            token = last[end - 1]
            known = self.pieces.get(token)
            ids += [known] if known is not None else [self.byte_ids[b] for b in reversed(token.encode())]
            end -= len(token)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` with the end id."""
        normal = self.model.normalize(text)
        words = _WORDS.findall(normal) if self.by_word else [normal] if normal else []
        coded = list(map(self.words.get, words))
        if None in coded:
            coded = [c if c is not None else self._remember(w) for c, w in zip(coded, words, strict=True)]
        return [*chain.from_iterable(coded), self.model.eos_id()]

    def _remember(self, word: str) -> tuple[int, ...]:
        if len(self.words) >= _REMEMBERED:
            self.words.clear()
        ids = self.encode_word(word)
        if len(word) <= 64:
            self.words[word] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CODECS: dict[str, PieceCodec] = {}


def _codec(name: str) -> PieceCodec:
    if name not in _CODECS:
        _CODECS[name] = PieceCodec(SparkFiles.get(name))
    return _CODECS[name]


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_file: str | None = None, text: str = "text",
                     ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``documents`` with the token ids of the whole text, end id included, in column ``ids``.

    With ``decoded`` named, the text that the ids decode to is added as well.
    A null text counts as empty: its ids are the end id alone. Columns of these
    names are replaced; all others stay, rows too, repeated ones included.
    """
    model_file = model_file or default_model()
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kept = documents.drop(*[c for c in (ids, decoded) if c])
    added = pa.schema([(ids, pa.list_(pa.int32())), *([(decoded, pa.string())] if decoded else [])])
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                coded = [codec.encode(t.as_py() or "") for t in part.column(at)]
                columns = [pa.array(coded, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([codec.decode(c) for c in coded]))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added.names])

    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids),
                         *([F.lit(None).cast("string").alias(decoded)] if decoded else [])).schema
    return kept.mapInArrow(run, schema)


def token_digests(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the decoded text.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``; the ids are hashed as
    decimal numbers joined by one space. Nulls and empty texts as in
    :func:`encode_documents`.
    """
    coded = encode_documents(documents.select("doc_id", "text"), model_file, decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
