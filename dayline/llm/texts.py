"""Adding columns computed from whole texts, and counting words by language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a text function at a time.
_ROWS = 256
#: Distinct words counted in a task before their counts are passed on.
_DISTINCT = 200_000


def with_text_columns(df: DataFrame, fields: str, start: Callable[[], Callable[[list[str]], Sequence[Iterable]]],
                      text: str = "text") -> DataFrame:
    """``df`` with columns ``fields`` (a DDL string) computed from each row's text.

    ``start`` runs once in each task and returns a function from some texts
    (null as "") to one sequence of values per new column. Columns of the same
    names are replaced.
    """
    new = StructType.fromDDL(fields)
    kept = df.drop(*new.names)
    at, kinds = kept.columns.index(text), to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                made = compute([t or "" for t in part.column(at).to_pylist()])
                columns = [pa.array(c, k.type) for c, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))


def counts_by_language(documents: DataFrame, count: Callable[[str], dict[str, Iterable]]) -> DataFrame:
    """``(lang, kind, item, n)``: how often each item occurs in the texts of each language.

    ``count`` returns the items of a text by kind. Every row with a language
    and a text counts. A task adds counts up before it passes them on, so a
    frequent item costs one row for many occurrences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Counter] = {}

        def rows() -> pa.RecordBatch:
            flat = [(lang, kind, item, n) for (lang, kind), counter in held.items() for item, n in counter.items()]
            columns = zip(*flat, strict=True) if flat else [[]] * 4
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 3 + (pa.int64(),), strict=True)],
                                              names=["lang", "kind", "item", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                for kind, items in count(text.as_py()).items():
                    held.setdefault((lang.as_py(), kind), Counter()).update(items)
                if sum(map(len, held.values())) > _DISTINCT:
                    yield rows()
        yield rows()

    known = documents.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return (known.mapInArrow(run, "lang string, kind string, item string, n long")
            .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))


def frequent_items(counts: DataFrame, shares: dict[str, float]) -> DataFrame:
    """The rows of ``counts`` whose item makes up at least ``shares[kind]`` of all items
    of its kind in its language, with that ``share``.

    At most ``1 / shares[kind]`` items of a language can do so, which bounds the
    result whatever the size of the corpus.
    """
    total = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(float(v))) for k, v in shares.items()])
    return (counts.join(F.broadcast(total), ["lang", "kind"]).withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") >= least))
