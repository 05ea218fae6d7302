"""How text filters overlap: what each removes, alone and in every order.

Documents arrive as a stream of files. Four filters look at one text alone; the fifth
removes a text that a document with a smaller id has too, so its answer can change
when that document arrives later. State keyed by the text, for a group of texts at a time,
holds its smallest id so far. A smaller id takes back what was counted for the former one and counts it again
as a copy. The result does not depend on the order of the files.

From the counts by the set of failed filters follow the figures of all 120 orders.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dayline.llm.scratch import shared_path

#: Each filter's letter stands at its bit in a set of failed filters.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
#: Documents whose texts share one state.
_GROUP = 2_000
_STATE = ["text_key", "doc_id", "part", "failed", "n"]
#: Stands for a null id, which counts as larger than all others.
_NO_ID = (1 << 63) - 1
_CHANGE = "doc_id long, part string, failed int, n long"


def failed_filters(text: str) -> int:
    """Which of the filters A to D a text fails, as bits."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text)) << 2 | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3)


def _judged(groups: int):
    """Rows without their texts, dealt to groups of texts.

    A row whose text has a smaller id in the same batch is a copy whatever comes
    later. It needs no state and may go to any group, which spreads a text that
    fills much of the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(hashlib.blake2b(text.encode(), digest_size=16).digest(), failed_filters(text))
                    for text in (t.as_py() or "" for t in batch.column(1))]
            table = pd.DataFrame(rows, columns=["text_key", "failed"]).astype({"failed": "int32"})
            table["doc_id"] = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            table["part"] = batch.column(2).fill_null("").to_pylist()
            table["copy"] = table["doc_id"] > table.groupby("text_key")["doc_id"].transform("min")
            home = np.array([int.from_bytes(k[:8], "big") % groups for k in table["text_key"]], np.int64)
            table["group"] = np.where(table["copy"], np.arange(len(table)) % groups, home)
            yield pa.RecordBatch.from_pandas(table[["group", "copy", "text_key", "doc_id", "part", "failed"]], preserve_index=False)
    return run


def settle(known: pd.DataFrame, new: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """What ``new`` documents change in the counts, and the documents with the smallest ids so far.

    ``known`` are those with the smallest ids before. Both have text_key, doc_id,
    part, failed and n.
    """
    both = pd.concat([known, new], ignore_index=True)
    before = np.arange(len(both)) < len(known)
    first = both["doc_id"] == both.groupby("text_key")["doc_id"].transform("min")
    beaten, as_copy = both[before & ~first], both["failed"] | _COPY
    changes = pd.concat([beaten.assign(n=-beaten["n"]), both.assign(failed=both["failed"].where(first, as_copy))[~(before & first)]])
    return changes[["doc_id", "part", "failed", "n"]], both[first].groupby(_STATE[:-1], as_index=False)["n"].sum()


def _keep_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    for rows in batches:
        rows = rows.assign(n=1)
        copies = rows[rows["copy"]]
        yield copies[["doc_id", "part"]].assign(failed=copies["failed"] | _COPY, n=1)
        changes, known = settle(rows[_STATE][:0] if known is None else known, rows.loc[~rows["copy"], _STATE])
        yield changes
    table, out = pa.Table.from_pandas(known, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    state.update((out.getvalue().to_pybytes(),))


def stream_changes(spark: SparkSession, path: str, batches: int = 8) -> DataFrame:
    """Changes ``(doc_id, part, failed, n)`` whose sums are the documents by failed filters.

    Reads all files of the Parquet table at ``path`` in about ``batches`` micro-batches.
    """
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // batches)
    # a plain path must be a folder; a pattern may also match a single file
    pattern = f"{path[:-1]}[{path[-1]}]"
    texts = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(pattern)
             .select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")))
    judged = texts.mapInArrow(_judged(table.count() // _GROUP + 1),
                              "group long, copy boolean, text_key binary, doc_id long, part string, failed int")
    changes = judged.groupBy("group").applyInPandasWithState(_keep_state, _CHANGE, "known binary", "append",
                                                             GroupStateTimeout.NoTimeout)
    out = shared_path(spark, "filter-changes")
    query = (changes.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
             .option("checkpointLocation", shared_path(spark, "filter-state")).start(out))
    query.awaitTermination()
    return spark.read.schema(_CHANGE).parquet(out)


def _orders() -> list[dict]:
    """Each step of each order: the filter's bit and the bits of the filters before it."""
    rows = []
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            rows.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return rows


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 8) -> DataFrame:
    """One row per part, order of the filters and step, with the documents it concerns.

    ``path`` is a Parquet table with ``doc_id``, ``text`` and ``lang``; a part is a
    value of ``lang``, with null as the empty text. ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Other columns are ignored. A null text is empty. A null
    doc_id is larger than all others. Rows that repeat an id and its text are no copies
    of each other. A document counts as good or toxic if any of its labels says so. An
    empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    counts = (stream_changes(spark, path, batches).groupBy("doc_id", "part", "failed").agg(F.sum("n").alias("n")).where("n <> 0")
              .join(marks, "doc_id", "left").groupBy("part", "failed", flag("good"), flag("bad")).agg(F.sum("n").alias("n")))

    orders = F.from_json(F.lit(json.dumps(_orders())), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    steps = counts.select("part", "failed", "good", "bad", "n", F.inline(orders))
    fails, gone = F.expr("failed & bit <> 0"), F.expr("failed & before <> 0")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    by_step = steps.groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.expr("failed = bit")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("bad")).alias("toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley")
    return by_step.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                          "toxic_lost", shapley)
