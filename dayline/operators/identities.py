"""One identity for each vessel, from events that name it by different ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.functions.events import ID_COLUMNS


def smallest_linked(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, root)`` for each end of ``links (a, b)``: the smallest node that links lead to.

    Each pass gives every node the smallest root among its neighbours, then that
    root's own root, so long chains shrink by half. ``store`` writes a table and
    reads it back; each pass's roots go through it.
    """
    pairs = store(links.select(F.col("a").alias("node"), F.col("b").alias("near"))
                       .union(links.select("b", "a")).distinct())
    roots = store(pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("root")))
    while True:
        heard = pairs.join(roots.withColumnsRenamed({"node": "near", "root": "heard"}), "near").groupBy("node").agg(F.min("heard").alias("heard"))
        joined = store(roots.join(heard, "node").select("node", "root", F.least("root", "heard").alias("next")))
        above = joined.select(F.col("node").alias("next"), F.col("next").alias("above"))
        moved = store(joined.join(above, "next").select("node", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved")))
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def vessel_groups(events: DataFrame, store: Callable[[DataFrame], DataFrame], id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """``(kind, id, vessel, n_ids, n_rows)``, one row per id in ``id_columns``.

    Ids in one row belong to one vessel, and so do ids linked over other rows.
    Equal text in two columns is two ids. Text without a letter or a digit from 1
    to 9 stands for a missing id. ``vessel`` is the group's id of the first
    column that it has, the smallest one, as ``column:id``; ``n_rows`` counts the
    rows that carry the id.
    """
    # the column's place leads, so nodes compare by column first
    nodes = [F.when(F.col(c).rlike(r"[\p{L}1-9]"), F.concat(F.lit(f"{i}:"), F.col(c))) for i, c in enumerate(id_columns)]
    rows = store(events.groupBy(*id_columns).count().select(F.array_compact(F.array(*nodes)).alias("ids"), F.col("count").alias("n")))
    counts = rows.select(F.explode("ids").alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n_rows"))
    links = rows.where(F.size("ids") > 1).select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, len(id_columns))).alias("b"))
    named = store(counts.join(smallest_linked(links, store), "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = named.groupBy("root").agg(F.count(F.lit(1)).alias("n_ids"))

    def kind(node: str):
        return F.element_at(F.array(*map(F.lit, id_columns)), F.substring_index(node, ":", 1).cast("int") + 1)

    def text(node: str):
        return F.expr(f"substring({node}, instr({node}, ':') + 1)")

    return named.join(sizes, "root").select(kind("node").alias("kind"), text("node").alias("id"),
                                            F.concat_ws(":", kind("root"), text("root")).alias("vessel"), "n_ids", "n_rows")
