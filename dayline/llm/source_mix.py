"""Interleaving sources so that any stretch of the result has the target mixture.

Proportional-fair (Pfair) scheduling treats each source as a task that should
receive a fixed share of all slots, one block of documents per slot. Block k of
a source with share w may not run before slot floor(k / w) and must have run by
slot ceil((k + 1) / w). Always taking the released block with the earliest
deadline meets every deadline, so no source is ever a whole block ahead of its
share or behind it. Weights are whole parts, so all sources stand at their exact
shares after as many slots as there are parts, and the schedule starts again.
One period's schedule therefore serves tables of any size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayline.llm.scratch import stored


def whole_parts(weights: Sequence[float], most: int = 100_000) -> list[int]:
    """The weights as whole numbers in the same ratio.

    Weights that would need more than ``most`` parts in all are rounded to about
    that many, each at least 1.
    """
    exact = [Fraction(str(float(w))) for w in weights]
    unit = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    shared, total = math.gcd(*parts), sum(parts)
    if total // shared <= most:
        return [p // shared for p in parts]
    return [max(1, round(Fraction(p * most, total))) for p in parts]


def schedule(parts: list[int]) -> list[tuple[int, int, int]]:
    """One period: (source, its block within the period, slot), earliest deadline first."""
    slots = sum(parts)
    released: dict[int, list[tuple[int, int]]] = {}
    released[0] = [(source, 0) for source in range(len(parts))]
    ready: list[tuple[int, int, int]] = []
    plan = []
    for slot in range(slots):
        for source, block in released.pop(slot, ()):
            heapq.heappush(ready, (-(-(block + 1) * slots // parts[source]), source, block))
        _, source, block = heapq.heappop(ready)
        plan.append((source, block, slot))
        if block + 1 < parts[source]:
            release = max(slot + 1, (block + 1) * slots // parts[source])
            released.setdefault(release, []).append((source, block + 1))
    return plan


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = 32,
                flatten: float = 0.5, most_parts: int = 100_000) -> DataFrame:
    """``documents`` in mixed order, with ``slot`` (which block) and ``place`` (row in it, from 0).

    ``weights`` gives target weights by ``source``; a source that it lacks takes
    the smallest weight given. Without ``weights`` a source weighs its number of
    rows to the power ``flatten``, which favours small sources. A null source is
    one of its own. Every row stays, repeated ones too. However many rows there
    are, each source holds to its weight by less than one block of ``block_rows``
    rows until a source is used up. The others then go on in their order, and the
    slots of the one used up stay empty. Weights whose ratio needs more than
    ``most_parts`` whole parts are rounded to that many, and the mixture holds to
    the rounded ones. Within a source the order is by a hash of ``doc_id``.
    Columns named slot or place are replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("slot", "place")
    counts = stored(rows.groupBy("source").agg(F.count("*").alias("n")), "sources").orderBy("source").collect()
    if not counts:
        return rows.withColumns({"slot": F.lit(0).cast("long"), "place": F.lit(0)})
    least = min((w for w in (weights or {}).values() if w > 0), default=1.0)
    shares = [max(weights.get(c.source, least), least * 1e-6) if weights else c.n ** flatten for c in counts]
    parts = whole_parts(shares, most_parts)
    sources = spark.createDataFrame([(c.source, i, parts[i]) for i, c in enumerate(counts)], "__name string, __group int, __parts int")
    plan = spark.createDataFrame(schedule(parts), "__group int, __turn int, __at int")

    # number the rows of a source within small buckets first, then add the rows of the buckets before
    buckets = sum(c.n for c in counts) // 2000 + 1
    dealt = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("__name")))
             .withColumn("__hash", F.xxhash64("doc_id")).withColumn("__bucket", F.pmod("__hash", F.lit(buckets))))
    before = Window.partitionBy("__group").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("__group", "__parts", "__bucket").agg(F.count("*").alias("__n"))
               .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))))
    # a source's slots ascend with its blocks; the plan has one row for each part
    blocks = offsets.withColumn("__block", F.explode(F.expr(f"sequence(__before div {block_rows}, (__before + __n - 1) div {block_rows})")))
    spans = stored(blocks.withColumn("__turn", F.expr("cast(__block % __parts as int)"))
                   .join(F.broadcast(plan), ["__group", "__turn"])
                   .withColumn("__slot", F.expr(f"(__block div __parts) * {sum(parts)}L + __at"))
                   .groupBy("__group", "__bucket", "__before").agg(F.array_sort(F.collect_list("__slot")).alias("__slots")), "offsets")
    within = Window.partitionBy("__group", "__bucket").orderBy("__hash", "doc_id")
    numbered = (dealt.withColumn("__row", F.row_number().over(within)).join(spans, ["__group", "__bucket"])
                .withColumn("__row", F.col("__before") + F.col("__row") - 1))
    return (numbered.select(*rows.columns, F.expr(f"__slots[cast(__row div {block_rows} - __before div {block_rows} as int)]").alias("slot"),
                            F.expr(f"cast(__row % {block_rows} as int)").alias("place"))
            .orderBy("slot", "place"))
