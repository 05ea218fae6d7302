"""Terminal outages: unbroken runs of notice days and the feedgas lost in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def outage_runs(notices: DataFrame) -> DataFrame:
    """``(terminal, date, started)``: each outage day and the first day of its unbroken run.

    A day is out if any of its notices has a flag or percentage above 0.
    """
    out = (F.col("outage_flag") > 0) | ((F.col("outage_pct") > 0) & ~F.isnan("outage_pct"))
    days = notices.where(out & F.col("date").isNotNull()).select("terminal", "date").distinct()
    # within a run, the day less its number stays the same
    calendar = Window.partitionBy("terminal").orderBy("date")
    run = Window.partitionBy("terminal", "_run")
    return (days.withColumn("_run", F.date_sub("date", F.row_number().over(calendar)))
                .withColumn("started", F.min("date").over(run)).drop("_run"))


def outage_losses(notices: DataFrame, feedgas: DataFrame, base_days: int = 30) -> DataFrame:
    """One row per outage: its length and how far ``feedgas_bcf_d`` fell below its level before.

    The level before is the mean of the ``base_days`` calendar days before the
    outage, without days of earlier outages. Days without a value are skipped.
    Without a level, or a value during the outage, the loss is null.
    """
    days = outage_runs(notices)
    outages = days.groupBy("terminal", "started").agg(F.max("date").alias("ended"), F.count(F.lit(1)).alias("n_days"))
    flow = feedgas.where("feedgas_bcf_d IS NOT NULL").select("terminal", "date", "feedgas_bcf_d")
    during = (days.join(flow, ["terminal", "date"]).groupBy("terminal", "started")
                  .agg(F.count(F.lit(1)).alias("n_measured"), F.sum("feedgas_bcf_d").alias("_flowed")))
    before = F.explode(F.sequence(F.date_sub("started", base_days), F.date_sub("started", 1))).alias("date")
    level = (outages.select("terminal", "started", before)
                    .join(flow.join(days, ["terminal", "date"], "left_anti"), ["terminal", "date"])
                    .groupBy("terminal", "started").agg(F.avg("feedgas_bcf_d").alias("base_bcf_d")))
    return (outages.join(level, ["terminal", "started"], "left").join(during, ["terminal", "started"], "left")
                   .select("terminal", "started", "ended", "n_days", "base_bcf_d",
                           F.coalesce("n_measured", F.lit(0)).cast("bigint").alias("n_measured"),
                           (F.col("base_bcf_d") * F.col("n_measured") - F.col("_flowed")).alias("lost_bcf")))
