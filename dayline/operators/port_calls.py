"""Port calls: an arrival of a vessel at a terminal and the departure that ends it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayline.functions.events import TIME_COLUMNS, first_non_null, is_arrival, is_departure
from dayline.functions.parse import parse_event_time

CALL = ["vessel_id", "terminal"]


def _hours_between(start: str, end: str) -> Column:
    """Hours between two wall-clock times, whatever the session's time zone."""
    seconds = F.datediff(end, start) * 86400 + (F.hour(end) - F.hour(start)) * 3600 \
        + (F.minute(end) - F.minute(start)) * 60 + (F.second(end) - F.second(start))
    return seconds / F.lit(3600.0)


def port_calls(events: DataFrame) -> DataFrame:
    """``(vessel_id, terminal, arrived, departed, hours)``, one row per departure with an arrival.

    A call starts with the first arrival since the departure before, one at
    that very time included. Arrivals that no departure follows, and
    departures without an arrival, give no row; repeated events count once.
    Rows without a vessel, terminal or valid time are left out.
    """
    times = (events.select(*CALL, parse_event_time(first_non_null(events, TIME_COLUMNS)).alias("at"),
                           is_departure("event_type").alias("left"), is_arrival("event_type").alias("came"))
                   .where("vessel_id IS NOT NULL AND terminal IS NOT NULL AND at IS NOT NULL AND (left OR came)")
                   .repartition(*CALL)  # the one shuffle: all steps below work within a vessel's calls at a terminal
                   .groupBy(*CALL, "at").agg(F.max("left").alias("left"), F.max("came").alias("came")))
    # the departures up to a time number the calls: one at that time ends its call, an arrival opens the next
    ended = F.count_if("left").over(Window.partitionBy(*CALL).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    none = F.lit(None).cast("timestamp_ntz")
    ends = F.when(F.col("left"), F.struct(F.col("n").alias("call"), none.alias("arrived"), F.col("at").alias("departed")))
    starts = F.when(F.col("came"), F.struct((F.col("n") + 1).alias("call"), F.col("at").alias("arrived"),
                                            none.alias("departed")))
    calls = (times.withColumn("n", ended).select(*CALL, F.explode(F.array_compact(F.array(ends, starts))).alias("e"))
                  .groupBy(*CALL, "e.call").agg(F.min("e.arrived").alias("arrived"), F.max("e.departed").alias("departed")))
    return (calls.where("arrived IS NOT NULL AND departed IS NOT NULL")
                 .select(*CALL, "arrived", "departed", _hours_between("arrived", "departed").alias("hours")))


def _seconds_into(day: Column, time: str) -> Column:
    """Whole seconds from the start of ``day`` to ``time``, at most a day."""
    seconds = F.datediff(time, day) * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.least(seconds, F.lit(86400)).cast("bigint")


def port_load(calls: DataFrame) -> DataFrame:
    """``(terminal, date, vessels, peak, vessel_hours)`` for every day from a terminal's first arrival to its last departure.

    ``calls`` are as :func:`port_calls` returns them: those of one vessel at one
    terminal do not overlap. ``peak`` is the largest number of vessels in port at one
    moment; one that leaves as another arrives does not overlap with it. Days without a vessel hold 0.

    A call gives two rows however long it lasts, its start and its end. Sums of them
    tell who is in port on the days between.
    """
    day = ["terminal", "date"]
    first, last = F.to_date("arrived"), F.to_date(F.col("departed") - F.expr("INTERVAL 1 SECOND"))  # midnight ends the day before
    # a vessel that comes back on the day it left is still one vessel
    again = F.coalesce(F.lag(last).over(Window.partitionBy(*CALL).orderBy("arrived")) >= first, F.lit(False))

    def change(date: Column, at: str, step: int, again: Column) -> Column:
        return F.struct(date.alias("date"), F.col(at).alias("at"), F.lit(step).alias("step"), again.alias("again"),
                        (step * (86400 - _seconds_into(date, at))).alias("seconds"), F.to_date(at).alias("until"))

    changes = calls.withColumn("again", again.cast("int")).select("terminal", F.explode(F.array(
        change(first, "arrived", 1, F.col("again")), change(last, "departed", -1, F.lit(0)))).alias("e"))
    # the default frame holds all changes of one moment
    present = F.sum("step").over(Window.partitionBy(*day).orderBy("at"))
    days = (changes.select("terminal", "e.*").withColumn("present", present).groupBy(*day)
                   .agg(F.sum("step").alias("step"), F.max("present").alias("most"), F.sum("seconds").alias("seconds"),
                        (F.count_if(F.col("step") > 0) - F.sum("again")).alias("came"), F.max("until").alias("until")))
    by_date = Window.partitionBy("terminal").orderBy("date")
    after = F.sum("step").over(by_date)
    days = days.select(*day, "most", "seconds", "came", after.alias("after"), (after - F.col("step")).alias("before"),
                       F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), "until").alias("until"))
    # until the next change every day is like the evening before
    spans = days.withColumn("_day", F.explode(F.sequence("date", F.greatest("date", "until"))))
    changed = F.col("_day") == F.col("date")
    return spans.select("terminal", F.col("_day").alias("date"),
                        F.when(changed, F.col("before") + F.col("came")).otherwise(F.col("after")).cast("bigint").alias("vessels"),
                        F.when(changed, F.col("before") + F.greatest("most", F.lit(0))).otherwise(F.col("after")).cast("bigint").alias("peak"),
                        (F.when(changed, F.col("before") * 86400 + F.col("seconds")).otherwise(F.col("after") * 86400) / F.lit(3600.0)).alias("vessel_hours"))
