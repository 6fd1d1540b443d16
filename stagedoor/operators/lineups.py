"""Acts by stage and time: what is booked where, and which acts cannot take place as booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.codes import STAGE_SET, codes_of_set
from stagedoor.functions.time import minute_boundaries
from stagedoor.operators.keys import spread_left_join
from stagedoor.sources.tables import Tables

DAY_US = 86_400_000_000


def dated_acts(t: Tables) -> DataFrame:
    """Acts of one-day events with both times; one that ends earlier than it starts ends on the next day."""
    one_day = t.live_event.where(F.col("begin_date") == F.col("end_date")).select("event_id")
    start, end = F.col("perform_start_us"), F.col("perform_end_us")
    return t.performance.where(start.isNotNull() & end.isNotNull()).join(one_day, "event_id", "left_semi").select(
        "performance_id", "event_id", "stage_id", "performer_id", start.alias("begins"),
        F.when(end < start, end + DAY_US).otherwise(end).alias("ends"))


def lineup_clashes(t: Tables) -> DataFrame:
    """Acts that overlap others of their event on the same stage or with the same performer, and how many.

    Overlaps are counted without pairing acts. The acts that begin before this
    one ends, less those that end by its beginning, are those it overlaps, and
    running totals over the distinct times of a stage or performer give both.
    Acts without length overlap what is under way, but not each other.
    """
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("ref")) for kind in ("stage", "performer")]
    booked = dated_acts(t).select("performance_id", "event_id", "begins", "ends", F.explode(F.array(*kinds)).alias("_by"))
    booked = booked.select("performance_id", "event_id", "begins", "ends", "_by.*").where(F.col("ref").isNotNull())
    group, instant = ["event_id", "kind", "ref"], F.col("begins") == F.col("ends")
    moments = F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down"), instant.cast("int").alias("still")),
        F.struct(F.col("ends").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down"), F.lit(0).alias("still")))
    times = booked.select(*group, F.explode(moments).alias("_m")).groupBy(*group, F.col("_m.at").alias("at")).agg(
        *[F.sum(f"_m.{name}").alias(name) for name in ("up", "down", "still")])
    so_far = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = times.select(*group, "at", "still", (F.sum("up").over(so_far) - F.col("up")).alias("begun"),
                          F.sum("down").over(so_far).alias("over"))
    by_end, by_start = totals.select(*group, "at", "begun"), totals.select(*group, "at", "over", "still")
    met = spread_left_join(booked.withColumn("at", F.col("ends")), by_end, [*group, "at"], "performance_id")
    met = spread_left_join(met.withColumn("at", F.col("begins")), by_start, [*group, "at"], "performance_id")
    # A lasting act finds itself among the others; one without length is taken off with all that share its moment.
    clashes = F.col("begun") - F.col("over") + F.when(instant, F.col("still")).otherwise(-1)
    return met.groupBy("performance_id", "event_id").agg(
        *[F.sum(F.when(F.col("kind") == kind, clashes).otherwise(0)).alias(f"num_{kind}_clashes")
          for kind in ("stage", "performer")]
    ).where("num_stage_clashes + num_performer_clashes > 0")


def stage_lineup_minutes(t: Tables) -> DataFrame:
    """Every stage with its performances, their minutes, and the event that used it most."""
    per_event = t.performance.where(F.col("stage_id").isNotNull()).groupBy("stage_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(minute_boundaries("perform_start_us", "perform_end_us")).alias("minutes"))
    known = t.live_event.select("event_id", F.lit(True).alias("_known"))
    # The busiest event is the one with most performances, then the smallest id.
    busiest = F.max(F.when(F.col("_known"), F.struct(F.col("n"), (-F.col("event_id")).alias("minus_id"))))
    per_stage = per_event.join(known, "event_id", "left").groupBy("stage_id").agg(
        F.sum("n").alias("n"), F.sum("minutes").alias("total_minutes"), busiest.alias("_top"))
    return codes_of_set(t.code_value, STAGE_SET).withColumnRenamed("code_id", "stage_id").join(
        per_stage, "stage_id", "left").select(
        "stage_id", F.col("code_name").alias("stage_name"), F.coalesce("n", F.lit(0)).alias("num_performances"),
        "total_minutes", (-F.col("_top.minus_id")).alias("busiest_event_id"),
        F.col("_top.n").alias("busiest_event_performances"))


# Reference SQL: clashes by pairing the acts of an event.
LINEUP_CLASHES_SQL = f"""
WITH act AS (
  SELECT p.performance_id, p.event_id, p.stage_id, p.performer_id, p.perform_start_us AS b,
         p.perform_end_us + CASE WHEN p.perform_end_us < p.perform_start_us THEN {DAY_US} ELSE 0 END AS e
  FROM performance p JOIN live_event v ON v.event_id = p.event_id
  WHERE v.begin_date = v.end_date AND p.perform_start_us IS NOT NULL AND p.perform_end_us IS NOT NULL)
SELECT x.performance_id, x.event_id, count(*) FILTER (x.stage_id = y.stage_id) AS num_stage_clashes,
       count(*) FILTER (x.performer_id = y.performer_id) AS num_performer_clashes
FROM act x JOIN act y ON x.event_id = y.event_id AND x.performance_id <> y.performance_id AND x.b < y.e AND y.b < x.e
WHERE x.stage_id = y.stage_id OR x.performer_id = y.performer_id
GROUP BY x.performance_id, x.event_id"""

STAGE_LINEUP_MINUTES_SQL = """
WITH act AS (SELECT *, CAST(floor(perform_end_us / 60000000) - floor(perform_start_us / 60000000) AS BIGINT) AS minutes
             FROM performance),
busy AS (SELECT stage_id, event_id, count(*) AS n,
                row_number() OVER (PARTITION BY stage_id ORDER BY count(*) DESC, event_id) AS place
         FROM act WHERE event_id IN (SELECT event_id FROM live_event) GROUP BY stage_id, event_id)
SELECT c.code_id AS stage_id, c.code_name AS stage_name,
       (SELECT count(*) FROM act a WHERE a.stage_id = c.code_id) AS num_performances,
       (SELECT CAST(sum(minutes) AS BIGINT) FROM act a WHERE a.stage_id = c.code_id) AS total_minutes,
       b.event_id AS busiest_event_id, b.n AS busiest_event_performances
FROM code_value c LEFT JOIN busy b ON b.stage_id = c.code_id AND b.place = 1
WHERE c.code_set = 'stage'"""
