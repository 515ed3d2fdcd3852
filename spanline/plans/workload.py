"""How much duty pilots have within any seven days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.periods import add_hours, seconds_between
from spanline.operators.intervals import coalesce_periods
from spanline.plans.rules import Rules
from spanline.plans.trips import DUTY_PERIODS_SQL

WINDOW_HOURS = 168


def peak_duty_load(duty_periods: DataFrame, rules: Rules) -> DataFrame:
    """Per pilot, the most duty time within 168 consecutive hours, and the earliest end of such a stretch.

    The load of a moving stretch stops rising only where a duty ends, or where the stretch begins to
    lose one, 168 hours after that duty's begin. So two stretches per duty are enough. Duty time up to
    an instant is a running sum, looked up at both ends of each stretch in one ordered pass.

    Duties are merged before, so a pilot has no more of them than fit into the calendar, and one
    pilot's pass stays small however many rows the pilot has.
    """
    duties = coalesce_periods(duty_periods, ["empl_id"], **rules.scan)
    no_time = F.lit(None).cast("timestamp_ntz")
    begun = duties.select("empl_id", F.col("begin_ts").alias("at"), seconds_between("begin_ts", "end_ts").alias("seconds"),
                          "end_ts", no_time.alias("peak_end_ts"), F.lit(0).alias("sign"))
    stretches = duties.select("empl_id", F.explode(F.array("end_ts", add_hours("begin_ts", WINDOW_HOURS))).alias("peak_end_ts")).distinct()
    looked_up = stretches.select("empl_id", F.explode(F.array(
        F.struct(F.col("peak_end_ts").alias("at"), F.lit(1).alias("sign")),
        F.struct(add_hours("peak_end_ts", -WINDOW_HOURS).alias("at"), F.lit(-1).alias("sign")))).alias("edge"), "peak_end_ts")
    looked_up = looked_up.select("empl_id", "edge.at", F.lit(0).cast("long").alias("seconds"), no_time.alias("end_ts"), "peak_end_ts", "edge.sign")
    so_far = Window.partitionBy("empl_id").orderBy("at", "sign").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unfinished = F.greatest(seconds_between("at", F.max("end_ts").over(so_far)), F.lit(0))
    done = F.sum("seconds").over(so_far) - F.coalesce(unfinished, F.lit(0))
    loads = (begun.unionByName(looked_up).withColumn("done", done).where("peak_end_ts is not null")
             .groupBy("empl_id", "peak_end_ts").agg(F.sum(F.col("sign") * F.col("done")).alias("load")))
    peak = F.min(F.struct((-F.col("load")).alias("less"), "peak_end_ts")).alias("peak")
    return loads.groupBy("empl_id").agg(peak).select("empl_id", (F.col("peak.less") / F.lit(-3600.0)).alias("peak_hours"), "peak.peak_end_ts")


# Reference SQL (DuckDB) for the default run date: every stretch is compared with every duty of the pilot.
PEAK_DUTY_LOAD_SQL = f"""
WITH duty AS (SELECT DISTINCT empl_id, begin_ts AS b, end_ts AS e FROM ({DUTY_PERIODS_SQL})),
head AS (SELECT *, CASE WHEN b > max(e) OVER (PARTITION BY empl_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 1 ELSE 0 END AS new FROM duty),
part AS (SELECT *, sum(new) OVER (PARTITION BY empl_id ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS k FROM head),
merged AS (SELECT empl_id, min(b) AS b, max(e) AS e FROM part GROUP BY empl_id, k),
stretch AS (SELECT empl_id, e AS t FROM merged UNION SELECT empl_id, b + INTERVAL {WINDOW_HOURS} HOUR FROM merged),
load AS (
  SELECT s.empl_id, s.t, sum(greatest(0, date_diff('second', greatest(m.b, s.t - INTERVAL {WINDOW_HOURS} HOUR), least(m.e, s.t)))) AS seconds
  FROM stretch s JOIN merged m ON s.empl_id = m.empl_id GROUP BY ALL)
SELECT empl_id, max(seconds) / 3600.0 AS peak_hours, arg_min(t, (-seconds, t)) AS peak_end_ts FROM load GROUP BY empl_id
"""
