"""Open short-call shifts and available reserve pilots: awards in seniority order, and the best cover possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.periods import add_minutes
from spanline.plans.demand import OPEN_STATE

CATEGORY = ["crew_bs_cd", "crew_fleet_cd", "crew_seat_cd"]
SHIFT_COLUMNS = ["plt_sc_opn_tm_dbms_id", *CATEGORY, "sc_beg_dttm", "sc_end_dttm"]
TAKEN = "plt_sc_opn_tm_dbms_id long, taker string, snty int, rank int"


def _micros(column: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {column})")


def joined_categories(pilot_categories: DataFrame) -> DataFrame:
    """Give categories that share a pilot a common group, as one pilot's choice changes what is left in both.

    ``pilot_categories`` has ``empl_id`` and ``category``. Only distinct pairs of categories reach the
    driver; their number depends on bases, fleets and seats, not on pilots.
    """
    firsts = pilot_categories.groupBy("empl_id").agg(F.min("category").alias("first"))
    pairs = pilot_categories.join(firsts, "empl_id").select("first", "category").distinct().collect()
    group = {category: category for pair in pairs for category in pair}

    def root(category: str) -> str:
        while group[category] != category:
            category = group[category]
        return category

    for first, category in pairs:
        group[root(category)] = root(first)
    rows = [(category, root(category)) for category in group]
    return pilot_categories.sparkSession.createDataFrame(rows, "category string, group string")


def choose_in_turn(pilots: pd.DataFrame, shifts: pd.DataFrame) -> pd.DataFrame:
    """Let the pilots of one group take a shift each, the most senior first."""
    shifts = shifts.sort_values(["begin", "plt_sc_opn_tm_dbms_id"])
    ids, categories, begin, end = (shifts[c].to_numpy() for c in ("plt_sc_opn_tm_dbms_id", "category", "begin", "end"))
    free, taken = np.ones(len(shifts), bool), []
    for pilot in pilots.sort_values(["snty", "empl_id"], na_position="last").itertuples():
        if not free.any():
            break
        fits = np.zeros(len(shifts), bool)
        for category, earliest, latest in zip(pilot.categories, pilot.earliest, pilot.latest):
            fits |= (categories == category) & (begin >= earliest) & (end <= latest)
        fits = np.flatnonzero(fits & free)
        if len(fits) == 0:
            continue
        rank = np.full(len(fits), np.inf)
        for asked_begin, asked_end, wish in zip(pilot.asked_begin, pilot.asked_end, pilot.wishes):
            asked = (begin[fits] < asked_end) & (asked_begin < end[fits])
            rank[asked] = np.minimum(rank[asked], wish)
        best = int(np.argmin(rank))  # shifts are in order, so ties go to the earliest
        free[fits[best]] = False
        taken.append((ids[fits[best]], pilot.empl_id, None if pd.isna(pilot.snty) else int(pilot.snty),
                      None if np.isinf(rank[best]) else int(rank[best])))
    out = pd.DataFrame(taken, columns=["plt_sc_opn_tm_dbms_id", "taker", "snty", "rank"])
    return out.astype({"snty": "Int32", "rank": "Int32"})


def open_shifts(open_demand: DataFrame) -> DataFrame:
    """Shifts that are open and have no pilot."""
    return open_demand.where((F.col("rec_stt") == OPEN_STATE) & (F.col("sc_still_assigned") == 0)).select(*SHIFT_COLUMNS).distinct()


def shifts_and_windows(shifts: DataFrame, availability: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each shift's category, ``begin`` and ``end``, and the ``earliest`` and ``latest`` time of pilots who may serve a category."""
    category = F.when(F.greatest(*[F.col(c).isNull() for c in CATEGORY]), None).otherwise(F.concat_ws(" ", *CATEGORY))
    offered = shifts.select("plt_sc_opn_tm_dbms_id", category.alias("category"), _micros("sc_beg_dttm").alias("begin"), _micros("sc_end_dttm").alias("end"))
    windows = (availability.where("_30_168_violation = 0")
               .withColumn("until", add_minutes("end_availability_ldttm", 1))
               .select("empl_id", category.alias("category"), _micros("start_availability_ldttm").alias("earliest"), _micros("until").alias("latest"))
               .distinct().join(offered.select("category").distinct(), "category", "left_semi"))
    return offered, windows


def short_call_awards(open_demand: DataFrame, availability: DataFrame, requests: DataFrame, seniority: DataFrame) -> DataFrame:
    """Each open, unassigned shift with the pilot who takes it, or nulls when it stays uncovered.

    A shift fits a pilot who is available in its category for all of it without breaking the rest rule.
    Pilots choose in order of seniority number, those without one last. Each takes a fitting free shift:
    one that a request of the pilot overlaps, by the request's preference rank, else the earliest.

    Every choice depends on those before it, so the choices of one group of categories are made in one
    task. Groups without a common pilot are settled side by side, and only pilots and shifts are
    gathered there, never all that fit together.
    """
    shifts = open_shifts(open_demand)
    offered, windows = shifts_and_windows(shifts, availability)
    groups = F.broadcast(joined_categories(windows.select("empl_id", "category")))

    able = windows.join(groups, "category").groupBy("empl_id", "group").agg(
        F.collect_list(F.struct("category", "earliest", "latest")).alias("windows"))
    asked = requests.select("empl_id", _micros("sc_beg_ldttm").alias("begin"), _micros("sc_end_ldttm").alias("end"), "pfrn_nb").distinct()
    asked = asked.groupBy("empl_id").agg(F.collect_list(F.struct("begin", "end", "pfrn_nb")).alias("asked"))
    numbers = seniority.groupBy("empl_id").agg(F.min("empl_snty_nb").alias("snty"))
    none = F.array().cast("array<bigint>")
    pilots = able.join(asked, "empl_id", "left").join(numbers, "empl_id", "left").select(
        "group", "empl_id", "snty", F.col("windows.category").alias("categories"), "windows.earliest", "windows.latest",
        *[F.coalesce(F.col(f"asked.{c}").cast("array<bigint>"), none).alias(name)
          for c, name in (("begin", "asked_begin"), ("end", "asked_end"), ("pfrn_nb", "wishes"))])
    shared = offered.join(groups.withColumnRenamed("group", "shift_group"), "category")
    taken = pilots.groupBy("group").cogroup(shared.groupBy("shift_group")).applyInPandas(choose_in_turn, TAKEN)
    return shifts.join(taken, "plt_sc_opn_tm_dbms_id", "left").select(
        *SHIFT_COLUMNS, F.col("taker").alias("empl_id"), F.col("snty").alias("empl_snty_nb"), F.col("rank").alias("pfrn_nb"))


def cover_most(windows: pd.DataFrame, shifts: pd.DataFrame) -> pd.DataFrame:
    """Give as many shifts of one group as possible a pilot each.

    A shift whose fitting pilots are all taken may still be covered, if one of them can change to another
    shift, whose pilots may change in turn. The shortest such chain to a free pilot is followed. Pilots
    reached by a search that finds none can never be freed later, so no search visits them again.
    """
    names, pilots = np.unique(windows["empl_id"].to_numpy(str), return_inverse=True)
    earliest, latest = windows["earliest"].to_numpy(), windows["latest"].to_numpy()
    of_category = windows.reset_index(drop=True).groupby("category").indices
    shifts = shifts.sort_values(["begin", "plt_sc_opn_tm_dbms_id"])
    nobody = np.empty(0, np.int64)
    shift_of, pilot_of, stuck = np.full(len(names), -1), np.full(len(shifts), -1), np.zeros(len(names), bool)
    categories, begin, end = (shifts[c].to_numpy() for c in ("category", "begin", "end"))

    def fitting(shift: int) -> np.ndarray:
        rows = of_category.get(categories[shift], nobody)
        return np.unique(pilots[rows[(earliest[rows] <= begin[shift]) & (end[shift] <= latest[rows])]])

    for first in range(len(shifts)):
        seen, wanted_by, queue = stuck.copy(), np.full(len(names), -1), [first]
        for shift in queue:
            reached = fitting(shift)
            reached = reached[~seen[reached]]
            seen[reached], wanted_by[reached] = True, shift
            free = reached[shift_of[reached] < 0]
            if len(free):
                pilot = free[0]
                while pilot >= 0:
                    shift = wanted_by[pilot]
                    shift_of[pilot], pilot_of[shift], pilot = shift, pilot, pilot_of[shift]
                break
            queue.extend(shift_of[reached])
        else:
            stuck = seen
    return pd.DataFrame({"plt_sc_opn_tm_dbms_id": shifts["plt_sc_opn_tm_dbms_id"].to_numpy(),
                         "fitting": [len(fitting(shift)) for shift in range(len(shifts))],
                         "taker": [names[pilot] if pilot >= 0 else None for pilot in pilot_of]})


def short_call_best_cover(open_demand: DataFrame, availability: DataFrame) -> DataFrame:
    """Each open, unassigned shift with a pilot, chosen so that as many shifts as possible have one.

    Shifts and pilots fit as for the awards, and groups of categories are settled side by side in the
    same way. A shift without a pilot here is a real shortage, whatever the order of choice.
    """
    shifts = open_shifts(open_demand)
    offered, windows = shifts_and_windows(shifts, availability)
    groups = F.broadcast(joined_categories(windows.select("empl_id", "category")))
    shared = offered.join(groups.withColumnRenamed("group", "shift_group"), "category")
    covered = windows.join(groups, "category").groupBy("group").cogroup(shared.groupBy("shift_group")).applyInPandas(
        cover_most, "plt_sc_opn_tm_dbms_id long, fitting long, taker string")
    return shifts.join(covered, "plt_sc_opn_tm_dbms_id", "left").select(
        *SHIFT_COLUMNS, F.coalesce("fitting", F.lit(0)).cast("long").alias("fitting_pilots"), F.col("taker").alias("empl_id"))
