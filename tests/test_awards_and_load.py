"""Shift awards against a plain loop, and duty loads against every stretch (all rows made up)."""

import datetime as dt
import random

import pytest

from spanline.plans.awards import short_call_awards
from spanline.plans.rules import Rules
from spanline.plans.workload import peak_duty_load

START = dt.datetime(2026, 4, 16)
CATEGORIES = [("ATL", "320", "CA"), ("ATL", "320", "FO"), ("MSP", "738", "CA"), ("SEA", "738", "FO"), (None, None, None)]
CATEGORY = "crew_bs_cd string, crew_fleet_cd string, crew_seat_cd string"


def h(hours):
    return START + dt.timedelta(hours=hours)


def plain_awards(shifts, windows, requests, numbers):
    free, taken = {s[0]: s for s in shifts if s[6] == "O" and s[7] == 0}, {}
    out = dict.fromkeys(free, (None, None, None))
    for pilot in sorted({w[0] for w in windows}, key=lambda p: (min(numbers.get(p, [10**9])), p)):
        best = None
        for name, *category, begin, end, _, _ in free.values():
            if name in taken or None in category or not any(
                    w[0] == pilot and list(w[1:4]) == category and w[4] <= begin and end <= w[5] + dt.timedelta(minutes=1) and w[6] == 0
                    for w in windows):
                continue
            rank = min([r[3] for r in requests if r[0] == pilot and r[1] < end and begin < r[2]], default=10**9)
            best = min(best or (rank, begin, name), (rank, begin, name))
        if best:
            taken[best[2]] = pilot
            out[best[2]] = (pilot, min(numbers[pilot]) if pilot in numbers else None, best[0] if best[0] < 10**9 else None)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_awards(spark, seed):
    draw = random.Random(seed)
    shifts = []
    for name in range(40):
        begin = draw.randint(0, 20)
        shifts.append((name, *draw.choice(CATEGORIES), h(begin), h(begin + draw.randint(1, 8)), draw.choice("OOOA"), draw.choice([0, 0, 0, 1])))
    windows, numbers, requests = [], {}, []
    for k in range(30):
        pilot = f"p{k:02}"
        for category in draw.sample(CATEGORIES[:4], draw.choice([1, 1, 1, 2])):
            begin = draw.randint(-2, 12)
            windows.append((pilot, *category, h(begin), h(begin + draw.randint(6, 18)) - dt.timedelta(minutes=draw.choice([0, 1])), draw.choice([0, 0, 0, 1])))
        if k % 7:
            numbers[pilot] = [draw.randint(1, 20) for _ in range(draw.randint(1, 2))]
        for _ in range(draw.choice([0, 1, 3])):
            begin = draw.randint(0, 20)
            requests.append((pilot, h(begin), h(begin + draw.randint(1, 6)), draw.randint(1, 4)))
    got = short_call_awards(
        spark.createDataFrame(shifts + shifts[:3], f"plt_sc_opn_tm_dbms_id long, {CATEGORY}, sc_beg_dttm timestamp_ntz, sc_end_dttm timestamp_ntz, "
                                                   "rec_stt string, sc_still_assigned int"),
        spark.createDataFrame(windows + windows[:3], f"empl_id string, {CATEGORY}, start_availability_ldttm timestamp_ntz, "
                                                     "end_availability_ldttm timestamp_ntz, _30_168_violation int"),
        spark.createDataFrame(requests, "empl_id string, sc_beg_ldttm timestamp_ntz, sc_end_ldttm timestamp_ntz, pfrn_nb int"),
        spark.createDataFrame([(p, n) for p, several in numbers.items() for n in several], "empl_id string, empl_snty_nb int")).collect()
    expected = plain_awards(shifts, windows, requests, numbers)
    assert {r.plt_sc_opn_tm_dbms_id: (r.empl_id, r.empl_snty_nb, r.pfrn_nb) for r in got} == expected
    assert len(got) == len(expected) and any(taker for taker, _, _ in expected.values())


def loads(spark, rows):
    df = spark.createDataFrame([(p, h(b), h(e)) for p, b, e in rows], "empl_id string, begin_ts timestamp_ntz, end_ts timestamp_ntz")
    return {r.empl_id: (r.peak_hours, r.peak_end_ts) for r in peak_duty_load(df, Rules()).collect()}


def test_load_peaks_while_a_duty_still_runs(spark):
    assert loads(spark, [("a", 0, 10), ("a", 165, 172)]) == {"a": (13.0, h(168))}


def test_loads_match_every_hour(spark):
    draw, rows = random.Random(1), []
    for pilot in range(25):
        for _ in range(draw.randint(1, 25)):
            begin = draw.randint(0, 500)
            rows.append((str(pilot), begin, begin + draw.choice([1, 5, 12, 30, 200])))
    got = loads(spark, rows + rows[:20])
    for pilot in {row[0] for row in rows}:
        busy = {hour for p, b, e in rows if p == pilot for hour in range(b, e)}
        load = {t: sum(t - 168 <= hour < t for hour in busy) for t in range(0, 900)}
        peak = max(load.values())
        assert got[pilot] == (float(peak), h(min(t for t in load if load[t] == peak))), pilot
