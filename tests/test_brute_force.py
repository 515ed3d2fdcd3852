"""Queries without reference SQL, checked against brute force on the sf0.01 tables."""

import bisect
import datetime as dt
import os
from collections import defaultdict

import pytest

from spanline import jobs
from spanline.plans import analysis, publishing
from spanline.plans.daily import DailyRun
from spanline.plans.rules import Rules
from spanline.sources.tables import CrewTables

RULES = Rules(updated_at=dt.datetime(2026, 4, 15, 15))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_pilots_within_two_percent(spark, base):
    usable = jobs.usable_statuses(spark, base).collect()
    exact = defaultdict(set)
    for r in usable:
        day = r.begin_ts.date()
        while dt.datetime.combine(day, dt.time()) < r.end_ts:
            exact[day].add(r.empl_id)
            day += dt.timedelta(days=1)
    got = {r.day: r.approx_pilots for r in jobs.approx_distinct_pilots_per_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, pilots in exact.items():
        assert abs(got[day] - len(pilots)) <= 0.02 * len(pilots), day


def test_duration_quantiles_within_rank_tolerance(spark, base):
    durations = defaultdict(list)
    for r in jobs.usable_statuses(spark, base).collect():
        durations[r.atvy_stt_cd].append((r.end_ts - r.begin_ts).total_seconds() / 3600.0)
    rows = {r.atvy_stt_cd: r for r in jobs.approx_status_duration_quantiles(spark, base).collect()}
    assert set(rows) == set(durations)
    for code, values in durations.items():
        values.sort()
        n = len(values)
        assert rows[code].rows == n
        for q, got in ((0.5, rows[code].p50), (0.9, rows[code].p90), (0.99, rows[code].p99)):
            lo, hi = bisect.bisect_left(values, got - 1e-9), bisect.bisect_right(values, got + 1e-9)
            assert lo < hi, (code, q, got)  # the value is one of the durations
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1)), (code, q)


@pytest.fixture(scope="module")
def run(spark, base):
    return DailyRun(spark, CrewTables(spark, base), RULES)


def plus_minute_if_59(ts):
    return ts + dt.timedelta(minutes=1) if ts.minute == 59 else ts


def test_open_shift_candidates(spark, run):
    avail = run.availability_quota.collect()
    demand = [r for r in run.open_demand.collect() if r.rec_stt == "O" and r.sc_still_assigned == 0]
    expect = sorted((s.plt_sc_opn_tm_dbms_id, a.empl_id) for s in demand for a in avail
                    if (a.crew_bs_cd, a.crew_fleet_cd, a.crew_seat_cd) == (s.crew_bs_cd, s.crew_fleet_cd, s.crew_seat_cd)
                    and a.start_availability_ldttm <= s.sc_beg_dttm
                    and s.sc_end_dttm <= plus_minute_if_59(a.end_availability_ldttm))
    got = sorted((r.plt_sc_opn_tm_dbms_id, r.empl_id)
                 for r in analysis.open_shift_candidates(run.open_demand, run.availability_quota).collect())
    assert got == expect


def test_reserve_demand_balance(spark, run):
    avail = publishing.day_result(run, "availability")
    demand = publishing.day_result(run, "open_demand")
    reserves, shifts = defaultdict(set), defaultdict(int)
    for a in avail.collect():
        reserves[(a.crew_bs_cd, a.crew_fleet_cd, a.crew_seat_cd, a.availability_dt)].add(a.empl_id)
    for s in demand.collect():
        if s.rec_stt == "O" and s.sc_still_assigned == 0:
            shifts[(s.crew_bs_cd, s.crew_fleet_cd, s.crew_seat_cd, s.sc_beg_dttm.date())] += 1
    keys = set(reserves) | set(shifts)
    expect = sorted((k, len(reserves[k]), shifts[k]) for k in keys)
    got = sorted(((r.crew_bs_cd, r.crew_fleet_cd, r.crew_seat_cd, r.day), r.reserves, r.open_shifts)
                 for r in analysis.reserve_demand_balance(avail, demand).collect())
    assert got == expect


def test_preference_window_match(spark, run):
    windows = defaultdict(list)
    for a in run.availability_quota.collect():
        windows[a.empl_id].append((a.start_availability_ldttm, plus_minute_if_59(a.end_availability_ldttm)))
    expect = []
    for p in run.shift_preferences.collect():
        for wb, we in windows[p.empl_id]:
            overlap = max(0, (min(p.sc_end_ldttm, we) - max(p.sc_beg_ldttm, wb)).total_seconds() // 60)
            expect.append((p.empl_id, p.sc_beg_ldttm, wb, int(overlap), int(wb <= p.sc_beg_ldttm and p.sc_end_ldttm <= we)))
    got = [(r.empl_id, r.sc_beg_ldttm, r.window_begin, r.overlap_minutes, r.fits_window)
           for r in analysis.preference_window_match(run.shift_preferences, run.availability_quota).collect()]
    assert sorted(got) == sorted(expect)
