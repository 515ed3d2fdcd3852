"""Planning windows and reasons against plain loops over made-up schedules."""

import datetime as dt
import os
import random

import pytest

from spanline import jobs
from spanline.plans import outlook
from spanline.plans.daily import CROWDED_ROWS
from spanline.plans.rules import Rules

RULES = Rules(updated_at=Rules().as_of)
START = dt.datetime(2026, 4, 14)
OFFSETS = {"ATL": -4, "MSP": -5, "sea": -7}
PROTECTED = "base string, fleet string, seat string, empl_id string, atvy_stt_cd string, begin_ts timestamp_ntz, end_ts timestamp_ntz"


def h(hours):
    return START + dt.timedelta(hours=hours)


def merged(periods):
    out = []
    for begin, end in sorted(periods):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def plain_windows(items, covers):
    out = set()
    for pilot in {item[3] for item in items}:
        own = [item for item in items if item[3] == pilot]
        categories, rests = {item[:3] for item in own}, merged(cover[1:] for cover in covers if cover[0] == pilot)
        free = set()
        for category in categories:
            busy = merged(item[5:] for item in own if item[:3] == category and item[4] != "LC")
            free |= {(a[1], b[0]) for a, b in zip(busy, busy[1:])}
        for category in categories:
            for begin, end in merged(item[5:] for item in own if item[:3] == category and item[4] == "LC"):
                for gap_begin, gap_end in free:
                    a, b = max(begin, gap_begin), min(end, gap_end)
                    if a < b and category[0] in OFFSETS:
                        kept = any(x < gap_end and gap_begin < y and y >= b for x, y in rests)
                        offset = OFFSETS[category[0]]
                        out.add((*category, pilot, h(a), h(b), h(a + offset), h(b + offset), int(not kept)))
    return out


def test_windows(spark):
    draw, items, covers = random.Random(6), [], []
    for pilot in range(40):
        for category in draw.sample([("ATL", "320", "CA"), ("MSP", "738", "FO"), ("sea", "738", "FO"), ("XXX", "1", "CA")], draw.choice([1, 1, 2])):
            for _ in range(draw.randint(1, 9)):
                begin = draw.randint(0, 200)
                items.append((*category, str(pilot), draw.choice(["LC", "LC", "VAC", "SC"]), begin, begin + draw.randint(1, 60)))
        for _ in range(draw.randint(0, 3)):
            begin = draw.randint(0, 200)
            covers.append((str(pilot), begin, begin + draw.randint(1, 80)))
    protected = spark.createDataFrame([(*item[:5], h(item[5]), h(item[6])) for item in items + items[:9]], PROTECTED)
    rests = spark.createDataFrame([(p, h(b), h(e)) for p, b, e in covers] + [("0", None, None)],
                                  "empl_id string, cover_begin_ts timestamp_ntz, cover_end_ts timestamp_ntz")
    got = outlook.assignable_windows(spark, protected, rests, RULES).collect()
    assert {tuple(row) for row in got} == plain_windows(items, covers)
    assert len(got) == len({tuple(row) for row in got})


def test_available_pilots_are_those_of_the_list(spark, data_dir):
    run = jobs.daily(spark, os.path.join(data_dir, "odd"))
    windows = outlook.assignable_windows(spark, run.protected_periods, run.prospective_rest, RULES)
    rows = outlook.availability_reasons(spark, run.full_schedule, run.protected_periods, windows, run.reserve_availability, run.t.employee, RULES).collect()
    available = {row.empl_id for row in run.reserve_availability.select("empl_id").collect()}
    assert {row.empl_id for row in rows if row.reason == "available"} == available
    assert len({row.empl_id for row in rows}) == len(rows) and {row.reason for row in rows} <= set(outlook.REASONS)
    assert all(row.blocked_by == sorted(set(row.blocked_by)) and "LC" not in row.blocked_by for row in rows)


def test_reasons(spark):
    """One pilot for each reason that a single missing fact gives."""
    begin = RULES.horizon
    hours = lambda n: begin + dt.timedelta(hours=n)
    pilots = {"a": "available", "b": "no_employee", "c": "unknown_base", "d": "no_window", "e": "too_short", "f": "rest_rule"}
    schedule = [("XXX" if p == "c" else "ATL", "320", "CA", p, "LC", hours(-5), hours(40)) for p in pilots]
    schedule += [("ATL", "320", "CA", "z", "LC", hours(24), hours(40)), ("ATL", "320", "CA", "e", "VAC", hours(17), hours(30)),
                 ("ATL", "320", "CA", "e", "SC", hours(24), hours(30))]
    windows = [("ATL", "320", "CA", p, hours(0), hours(n), hours(-4), hours(n - 4), 0) for p, n in (("b", 30), ("e", 17), ("f", 30))]
    got = outlook.availability_reasons(
        spark, spark.createDataFrame(schedule, PROTECTED), spark.createDataFrame(schedule, PROTECTED),
        spark.createDataFrame(windows, "base string, fleet string, seat string, empl_id string, begin_ts timestamp_ntz, end_ts timestamp_ntz, "
                                       "begin_ldttm timestamp_ntz, end_ldttm timestamp_ntz, violation_30_168 int"),
        spark.createDataFrame([("a",)], "empl_id string"), spark.createDataFrame([(p,) for p in "acdef"], "empl_id string"), RULES).collect()
    assert {row.empl_id: row.reason for row in got} == pilots
    assert {row.empl_id: row.blocked_by for row in got}["e"] == ["VAC"]


@pytest.mark.parametrize("job", [jobs.assignable_windows, jobs.reserve_availability_reasons])
def test_only_crowded_pilots_are_split_by_day(spark, data_dir, monkeypatch, job):
    """The windows are found in stored stages, so ordinary pilots' timelines are scanned in one piece."""
    scans, find = [], outlook.assignable_windows

    def watched(spark, protected, rests, rules):
        scans.append(rules.scan)
        return find(spark, protected, rests, rules)

    monkeypatch.setattr(outlook, "assignable_windows", watched)
    job(spark, os.path.join(data_dir, "sf0.001"))
    assert scans == [{"split_days": 1, "crowded_rows": CROWDED_ROWS}]
