"""Hand-worked availability cases: run date 2024-01-15, T = 16:00 UTC, horizon
2024-01-16 10:00 UTC, target day 2024-01-16. The base case is one pilot with a rest
(XX) before and after a reserve (LC) block."""

import datetime as dt

import pytest

from spanline import jobs
from spanline.plans.rules import Rules
from tests.builders import BID_PERIODS, STATUS_CODES, category, employee, status, ts

RULES = Rules(run_date=dt.date(2024, 1, 15), updated_at=dt.datetime(2024, 1, 15, 16))
PILOT = "0000000001"


def base_statuses(lc_end="2024-01-19 04:59:00", first_created=None, second=True, offset=-5):
    first = status(1, PILOT, 3, "2024-01-12 05:00:00", "2024-01-14 04:59:00", offset_hours=offset,
                   **({"created": ts(first_created)} if first_created else {}))
    rows = [first, status(2, PILOT, 1, "2024-01-14 05:00:00", lc_end, offset_hours=offset)]
    if second:
        rows.append(status(3, PILOT, 3, "2024-01-19 05:00:00", "2024-01-21 04:59:00", offset_hours=offset))
    return rows


CASES = {
    "base": (dict(), "ATL", ("2024-01-16 05:00:00", "2024-01-18 23:59:00", 3, 0)),
    "late_first_rest": (dict(first_created="2024-01-13 00:00:00"), "ATL",
                        ("2024-01-16 05:00:00", "2024-01-18 23:59:00", 3, 1)),
    "lax": (dict(offset=-8), "LAX", ("2024-01-16 02:00:00", "2024-01-18 20:59:00", 2, 0)),
    "eighteen_hours": (dict(lc_end="2024-01-17 03:59:00"), "ATL",
                       ("2024-01-16 05:00:00", "2024-01-16 22:59:00", 1, 0)),
    "seventeen_hours": (dict(lc_end="2024-01-17 02:59:00"), "ATL", None),
    "no_second_rest": (dict(second=False), "ATL", None),
    "unknown_base": (dict(), "XYZ", None),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_availability_case(spark, table_dir, case):
    kwargs, base, expected = CASES[case]
    folder = table_dir(crew_status=base_statuses(**kwargs), status_code=STATUS_CODES,
                       pilot_category=[category(PILOT, f"{base}320CA")], bid_period=BID_PERIODS,
                       employee=[employee(PILOT)])
    rows = jobs.reserve_availability(spark, folder, RULES).collect()
    if expected is None:
        assert rows == []
        return
    assert len(rows) == 1
    row = rows[0]
    start, end, length, violation = expected
    assert row.start_availability_ldttm == ts(start)
    assert row.end_availability_ldttm == ts(end)
    assert row.availability_length == length
    assert row._30_168_violation == violation
    assert row.availability_dt == dt.date(2024, 1, 16)
    assert row.crew_bs_cd == base and row.crew_seat_cd == "CA" and row.crew_bid_perd_cd == "BP2401"


def test_cover_window_of_base_case(spark, table_dir):
    folder = table_dir(crew_status=base_statuses(), status_code=STATUS_CODES,
                       pilot_category=[category(PILOT, "ATL320CA")], bid_period=BID_PERIODS,
                       employee=[employee(PILOT)])
    rests = jobs.prospective_rest(spark, folder, RULES).orderBy("begin_ts").collect()
    assert rests[0].begin_ts == ts("2024-01-12 05:00:00")
    assert rests[0].cover_end_ts == ts("2024-01-19 23:00:00")
