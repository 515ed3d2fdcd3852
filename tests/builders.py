"""Small row builders for hand-worked crew schedules (all values made up for tests)."""

import datetime as dt

CREATED = dt.datetime(2023, 12, 20)
KNOWN = dt.datetime(2023, 1, 1)

STATUS_CODES = [(1, "LC"), (2, "SC"), (3, "XX"), (4, "MLOA"), (5, "LOA")]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def status(stt_id, empl_id, code_id, begin, end, created=CREATED, offset_hours=-5, role="P",
           active="Y", bid="BP2401", valid_from=KNOWN, valid_to=None):
    b, e = ts(begin), ts(end)
    off = dt.timedelta(hours=offset_hours)
    return (stt_id, empl_id, role, bid, code_id, active, created, b, e, b + off, e + off, valid_from, valid_to)


def category(empl_id, code, eff="2023-01-01", exp="9999-12-31", version=KNOWN):
    return (empl_id, code, dt.date.fromisoformat(eff), dt.date.fromisoformat(exp), version, KNOWN, None)


BID_PERIODS = [
    ("BP2312", "P", dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
    ("BP2401", "P", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    ("BP2402", "P", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    ("BP2401", "F", dt.date(2023, 12, 30), dt.date(2024, 1, 29)),
]


def employee(empl_id, hired="2010-05-01"):
    return (empl_id, None, dt.date.fromisoformat(hired), '{"firstName": "Ann", "lastName": "Lee"}')
