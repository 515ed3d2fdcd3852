"""Reserve pilots per hour are counted without listing them."""

import datetime as dt
import re

from spanline.plans import timelines


def test_an_hour_of_two_reserve_periods_counts_a_pilot_once(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 4, 2, hour, minute)
    rows = [("a", "LC", at(1), at(2, 20)), ("a", "LC", at(2, 40), at(4)), ("b", "LC", at(2, 59), at(3)), ("b", "SC", at(5), at(6)),
            ("c", "LC", dt.datetime(2026, 3, 31, 20), dt.datetime(2026, 4, 1, 0, 1)), ("c", "LC", at(3), at(3))]
    usable = spark.createDataFrame(rows, "empl_id string, atvy_stt_cd string, begin_ts timestamp_ntz, end_ts timestamp_ntz")
    bases = spark.createDataFrame([("a", "ATL"), ("a", "ATL"), ("b", "ATL"), ("b", "LAX")], "empl_id string, base string")
    counts = timelines.hourly_reserve_headcount(usable, bases, dt.date(2026, 4, 1))
    assert {(r.hour_ts, r.base): r.pilots for r in counts.collect()} == {
        (at(1), "ATL"): 1, (at(2), "ATL"): 2, (at(2), "LAX"): 1, (at(3), "ATL"): 1, (dt.datetime(2026, 4, 1), None): 1}
    sums = [keys for keys in re.findall(r"Aggregate\(keys=\[([^\]]*)\]", counts._jdf.queryExecution().executedPlan().toString()) if "hour_ts" in keys]
    assert sums and not any("empl_id" in keys for keys in sums)
