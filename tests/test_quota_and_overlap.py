"""Hand-worked quota enrichment, and left overlap joins against brute force."""

import datetime as dt
import random

from spanline import jobs
from spanline.operators.intervals import overlap_join
from spanline.plans.availability import AVAILABILITY_COLUMNS, availability_quota
from spanline.plans.rules import Rules
from tests.builders import BID_PERIODS, STATUS_CODES, category, employee, status, ts


def test_quota_enrichment(spark, table_dir):
    """One pilot without a quota row, one with two seniority rows, one over the cap."""
    pilots = ["0000000001", "0000000002", "0000000003"]
    statuses = []
    for n, pilot in enumerate(pilots):
        statuses += [status(10 * n + 1, pilot, 3, "2024-01-12 05:00:00", "2024-01-14 04:59:00"),
                     status(10 * n + 2, pilot, 1, "2024-01-14 05:00:00", "2024-01-19 04:59:00"),
                     status(10 * n + 3, pilot, 3, "2024-01-19 05:00:00", "2024-01-21 04:59:00")]
    folder = table_dir(crew_status=statuses, status_code=STATUS_CODES, bid_period=BID_PERIODS,
                       pilot_category=[category(p, "ATL320CA") for p in pilots], employee=[employee(p) for p in pilots])
    rules = Rules(run_date=dt.date(2024, 1, 15), updated_at=ts("2024-01-15 16:00:00"))
    available = jobs.reserve_availability(spark, folder, rules).select(*AVAILABILITY_COLUMNS)
    quota = spark.createDataFrame(
        [("BP2401", pilots[1], 2, 6, 90, 17, 0), ("BP2401", pilots[1], 2, 6, 90, 18, 0),
         ("BP2401", pilots[2], 7, 5, 90, 40, 0)],
        "crew_bid_perd_cd string, empnbr string, mthly_sc_ct int, max_sc_alwd_ct int, max_pick_up_tm_min_ct int, "
        "empl_snty_nb int, grte_due_min_ct int")
    rows = availability_quota(available, quota).collect()
    assert sorted((r.empl_id, r.seniority_level or 0, r.max_sc_alwd_ct, r.sc_scheduled, r.sc_remaining) for r in rows) == [
        (pilots[0], 0, 0, 0, 0), (pilots[1], 17, 6, 2, 4), (pilots[1], 18, 6, 2, 4), (pilots[2], 40, 5, 7, -2)]


def test_left_overlap_join_matches_brute_force(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)

    def periods(n):
        begins = [start + dt.timedelta(hours=rng.randrange(400)) for _ in range(n)]
        return [(rng.choice("ab"), i, b, b + dt.timedelta(hours=rng.randrange(1, 80))) for i, b in enumerate(begins)]

    left, right = periods(60) + [("c", 60, start, start + dt.timedelta(days=9)), ("a", 61, None, start)], periods(25)
    l_df = spark.createDataFrame(left, "k string, l_id int, lb timestamp_ntz, le timestamp_ntz")
    r_df = spark.createDataFrame(right, "k string, r_id int, rb timestamp_ntz, re timestamp_ntz")
    expected = []
    for k, i, b, e in left:
        found = [j for k2, j, b2, e2 in right if b is not None and k == k2 and b < e2 and b2 < e]
        expected += [(i, j) for j in found or [-1]]
    for days in (1, 3, None):
        joined = overlap_join(l_df, r_df, ["k"], ("lb", "le"), ("rb", "re"), "left", "l_id", days)
        assert sorted((r.l_id, -1 if r.r_id is None else r.r_id) for r in joined.collect()) == sorted(expected)
