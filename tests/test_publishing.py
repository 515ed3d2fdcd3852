"""History tables, CSV feeds, JSON reports, and a backfill that resumes after a stop."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from spanline.plans import publishing
from spanline.plans.rules import Rules
from spanline.session import checkpoint_root, scratch_dir

D1, D2, D3 = dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 4, 3)


def document(folder, name):
    """The report's parts, read in the order of their names, as one JSON document."""
    parts = sorted(glob.glob(os.path.join(folder.replace("file:", ""), name, "part-*")))
    return json.loads("".join(open(part, encoding="utf-8").read() for part in parts))


def test_backfill_restart_equals_uninterrupted(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rules = Rules(updated_at=dt.datetime(2026, 4, 15, 15))
    dates = [dt.date(2026, 4, 14), dt.date(2026, 4, 15)]
    stages = f"{checkpoint_root(spark).removeprefix('file:')}/spanline/daily/*/*"
    stages_before = set(glob.glob(stages))
    whole = publishing.backfill(spark, base, scratch_dir(spark, "test_backfill"), dates, rules)
    out = scratch_dir(spark, "test_backfill")
    try:
        publishing.backfill(spark, base, out, dates, rules, stop_after=1)
        raise AssertionError("the backfill should have stopped")
    except publishing.BackfillStopped:
        pass
    assert publishing.completed_dates(spark, out) == {dates[0]}
    resumed = publishing.backfill(spark, base, out, dates, rules)
    assert set(glob.glob(stages)) == stages_before
    stacked = publishing.stacked_results(whole).groupBy("result").count().collect()
    assert {r["result"]: r["count"] for r in stacked} == {k: df.count() for k, df in whole.items() if df.count()}
    for key in whole:
        a, b = whole[key], resumed[key].select(*whole[key].columns)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert whole["open_demand"].select(F.countDistinct("run_date")).first()[0] >= 1
