"""Streaming jobs equal their batch definitions, whatever the delivery batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spanline import jobs
from spanline.plans import current_state
from spanline.sources.tables import SCHEMAS, CrewTables
from spanline.streaming import demand_counts, status_timeline


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_timeline_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    t = CrewTables(spark, base)
    current = current_state.current_rows(current_state.latest_versions(t.crew_status))
    expected = status_timeline.timeline_of(current, t.status_code)
    for deliveries in (2, 3):
        got = jobs.status_stream_timeline(spark, base, deliveries=deliveries)
        assert same(got.select(*expected.columns), expected)


def test_current_upsert_is_batch_independent(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    one = jobs.status_current_upsert(spark, base, batches=1)
    three = jobs.status_current_upsert(spark, base, batches=3)
    assert same(one, three)


def test_demand_counts_equal_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    expected = demand_counts.shift_counts(CrewTables(spark, base).open_shift)
    got = jobs.open_demand_stream_counts(spark, base, deliveries=3)
    assert same(got.select(*expected.columns), expected)


def test_closing_the_only_period_empties_the_timeline(spark, data_dir, tmp_path):
    tables = CrewTables(spark, os.path.join(data_dir, "sf0.001"))
    first = tables.crew_status.where("valid_to is null and trim(upper(atvy_stt_atve_ind)) = 'Y' and empl_role_cd = 'P'")
    row = first.join(tables.status_code.select("atvy_stt_id"), "atvy_stt_id").select(first.columns).limit(1)
    row = spark.createDataFrame(row.collect(), first.schema)
    newer = row.valid_from + F.expr("INTERVAL 1 HOUR")
    closed = row.withColumns({"valid_from": newer, "valid_to": newer})
    for batch_id, batch, count in ((0, row, 1), (1, closed, 0), (1, closed, 0)):
        status_timeline.apply_batch(spark, str(tmp_path), batch, batch_id, tables.status_code)
        assert status_timeline.read_timeline(spark, str(tmp_path)).count() == count


def test_a_status_that_moves_to_another_pilot(spark, data_dir, tmp_path):
    """Versions made up for the test: one status changes hands, is delivered twice, and an older version comes late."""
    tables = CrewTables(spark, os.path.join(data_dir, "sf0.001"))
    code = tables.status_code.first().atvy_stt_id
    begin = dt.datetime(2026, 4, 1, 8)

    def version(status_id, pilot, hour):
        end = begin + dt.timedelta(hours=4)
        return (status_id, pilot, "P", "BP2604", code, "Y", begin, begin, end, begin, end, dt.datetime(2026, 3, 1, hour), None)

    batches = [[version(1, "a", 1), version(2, "b", 1)], [version(1, "c", 3)], [version(1, "c", 3)], [version(1, "b", 2)]]
    owners = [{"a", "b"}, {"b", "c"}, {"b", "c"}, {"b", "c"}]
    for batch_id, (rows, expected) in enumerate(zip(batches, owners)):
        status_timeline.apply_batch(spark, str(tmp_path), spark.createDataFrame(rows, SCHEMAS["crew_status"]), batch_id, tables.status_code)
        assert {r.empl_id for r in status_timeline.read_timeline(spark, str(tmp_path)).collect()} == expected
