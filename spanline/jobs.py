"""Runnable jobs: each takes a session and the folder holding the crew tables.

These are the entry points a scheduler calls; each returns a DataFrame and leaves the
action (write, collect, count) to the caller, except the publishing jobs, which write
their outputs and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.profile import parse_profile
from spanline.functions.profile import profile_label as label_text
from spanline.operators.temporal import snapshot
from spanline.plans import analysis, awards, checks, corrections, orders, outlook, reserve_use, timelines, usage, workload
from spanline.plans import statuses as status_stages
from spanline.plans import trips as trip_stages
from spanline.plans import current_state, publishing
from spanline.plans.daily import DailyRun
from spanline.plans.rules import Rules
from spanline.session import scratch_dir
from spanline.sources import external, publish
from spanline.sources.tables import CrewTables
from spanline.streaming import demand_counts, status_timeline

DEFAULT_RULES = Rules(updated_at=Rules().as_of)
#: Reports over whole bid periods look back from a later day.
REPORT_RULES = DEFAULT_RULES.for_date(dt.date(2026, 6, 15))


def daily(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DailyRun:
    return DailyRun(spark, CrewTables(spark, base_dir), rules)


def status_periods(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active pilot statuses near the target day as merged periods with category and rest flag."""
    return daily(spark, base_dir, rules).status_periods


def duty_periods(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pilot trip legs near the target day, each carrying its duty's working period."""
    return daily(spark, base_dir, rules).duty_periods


def full_schedule(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One timeline per pilot of statuses, whole trips and layover rests."""
    return daily(spark, base_dir, rules).full_schedule


def protected_periods(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Full schedule plus a no-assignment buffer after every non-reserve item."""
    return daily(spark, base_dir, rules).protected_periods


def blank_days(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unscheduled time between consecutive schedule items of each pilot."""
    return daily(spark, base_dir, rules).blank_days


def prospective_rest(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rest known in advance per pilot, its hours and its 30-in-168 validity window."""
    return daily(spark, base_dir, rules).prospective_rest


def reserve_availability(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tomorrow's assignable short-call window per reserve pilot."""
    return daily(spark, base_dir, rules).reserve_availability


def availability_quota(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Availability with monthly cap, used and remaining short calls, limits and seniority."""
    return daily(spark, base_dir, rules).availability_quota


def shift_preferences(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requests touching the target day of pilots in that day's availability."""
    return daily(spark, base_dir, rules).shift_preferences


def open_demand(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Posted short-call shifts in the next four days that are still open or still assigned."""
    return daily(spark, base_dir, rules).open_demand


def short_call_awards(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open short-call shifts with the reserve pilot who takes each when pilots choose by seniority."""
    run = daily(spark, base_dir, rules)
    return awards.short_call_awards(run.open_demand, run.reserve_availability, run.requests_for_day,
                                    checks.seniority_on_day(run.t.seniority, rules.target_day))


def short_call_best_cover(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The open short-call shifts with pilots placed so that as many as possible are covered."""
    run = daily(spark, base_dir, rules)
    return awards.short_call_best_cover(run.open_demand, run.reserve_availability)


def peak_duty_load(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The most duty hours each pilot has within any 168 consecutive hours, and when."""
    return workload.peak_duty_load(daily(spark, base_dir, rules).duty_periods, rules)


def assignable_windows(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All coming periods in which a reserve pilot is free for a short call."""
    run = daily(spark, base_dir, rules)
    return outlook.assignable_windows(spark, run.protected_periods, run.prospective_rest, run.rules)


def reserve_availability_reasons(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Why each pilot on reserve tomorrow is or isn't in the availability list, and what blocks the time."""
    run = daily(spark, base_dir, rules)
    windows = outlook.assignable_windows(spark, run.protected_periods, run.prospective_rest, run.rules)
    return outlook.availability_reasons(spark, run.full_schedule, run.protected_periods, windows, run.reserve_availability,
                                        run.t.employee, rules)


def short_call_usage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short calls per pilot and bid period as the quota, the statuses and the awarded shifts count them."""
    t = _tables(spark, base_dir)
    return usage.short_call_usage_check(t.monthly_quota, status_current_upsert(spark, base_dir), t.status_code, t.open_shift, t.bid_period)


def reserve_use_report(spark: SparkSession, base_dir: str, rules: Rules = REPORT_RULES) -> DataFrame:
    """How many reserve days pilots held and used for short calls, per bid period, base, fleet and seat."""
    t = _tables(spark, base_dir)
    return reserve_use.reserve_use_report(usable_statuses(spark, base_dir, rules), t.pilot_category, t.bid_period, rules.as_of, rules.role)


def award_seniority_audit(spark: SparkSession, base_dir: str, rules: Rules = REPORT_RULES) -> DataFrame:
    """Awarded short-call shifts for which a more senior reserve pilot of the category had asked."""
    t = _tables(spark, base_dir)
    return reserve_use.award_seniority_audit(t.open_shift, t.sc_request, t.seniority, t.pilot_category,
                                             usable_statuses(spark, base_dir, rules), rules.as_of)


def profile_documents_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' profile documents, written to files and imported from them, broken ones with their text."""
    files = scratch_dir(spark, "profile_documents")
    external.write_documents(_tables(spark, base_dir).employee.withColumnRenamed("prfl_json", "document"), files)
    return external.import_profiles(spark, files, scratch_dir(spark, "broken_profiles"))


def quota_seniority_on_day(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly quota and seniority per pilot for the bid period holding tomorrow."""
    return daily(spark, base_dir, rules).quota_seniority


def short_call_requests_for_day(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yellow-slip and if-needed requests touching tomorrow, with the requester's category."""
    return daily(spark, base_dir, rules).requests_for_day


def _tables(spark: SparkSession, base_dir: str) -> CrewTables:
    return CrewTables(spark, base_dir)


def usable_statuses(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean statuses as half-open UTC and local periods with normalised codes."""
    t = _tables(spark, base_dir)
    return status_stages.usable_statuses(t.crew_status, t.status_code, rules.as_of, rules.role)


def status_snapshot_as_of(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Crew statuses as they were known at the as-of instant, unchanged."""
    return snapshot(_tables(spark, base_dir).crew_status, rules.as_of)


def status_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crew status history without exact repeated rows."""
    return checks.status_dedup(_tables(spark, base_dir).crew_status)


def status_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed between consecutive versions of each status."""
    return checks.status_version_changes(_tables(spark, base_dir).crew_status)


def classify_rest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rest flag of every status code."""
    return checks.classify_rest_codes(_tables(spark, base_dir).status_code)


def category_on_day(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Base, fleet and seat in force tomorrow per pilot (latest version, ties kept)."""
    return status_stages.categories_on_day(_tables(spark, base_dir).pilot_category, rules.target_day, rules.as_of)


def category_tie_check(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pilots with several tied first-ranked categories tomorrow."""
    return checks.category_tie_check(_tables(spark, base_dir).pilot_category, rules.target_day, rules.as_of)


def seniority_on_day(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seniority numbers in force tomorrow, overlapping ranges kept."""
    return checks.seniority_on_day(_tables(spark, base_dir).seniority, rules.target_day)


def seniority_overlap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a pilot's seniority rows whose ranges overlap."""
    return checks.seniority_overlap_check(_tables(spark, base_dir).seniority)


def status_coalesce(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Maximal merged periods per pilot and code."""
    return timelines.status_coalesce(usable_statuses(spark, base_dir, rules), rules.split_days)


def status_gaps(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Free time between a pilot's statuses of any code."""
    return timelines.status_gaps(usable_statuses(spark, base_dir, rules), rules.split_days)


def maximal_periods(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A pilot's status periods not inside another of the pilot's periods."""
    return timelines.maximal_periods(usable_statuses(spark, base_dir, rules), rules.split_days)


def status_overlap_pair_counts(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per pilot, statuses and the number of overlapping status pairs."""
    return timelines.status_overlap_pair_counts(usable_statuses(spark, base_dir, rules), rules.split_days)


def requests_overlapping_reserve(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Short-call requests with the reserve statuses they overlap in local time."""
    return timelines.requests_overlapping_reserve(_tables(spark, base_dir).sc_request,
                                                  usable_statuses(spark, base_dir, rules), rules.join_days)


def shifts_within_reserve(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Awarded shifts with the awardee's reserve statuses that contain them."""
    return timelines.shifts_within_reserve(_tables(spark, base_dir).open_shift,
                                           usable_statuses(spark, base_dir, rules), rules.join_days)


def trip_envelopes(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Span of each live trip from first scheduled report to last actual release."""
    t = _tables(spark, base_dir)
    return trip_stages.trip_envelopes(t.trip, t.trip_duty, rules.as_of)


def layover_rest_periods(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rest periods that layovers between duties give each pilot."""
    t = _tables(spark, base_dir)
    return trip_stages.layover_rest_periods(t.trip, t.trip_duty, t.trip_leg, rules.as_of)


def sc_summary_in_bid_period(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per pilot, short-call count, latest start and latest end in tomorrow's bid period."""
    t = _tables(spark, base_dir)
    clean = status_stages.clean_statuses(t.crew_status, t.status_code, rules.as_of, rules.role)
    return timelines.sc_summary_in_bid_period(clean, t.bid_period, rules.target_day)


def local_time_check(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statuses whose stored local times disagree with their UTC times in the base zone."""
    return checks.local_time_check(spark, usable_statuses(spark, base_dir, rules),
                                   _tables(spark, base_dir).pilot_category, rules.as_of)


def pilots_without_employee(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pilots with usable statuses but no employee row."""
    return checks.pilots_without_employee(usable_statuses(spark, base_dir, rules), _tables(spark, base_dir).employee)


def hourly_reserve_headcount(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                             month_start: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Reserve pilots per base for every hour of a month."""
    cats = status_stages.categories_on_day(_tables(spark, base_dir).pilot_category, rules.target_day, rules.as_of)
    return timelines.hourly_reserve_headcount(usable_statuses(spark, base_dir, rules), cats, month_start,
                                              rules.split_days)


def late_status_rerun_dates(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2026, 2, 1),
                            last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Past run dates whose snapshot missed status versions recorded later."""
    return checks.late_status_rerun_dates(spark, _tables(spark, base_dir).crew_status, first, last)


def approx_distinct_pilots_per_day(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate distinct pilots with a usable status on each day."""
    return timelines.approx_distinct_pilots_per_day(usable_statuses(spark, base_dir, rules), rules.split_days)


def approx_status_duration_quantiles(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate duration percentiles per status code."""
    return timelines.approx_status_duration_quantiles(usable_statuses(spark, base_dir, rules))


def status_trip_conflicts(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-reserve statuses overlapping a trip the same pilot flies."""
    t = _tables(spark, base_dir)
    env = trip_stages.trip_envelopes(t.trip, t.trip_duty, rules.as_of)
    return checks.status_trip_conflicts(usable_statuses(spark, base_dir, rules), env, t.trip_leg, rules.as_of,
                                        rules.join_days)


def array_symmetric_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, part keys on exactly one of its odd- and even-numbered lines."""
    return orders.odd_even_parts(_tables(spark, base_dir).lineitem)


def array_largest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the largest part key of that symmetric difference."""
    return orders.largest_of_difference(_tables(spark, base_dir).lineitem)


def array_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the part keys of all orders flattened into one array."""
    t = _tables(spark, base_dir)
    return orders.customer_parts(t.orders, t.lineitem)


def array_keyed_lookup(spark: SparkSession, base_dir: str, key: int = 3) -> DataFrame:
    """Per order, the return flag of the first line with number ``key``, else 'not found'."""
    return orders.return_flag_lookup(_tables(spark, base_dir).lineitem, key)


def profile_json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of each employee's profile document."""
    emp = _tables(spark, base_dir).employee
    return emp.select("empl_id", parse_profile("prfl_json").alias("p")).select("empl_id", "p.*")


def profile_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-line label from each employee's profile document."""
    p = profile_json_parse(spark, base_dir)
    return p.select("empl_id", F.when(F.col("is_valid"), label_text(
        F.col("first_name"), F.col("last_name"), F.col("likes_chinese_food"),
        F.col("number_of_displays"))).alias("label"))


# ---------------------------------------------------------------------------
# Jobs that write: side tables, current state, streams, histories, feeds, reports.
# Each writes below a new folder under the session's checkpoint root and returns
# what it wrote, read back.
# ---------------------------------------------------------------------------

DEFAULT_LOAD_DATES = (dt.date(2026, 4, 14), dt.date(2026, 4, 15))
DEFAULT_BACKFILL_DATES = (dt.date(2026, 4, 13), dt.date(2026, 4, 14), dt.date(2026, 4, 15))


def status_quarantine(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status rows no stage can use, with the reason, written to a side table."""
    t = _tables(spark, base_dir)
    bad = checks.status_quarantine(t.crew_status, t.status_code, rules.as_of)
    return publish.write_side_table(spark, bad, scratch_dir(spark, "status_quarantine"))


def trip_quarantine(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Duty and leg rows that cannot form a valid duty period, written to a side table."""
    t = _tables(spark, base_dir)
    bad = checks.trip_quarantine(t.trip, t.trip_duty, t.trip_leg, rules.as_of)
    return publish.write_side_table(spark, bad, scratch_dir(spark, "trip_quarantine"))


def status_current_upsert(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Upsert all status versions, in ``batches`` hash-split batches, into a current table."""
    root = scratch_dir(spark, "status_current")
    versions = _tables(spark, base_dir).crew_status
    part = F.pmod(F.xxhash64(*current_state.STATUS_COLUMNS), F.lit(batches))
    for i in range(batches):
        current_state.upsert_versions(spark, root, versions.where(part == i), i)
    return current_state.current_table(spark, root)


def _deliver(df: DataFrame, folder: str, part_col, part: int, files: int, append: bool) -> None:
    df.where(part_col == part).repartition(files).write.mode("append" if append else "overwrite").parquet(folder)


def status_stream_timeline(spark: SparkSession, base_dir: str, deliveries: int = 2) -> DataFrame:
    """Stream the status versions in several deliveries, restarting the stream after
    each, and return the maintained merged timeline."""
    t = _tables(spark, base_dir)
    root = scratch_dir(spark, "status_timeline")
    landing = f"{root}/landing"
    part = F.pmod(F.xxhash64(*current_state.STATUS_COLUMNS), F.lit(deliveries))
    for i in range(deliveries):
        _deliver(t.crew_status, landing, part, i, 2, append=i > 0)
        status_timeline.run_status_timeline(spark, landing, t.status_code, f"{root}/state")
    return status_timeline.read_timeline(spark, f"{root}/state")


def open_demand_stream_counts(spark: SparkSession, base_dir: str, deliveries: int = 2) -> DataFrame:
    """Stream posted shifts in several deliveries (restarting in between) and return the
    counts per base, start date and state."""
    t = _tables(spark, base_dir)
    root = scratch_dir(spark, "demand_counts")
    landing = f"{root}/landing"
    part = F.pmod(F.xxhash64("plt_sc_opn_tm_dbms_id"), F.lit(deliveries))
    for i in range(deliveries):
        _deliver(t.open_shift, landing, part, i, 2, append=i > 0)
        demand_counts.run_demand_counts(spark, landing, f"{root}/state")
    return demand_counts.read_counts(spark, f"{root}/state")


def _results_over(spark: SparkSession, base_dir: str, rules: Rules, run_dates, key: str) -> DataFrame:
    out = None
    for day in run_dates:
        res = publishing.day_result(DailyRun(spark, _tables(spark, base_dir), rules.for_date(day)), key)
        out = res if out is None else out.unionByName(res)
    return out


def _history_load(spark: SparkSession, base_dir: str, output: publishing.Output, rules: Rules,
                  run_dates) -> DataFrame:
    out_dir = scratch_dir(spark, output.history)
    rows = _results_over(spark, base_dir, rules, run_dates, output.key)
    return publishing.load_history(spark, out_dir, output, rows, list(run_dates))


def open_demand_history_load(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                             run_dates=DEFAULT_LOAD_DATES) -> DataFrame:
    """Open demand of the listed run dates loaded into its history table by run date."""
    return _history_load(spark, base_dir, publishing.OPEN_DEMAND, rules, run_dates)


def availability_history_load(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                              run_dates=DEFAULT_LOAD_DATES) -> DataFrame:
    """Availability of the listed run dates loaded into its history table by run date."""
    return _history_load(spark, base_dir, publishing.AVAILABILITY, rules, run_dates)


def preferences_history_load(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                             run_dates=DEFAULT_LOAD_DATES) -> DataFrame:
    """Shift preferences of the listed run dates loaded into their history table by run date."""
    return _history_load(spark, base_dir, publishing.PREFERENCES, rules, run_dates)


def _feed(spark: SparkSession, base_dir: str, output: publishing.Output, rules: Rules) -> DataFrame:
    rows = publishing.day_result(daily(spark, base_dir, rules), output.key)
    keep = output is publishing.OPEN_DEMAND
    return publishing.write_feed(spark, scratch_dir(spark, "feeds"), output, rows, rules.target_day, keep)


def _report(spark: SparkSession, base_dir: str, output: publishing.Output, rules: Rules) -> DataFrame:
    rows = publishing.day_result(daily(spark, base_dir, rules), output.key)
    keep = output is publishing.OPEN_DEMAND
    return publishing.write_report(spark, scratch_dir(spark, "reports"), output, rows, rules.target_day, keep)


def open_demand_csv_feed(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open demand as a headed CSV feed under the target day's folder."""
    return _feed(spark, base_dir, publishing.OPEN_DEMAND, rules)


def availability_csv_feed(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Availability as a headed CSV feed (renamed flag, recoded seats, internal columns dropped)."""
    return _feed(spark, base_dir, publishing.AVAILABILITY, rules)


def preferences_csv_feed(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shift preferences as a headed CSV feed with recoded seats."""
    return _feed(spark, base_dir, publishing.PREFERENCES, rules)


def open_demand_json_report(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open demand as a JSON report document; returns its records."""
    return _report(spark, base_dir, publishing.OPEN_DEMAND, rules)


def availability_json_report(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Availability as a JSON report document with 22 display labels; returns its records."""
    return _report(spark, base_dir, publishing.AVAILABILITY, rules)


def preferences_json_report(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shift preferences as a JSON report document; returns its records."""
    return _report(spark, base_dir, publishing.PREFERENCES, rules)


def daily_short_call_run(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The daily run for one date: histories, feeds and reports; returns the loaded availability."""
    loaded = publishing.run_daily(spark, base_dir, scratch_dir(spark, "daily_run"), rules)
    return loaded[publishing.AVAILABILITY.key]


def daily_backfill(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                   run_dates=DEFAULT_BACKFILL_DATES) -> DataFrame:
    """All stages for each run date of a range; returns availability, preferences
    and open demand stacked, with the run date and the result's name as keys."""
    return publishing.stacked_results(
        publishing.backfill(spark, base_dir, scratch_dir(spark, "backfill"), run_dates, rules))


def backfill_restart(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                     run_dates=DEFAULT_BACKFILL_DATES) -> DataFrame:
    """A backfill stopped after its first date and resumed; returns the final stacked
    results, which equal an uninterrupted run."""
    out_dir = scratch_dir(spark, "backfill")
    try:
        publishing.backfill(spark, base_dir, out_dir, run_dates, rules, stop_after=1)
    except publishing.BackfillStopped:
        pass
    return publishing.stacked_results(publishing.backfill(spark, base_dir, out_dir, run_dates, rules))


def availability_correction_rerun(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES, run_dates=DEFAULT_BACKFILL_DATES,
                                  known_at: dt.datetime = dt.datetime(2026, 4, 17, 15)) -> DataFrame:
    """The availability history of the run dates after schedule corrections up to ``known_at`` are worked in."""
    t, path = _tables(spark, base_dir), scratch_dir(spark, "corrected_history")
    corrections.load_availability(spark, t, path, rules, run_dates)
    return corrections.correct_availability(spark, t, path, dataclasses.replace(rules, updated_at=known_at), run_dates, known_at)


# ---------------------------------------------------------------------------
# Analyses over the daily stages
# ---------------------------------------------------------------------------

def rest_30_168_audit(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                      first_day: dt.date = dt.date(2026, 4, 1), last_day: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Every scheduled pilot's days in a range checked against the 30-in-168 rest rule."""
    run = daily(spark, base_dir, rules)
    return analysis.rest_30_168_audit(run.rest_pieces, run.full_schedule, first_day, last_day, rules.rest_min_seconds,
                                      split_days=rules.split_days)


def open_shift_candidates(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open shifts with available reserve pilots of their category whose window covers them."""
    run = daily(spark, base_dir, rules)
    return analysis.open_shift_candidates(run.open_demand, run.availability_quota)


def reserve_demand_balance(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                           run_dates=DEFAULT_LOAD_DATES) -> DataFrame:
    """Available reserves against open demand per base, fleet, seat and day over run dates."""
    supply = _results_over(spark, base_dir, rules, run_dates, publishing.AVAILABILITY.key)
    demand = _results_over(spark, base_dir, rules, run_dates, publishing.OPEN_DEMAND.key)
    return analysis.reserve_demand_balance(supply, demand)


def preference_window_match(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each short-call preference with the pilot's availability window and a fit flag."""
    run = daily(spark, base_dir, rules)
    return analysis.preference_window_match(run.shift_preferences, run.availability_quota)
