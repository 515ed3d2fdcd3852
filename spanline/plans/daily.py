"""Wiring of the daily stages for one run date.

Each stage is built lazily once and shared. With ``materialize=True`` (the default)
each stage that several later stages read, or that a segmented interval operator
reads, is written once as a Parquet table in a new folder below the shared
checkpoint root and read back. That cuts its lineage (a lost
executor does not force a recomputation from the raw tables), computes it exactly
once, gives the planner real sizes for its join choices downstream, and keeps every
plan small: the interval operators read their input in more than one branch, so
without these cuts the plans of later stages would grow with every stage before.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession

from spanline.plans import availability as avail_mod
from spanline.plans import checks, demand, rest, schedule, statuses, trips
from spanline.plans.rules import Rules
from spanline.session import discard_scratch, scratch_dir
from spanline.sources.tables import CrewTables


CROWDED_ROWS = 100_000  # stages read stored tables, so only keys with this many rows are split by day


class DailyRun:
    def __init__(self, spark: SparkSession, tables: CrewTables, rules: Rules, materialize: bool = True,
                 quarantine_path: str | None = None):
        self.spark = spark
        self.t = tables
        self.rules = dataclasses.replace(rules, crowded_rows=CROWDED_ROWS) if materialize else rules
        self.materialize = materialize
        self.quarantine_path = quarantine_path
        self._folder: str | None = None

    @functools.cached_property
    def clean_statuses(self) -> DataFrame:
        """Status rows for the interval stages. With a quarantine path, the rows no stage
        can use are first written there with their reason, and the stages read one copy
        of each remaining distinct row (merging makes repeats irrelevant to them)."""
        t = self.t
        if self.quarantine_path is None:
            return t.crew_status
        bad = checks.status_quarantine(t.crew_status, t.status_code, self.rules.read_at)
        bad.write.mode("overwrite").parquet(self.quarantine_path)
        return checks.clean_status_rows(t.crew_status, t.status_code)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        if self._folder is None:
            self._folder = scratch_dir(self.spark, f"daily/{self.rules.run_date.isoformat()}")
        path = f"{self._folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard_stages(self) -> None:
        """Remove the stage tables once the results are published; the run ends with it."""
        if self._folder is not None:
            discard_scratch(self.spark, self._folder)
            self._folder = None

    @functools.cached_property
    def status_rows(self) -> DataFrame:
        t = self.t
        return self._keep(statuses.status_rows(self.clean_statuses, t.status_code, t.pilot_category, t.bid_period,
                                               self.rules), "status_rows")

    @functools.cached_property
    def status_periods(self) -> DataFrame:
        return self._keep(statuses.merge_status_rows(self.status_rows, self.rules), "status_periods")

    @functools.cached_property
    def duty_periods(self) -> DataFrame:
        t = self.t
        return self._keep(trips.duty_periods(t.trip, t.trip_duty, t.trip_leg, t.pilot_category, t.bid_period,
                                             self.rules), "duty_periods")

    @functools.cached_property
    def full_schedule(self) -> DataFrame:
        t = self.t
        return self._keep(schedule.full_schedule(self.status_periods, self.duty_periods, t.trip, t.trip_duty,
                                                 t.trip_leg, self.rules), "full_schedule")

    @functools.cached_property
    def protected_periods(self) -> DataFrame:
        return self._keep(schedule.protected_periods(self.full_schedule, self.rules), "protected_periods")

    @functools.cached_property
    def blank_days(self) -> DataFrame:
        return schedule.blank_days(self.full_schedule, self.rules)

    @functools.cached_property
    def rest_pieces(self) -> DataFrame:
        return self._keep(rest.rest_pieces(self.status_periods, self.blank_days, self.full_schedule, self.rules),
                          "rest_pieces")

    @functools.cached_property
    def rest_blocks(self) -> DataFrame:
        return self._keep(rest.rest_blocks(self.rest_pieces, self.rules), "rest_blocks")

    @functools.cached_property
    def rest_chains(self) -> DataFrame:
        return self._keep(rest.known_rest_chains(self.rest_blocks, self.rules), "rest_chains")

    @functools.cached_property
    def outermost_chains(self) -> DataFrame:
        return self._keep(rest.outermost_chains(self.rest_chains, self.rules), "outermost_chains")

    @functools.cached_property
    def prospective_rest(self) -> DataFrame:
        return self._keep(rest.with_cover(rest.merge_chains(self.outermost_chains, self.rules), self.rules),
                          "prospective_rest")

    @functools.cached_property
    def reserve_availability(self) -> DataFrame:
        t = self.t
        return self._keep(avail_mod.reserve_availability(self.spark, self.protected_periods,
                                                         self.prospective_rest, t.bid_period, t.employee,
                                                         self.rules), "reserve_availability")

    @functools.cached_property
    def quota_seniority(self) -> DataFrame:
        t = self.t
        return demand.quota_seniority_on_day(t.bid_period, t.monthly_quota, t.seniority, self.rules)

    @functools.cached_property
    def availability_quota(self) -> DataFrame:
        return self._keep(avail_mod.availability_quota(self.reserve_availability, self.quota_seniority),
                          "availability_quota")

    @functools.cached_property
    def requests_for_day(self) -> DataFrame:
        t = self.t
        return demand.short_call_requests_for_day(t.sc_request, t.pilot_category, self.rules)

    @functools.cached_property
    def shift_preferences(self) -> DataFrame:
        return demand.shift_preferences(self.requests_for_day, self.availability_quota, self.rules)

    @functools.cached_property
    def open_demand(self) -> DataFrame:
        t = self.t
        return demand.open_demand(t.open_shift, t.crew_status, t.status_code, self.rules)
