"""Parameters of the daily run. Every number and code list of the stages lives here."""

from __future__ import annotations

import dataclasses
import datetime as dt
from zoneinfo import ZoneInfo

from spanline.functions.periods import local_instant_utc


@dataclasses.dataclass(frozen=True)
class Rules:
    run_date: dt.date = dt.date(2026, 4, 15)
    as_of_hour: int = 11                      # snapshot at 11:00 ...
    as_of_zone: str = "America/New_York"      # ... Eastern time on the run date
    role: str = "P"                           # pilots
    horizon_hours: int = 18                   # nothing can be assigned before T + 18 h
    status_bid_pad_days: int = 30             # statuses: bid period widened by 30 days
    trip_bid_pad_days: int = 45               # trips: bid period widened by 45 days
    short_buffer_hours: int = 10              # buffer after a long, future rest
    long_buffer_hours: int = 18               # buffer after anything else
    long_rest_seconds: int = 86399            # "a day" of rest, one second short
    buffer_lead_hours: int = 12               # rest must end more than 12 h after T
    rest_min_seconds: int = 108000            # 30 h rest gives cover ...
    cover_begin_hours: int = 30               # ... from its begin + 30 h
    cover_end_hours: int = 138                # ... to its end + (168 - 30) h
    min_window_seconds: int = 64799           # an availability window lasts 18 h (less 1 s)
    demand_days: int = 3                      # open demand: run date to run date + 3
    demand_band_hours: int = 2                # a status starting within 2 h of a shift matches it
    split_days: int = 1                       # pre-merge bucket for hot keys
    crowded_rows: int | None = None           # rows that make a key hot; None splits all keys
    join_days: int = 1                        # range-join bucket
    updated_at: dt.datetime | None = None     # stamp for last_updt_gdttm; None means now
    known_at: dt.datetime | None = None       # read valid-time tables as of this UTC instant; None means T

    @property
    def as_of(self) -> dt.datetime:
        """T: the snapshot instant in UTC."""
        return local_instant_utc(self.run_date, self.as_of_hour, self.as_of_zone)

    @property
    def read_at(self) -> dt.datetime:
        """The UTC instant as of which valid-time tables are read: T, or a later one in a rerun."""
        return self.as_of if self.known_at is None else self.known_at

    @property
    def target_day(self) -> dt.date:
        """D: the day after the run date."""
        return self.run_date + dt.timedelta(days=1)

    @property
    def horizon(self) -> dt.datetime:
        return self.as_of + dt.timedelta(hours=self.horizon_hours)

    @property
    def as_of_label(self) -> str:
        local = self.read_at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(self.as_of_zone))
        return f"validtime as of {local:%Y-%m-%d %H:%M:%S} {self.as_of_zone}"

    @property
    def stamp(self) -> dt.datetime:
        if self.updated_at is not None:
            return self.updated_at
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)

    @property
    def scan(self) -> dict[str, int | None]:
        """How the interval operators scan their keys."""
        return {"split_days": self.split_days, "crowded_rows": self.crowded_rows}

    def for_date(self, run_date: dt.date) -> "Rules":
        return dataclasses.replace(self, run_date=run_date)


def parse_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


DEFAULT_AS_OF = Rules().as_of
