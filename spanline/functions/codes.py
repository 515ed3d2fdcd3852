"""Code rules: rest classification, category parts, seat recoding, base zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Status-code patterns that count as rest, in SQL LIKE syntax: '%' is any run of
# characters, '_' is one character, and '*' is a literal asterisk.
REST_PATTERNS = (
    "**", "%VAC%", "%IVD%", "XX", "%RST%", "%PD%", "%P/D%", "SICK", "12N%", "_LOA", "SUP_",
    "_SIK", "%NQ%", "__AS", "PB", "PBR", "OJI", "CADM", "CPR", "DIF", "DPMA", "DSCD", "FAAL",
    "FMLA", "FULL", "FURL", "FX", "HURR", "JURY", "LFLY", "MLOV", "MLOX", "NFL", "NFLY", "NHXX",
    "NMOV", "NOE", "NSIC", "PJRY", "PMOV", "RET", "SAQD", "SIL", "SUSN", "SUSP", "TERM", "TOFF",
    "ULOA", "PFTM", "FOSP", "BMTG", "PPLS", "CBPS", "PVPP", "PR", "PNTL",
)

# Crew bases and the IANA zone of each.
BASE_ZONES = (
    ("ATL", "America/New_York"),
    ("NYC", "America/New_York"),
    ("DTW", "America/New_York"),
    ("BOS", "America/New_York"),
    ("MSP", "America/Chicago"),
    ("SLC", "America/Denver"),
    ("SEA", "America/Los_Angeles"),
    ("LAX", "America/Los_Angeles"),
)

# Seat codes as the feeds publish them.
SEAT_FEED_CODES = {"CA": "A", "FO": "B"}

RESERVE_CODE = "LC"
SHORT_CALL_CODE = "SC"


def norm_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code; case and outer spaces carry no meaning."""
    cc = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(cc))


def is_rest_code(code: str | Column, patterns: tuple[str, ...] = REST_PATTERNS) -> Column:
    """1 when the normalised code matches any pattern, else 0 (also for null)."""
    cc = norm_code(code)
    hit = F.lit(False)
    for p in patterns:
        hit = hit | cc.like(p)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def category_parts(code: str | Column) -> tuple[Column, Column, Column]:
    """Base, fleet and seat: characters 1-3, 4-6 and 7-8 of a category code."""
    cc = F.col(code) if isinstance(code, str) else code
    return F.substring(cc, 1, 3), F.substring(cc, 4, 3), F.substring(cc, 7, 2)


def recode_seat(c: str | Column, mapping: dict[str, str] = SEAT_FEED_CODES) -> Column:
    cc = F.col(c) if isinstance(c, str) else c
    out = cc
    for src, dst in mapping.items():
        out = F.when(cc == src, F.lit(dst)).otherwise(out)
    return out


def action_live(c: str | Column, dead: tuple[str, ...] = ("DELETE",)) -> Column:
    """True when an action code is present and not one of ``dead`` (null codes are not live)."""
    cc = norm_code(c)
    return cc.isNotNull() & ~cc.isin(*dead)


def base_zones(spark: SparkSession) -> DataFrame:
    """The fixed eight-row base/zone relation (small by construction; safe to broadcast)."""
    schema = StructType([StructField("base", StringType(), False),
                         StructField("tz", StringType(), False)])
    return F.broadcast(spark.createDataFrame(list(BASE_ZONES), schema))
