"""Whole-frame helpers: integer casts of float columns and stacking per-run results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def floats_to_int(df: DataFrame) -> DataFrame:
    """Float columns truncated toward zero as longs; NaN becomes null first (a cast of
    NaN would fail under ANSI mode)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("long")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stack_runs(frames: Sequence[DataFrame]) -> DataFrame:
    """Append per-run results by column name; columns missing from a run are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
