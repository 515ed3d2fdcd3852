"""Valid-time reads and latest-version selection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.periods import valid_at


def snapshot(df: DataFrame, t: dt.datetime | Column, valid_from: str = "valid_from",
             valid_to: str = "valid_to") -> DataFrame:
    """Row versions valid at instant ``t``. Parquet statistics prune on ``valid_from``."""
    return df.where(valid_at(t, valid_from, valid_to))


def keep_first_ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep every row ranked first in its partition; ties all survive (``rank``, not
    ``row_number``). Catalyst turns ``rank() == 1`` into a group limit applied before
    the shuffle, so only candidate rows cross the network."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_version(df: DataFrame, key: Sequence[str], version: str = "valid_from") -> DataFrame:
    """Per key, the distinct row(s) with the greatest version column."""
    return keep_first_ranked(df.distinct(), key, [F.col(version).desc()])
