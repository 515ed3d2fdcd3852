"""The largest cover of shifts against trying every choice (all rows made up)."""

import os
import random

import pandas as pd
import pytest

from spanline import jobs
from spanline.plans.awards import cover_most


def largest(shifts, fits, taken=frozenset()):
    """The most shifts that can have a pilot each, by trying all choices."""
    if not shifts:
        return 0
    rest = [largest(shifts[1:], fits, taken)]
    return max(rest + [1 + largest(shifts[1:], fits, taken | {pilot}) for pilot in fits[shifts[0]] - taken])


@pytest.mark.parametrize("seed", range(60))
def test_no_other_choice_covers_more(seed):
    draw = random.Random(seed)
    shifts = [(name, draw.choice("ab"), begin, begin + draw.randint(1, 4)) for name, begin in enumerate(draw.choices(range(10), k=7))]
    windows = [(f"p{k % 5}", draw.choice("ab"), begin, begin + draw.randint(2, 7)) for k, begin in enumerate(draw.choices(range(8), k=draw.randint(0, 9)))]
    fits = {name: {w[0] for w in windows if w[1] == category and w[2] <= begin and end <= w[3]} for name, category, begin, end in shifts}
    got = cover_most(pd.DataFrame(windows, columns=["empl_id", "category", "earliest", "latest"]),
                     pd.DataFrame(shifts, columns=["plt_sc_opn_tm_dbms_id", "category", "begin", "end"]))
    chosen = {row.plt_sc_opn_tm_dbms_id: row.taker for row in got.itertuples() if row.taker is not None}
    assert len(got) == len(shifts) and len(set(chosen.values())) == len(chosen)
    assert all(pilot in fits[name] for name, pilot in chosen.items())
    assert len(chosen) == largest(list(fits), fits)
    assert {row.plt_sc_opn_tm_dbms_id: row.fitting for row in got.itertuples()} == {name: len(pilots) for name, pilots in fits.items()}


def test_covers_at_least_the_awards(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    best, awards = jobs.short_call_best_cover(spark, folder).collect(), jobs.short_call_awards(spark, folder).collect()
    covered = [row.empl_id for row in best if row.empl_id]
    assert {row.plt_sc_opn_tm_dbms_id for row in best} == {row.plt_sc_opn_tm_dbms_id for row in awards}
    assert len(covered) == len(set(covered)) >= sum(row.empl_id is not None for row in awards) > 0
