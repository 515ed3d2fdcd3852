"""The placement rule, the word alignment and dated URL lists against plain versions, on random made-up input."""

import datetime as dt
import random

import numpy as np
import pytest

from spanline.llm import decontamination, packing, url_filters


@pytest.mark.parametrize("seed", range(20))
def test_pieces_go_where_the_sum_of_squares_is_least(seed):
    draw, sequence = random.Random(seed), 40
    lengths = [draw.randint(1, draw.choice([8, 20, 39])) for _ in range(draw.randint(0, 150))]
    numbers, offsets = packing.place(np.array(lengths, np.int64), sequence)
    gaps = {}  # free length of each sequence so far
    for at in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        def squares(gap):
            free = [g for g in gaps.values() if g]
            if gap < sequence:
                free.remove(gap)
            free.append(gap - lengths[at])
            return sum(free.count(g) ** 2 for g in set(free) if g)

        fitting = sorted({g for g in gaps.values() if g >= lengths[at]}) or [sequence]
        gap = gaps.get(numbers[at], sequence)
        assert offsets[at] == sequence - gap
        assert gap in fitting and squares(gap) == min(map(squares, fitting))
        gaps[numbers[at]] = gap - lengths[at]


@pytest.mark.parametrize("seed", range(20))
def test_alignment_scores_match_the_whole_table(seed):
    draw = random.Random(seed)
    item, text = ([draw.randrange(6) for _ in range(draw.randint(1, 30))] for _ in range(2))
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, word in enumerate(item, 1):
        for j, other in enumerate(text, 1):
            step = decontamination.MATCH if word == other else decontamination.MISMATCH
            table[i][j] = max(0, table[i - 1][j - 1] + step, table[i - 1][j] + decontamination.GAP, table[i][j - 1] + decontamination.GAP)
    score, first, last = decontamination.align(np.array(item), np.array(text))
    assert score == max(map(max, table))
    if score:  # the part of the text that it names has the same score by itself
        assert decontamination.align(np.array(item), np.array(text[first : last + 1]))[0] == score


def test_lists_of_each_day_match_a_replay_of_the_entries(spark):
    draw = random.Random(4)
    patterns = ["example", "a.example", "b.a.example", "a.example/x", "a.example/x/y"]
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [(draw.choice(["spam", "adult"]), draw.choice(patterns), draw.choice(["add", "add", "remove"]), day(draw.randint(1, 28))) for _ in range(60)]
    covers = {"http://a.example/x/y": {"example", "a.example", "a.example/x", "a.example/x/y"}, "http://b.a.example/": {"example", "a.example", "b.a.example"}}
    asked = [(k, url, day(n)) for k, (url, n) in enumerate((url, n) for url in covers for n in range(1, 29))]
    got = url_filters.judge(spark.createDataFrame(asked, "page_id int, url string, fetched_at timestamp_ntz"),
                            spark.createDataFrame(entries, "list string, pattern string, action string, dated_at timestamp_ntz")).collect()
    assert len(got) == len(asked)
    for row in got:
        since = {}
        for name, pattern, action, at in sorted(entries, key=lambda e: (e[3], e[2])):  # a removal comes last on its day
            if at <= row.fetched_at and pattern in covers[row.url]:
                removed = (name, pattern, "remove", at) in entries
                if removed:
                    since.pop((name, pattern), None)
                else:
                    since.setdefault((name, pattern), at)
        longest = max(((len(pattern), pattern, at) for (_, pattern), at in since.items()), default=(0, None, None))
        assert (row.blocked, row.lists) == (bool(since), sorted({name for name, _ in since}))
        assert (row.pattern, row.listed_since) == longest[1:]
