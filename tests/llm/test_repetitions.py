"""Periodic runs against a plain search, on made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from spanline.llm.repetitions import collapsed, periodic_runs
from spanline.llm.wordhash import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least=12):
    """Every period in turn: stretches that keep it, unless a smaller one explains them."""
    out = []
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            to = at
            while to + q < len(words) and words[to] == words[to + q]:
                to += 1
            length = to - at + q
            if length >= max(least, 2 * q) and not any(words[at : to + q - p] == words[at + p : to + q] for p in range(1, q)):
                out.append((at, length, q))
            at = to + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def made_up_texts():
    draw, texts = random.Random(5), [None, "", " \n ", "one", "a " * 11, "a " * 12, "\tA b  a\nb " * 9, "ü é ü é " * 4 + "end"]
    for _ in range(250):
        letters, words = "abcdefghij"[: draw.choice([1, 2, 3, 10])], []
        while len(words) < draw.choice([10, 40, 120]):
            words += [draw.choice(letters) for _ in range(draw.randint(1, 9))]
            period = draw.randint(1, min(len(words), 20))
            words += (words[-period:] * 9)[: draw.randint(0, 60)]
        texts.append(" ".join(words))
    one, other = ["a"], ["b"]
    while len(other) < 300:  # no word three times in a row, but runs everywhere
        one, other = other, other + one
    return texts + [" ".join(other), " ".join(str(k % 170) for k in range(700)), " ".join(map(str, range(500)))]


def test_runs_and_what_is_left(spark):
    texts = made_up_texts()
    rows = [(k, text, "x", 7) for k, text in enumerate(texts)] + [(3, "a b " * 10, "x", 7), (None, "a b " * 10, "x", 7)]
    found = collapsed(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)).collect()
    assert len(found) == len(rows) and {row.start for row in found} == {7}
    for row in found:
        if row.doc_id is None or row.doc_id == 3 and row.text.startswith("a"):
            assert (row.text, [tuple(run) for run in row.runs]) == ("a b", [(0, 20, 2)])
            continue
        words = WORD.findall(texts[row.doc_id] or "")
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert WORD.findall(row.text or "") == [word for k, word in enumerate(words) if k not in gone]
        if not runs:
            assert row.text == texts[row.doc_id]


def test_no_rows(spark):
    assert collapsed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("period", [1, 5000, 60_000])
def test_a_very_long_text(period):
    start, end, periods = periodic_runs(words_of(pa.array([" ".join(str(k % period) for k in range(150_000))])))
    assert (start.tolist(), end.tolist(), periods.tolist()) == ([0], [150_000], [period])
