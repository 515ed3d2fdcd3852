"""Words that repeat with a period inside a text, found through a grammar of the text.

A run is a stretch of words in which every word equals the one a period before it, that is at
least twice as long as its smallest period and has 12 words or more, and that can't be extended.

1. Only words covered by a run of six words that recurs in the text can lie in a run, so the
   others are cut away first.
2. The rest is compressed by pair replacement (Re-Pair): the most frequent neighbours become one
   new symbol, again and again. Each round replaces all recurring pairs that are more frequent
   than the pairs they overlap. When no pair recurs, what is left is closed by pairing neighbours.
3. The runs that cross the middle of a symbol's text are computed once for each symbol, and moved
   to every place at which the symbol was made.
4. A run found whole contains all parts of it that other symbols found, so what lies in another
   stretch of the same period is dropped.

Words are parted by spaces, tabs and line ends and compared by their bytes. A null text, or one
without words, has no runs. Repeated rows and ids are kept, as are other columns; a column
``runs`` is replaced. An empty table gives no row. A very long text is one unit of work in one task,
with some 100 bytes of memory for each word that recurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from spanline.llm.wordhash import Words, mixed, run_hashes, slices, words_of

#: Words in the shortest run.
LEAST = 12
#: Word pairs compared at once, unless one symbol has more.
COMPARED = 1 << 19
#: Moduli and base of the two hashes by which stretches of words are compared.
PRIMES = np.uint64(2147483647), np.uint64(2147483629)
FACTOR = np.uint64(1103515245)

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))


class Stretches:
    """Compares stretches of a sequence of small numbers."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.sums, self.powers = [], []
        for prime in PRIMES:
            powers = np.ones(len(values) + 1, np.uint64)
            size = 1
            while size < len(powers):  # the powers known so far give as many more
                factor = powers[size - 1] * FACTOR % prime
                powers[size : 2 * size] = powers[: len(powers) - size][:size] * factor % prime
                size *= 2
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1] % prime, out=sums[1:])
            self.sums.append(sums % prime)
            self.powers.append(powers)

    def equal(self, x: np.ndarray, y: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches at x and at y, which is larger, have the same values."""
        same = np.ones(len(x), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            one = (sums[x + length] + prime - sums[x]) % prime * powers[y - x] % prime
            same &= one == (sums[y + length] + prime - sums[y]) % prime
        return same

    def common(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How far the values after x and y (or before them) agree."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(x - shift, y - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def counted_up(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each count n, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def crossing_runs(text: Stretches, begin: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Runs inside begin to end that reach over the middle, as rows of symbol, start, end and period."""
    some, found, at = least // 4, [], 0
    total = np.cumsum(end - begin)
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + COMPARED, "right")))
        symbol = np.repeat(np.arange(at, to), (end - begin)[at:to])
        # Each place is compared with the middle; their distance is the period.
        place = counted_up((end - begin)[at:to]) + begin[symbol]
        place += place >= middle[symbol]
        x, y = np.minimum(place, middle[symbol]), np.maximum(place, middle[symbol])
        left, right = begin[symbol], end[symbol]
        # A run goes on for half its least length beyond a period, so a quarter of it on one side.
        after, before = y + some <= right, x - some >= left
        for k in range(some):
            after[after] = text.values[x[after] + k] == text.values[y[after] + k]
            before[before] = text.values[x[before] - k - 1] == text.values[y[before] - k - 1]
        likely = after | before
        symbol, x, y, left, right = (v[likely] for v in (symbol, x, y, left, right))
        start = x - text.common(x, y, x - left, back=True)
        stop = y + text.common(x, y, right - y)
        good = stop - start >= np.maximum(least, 2 * (y - x))
        found.append(np.stack([symbol, start, stop, y - x])[:, good])
        at = to
    runs = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
    runs = runs[:, np.lexsort(runs[::-1])]
    # The smallest period of a stretch comes first.
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[: runs.shape[1]]]


def chosen_pairs(pair: np.ndarray, counts: np.ndarray, keys: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places whose pair recurs and is more frequent than the other pairs that overlap it."""
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((mixed(keys.view(np.uint64)), counts))] = np.arange(len(counts))
    rank = np.where(inside, rank[pair], -1)
    new = np.append(True, pair[1:] != pair[:-1])
    new[1:] |= ~inside[:-1]
    places = np.arange(len(pair))
    even = (places - np.maximum.accumulate(np.where(new, places, 0))) % 2 == 0
    chosen = inside & even & (counts[pair] > 1)
    chosen[1:] &= ~new[1:] | (rank[1:] > rank[:-1])
    chosen[:-1] &= ~new[1:] | (rank[:-1] > rank[1:])
    return chosen


def grammar_runs(values: np.ndarray, owners: np.ndarray, least: int) -> np.ndarray:
    """Start, end and period of all runs in a sequence of numbers; no run goes from one owner to the next."""
    text, found = Stretches(values), [np.empty((3, 0), np.int64)]
    symbols, starts, sizes = values.astype(np.int64), np.arange(len(values)), np.ones(len(values), np.int64)
    fresh, recurring = int(values.max(initial=0)) + 1, True
    while len(symbols) > 1:
        owner = owners[starts]
        inside = owner[1:] == owner[:-1]
        if not inside.any():
            break
        keys, pair, counts = np.unique(np.where(inside, symbols[:-1] << 32 | symbols[1:], -1), return_inverse=True, return_counts=True)
        chosen = chosen_pairs(pair, counts, keys, inside) if recurring else inside
        if recurring and not chosen.any():
            recurring, chosen = False, inside
        if not recurring:
            first = np.maximum.accumulate(np.where(np.append(True, ~inside), np.arange(len(symbols)), 0))
            chosen = inside & ((np.arange(len(symbols)) - first)[:-1] % 2 == 0)
        at = np.flatnonzero(chosen)
        size = sizes[at] + sizes[at + 1]
        long = size >= least
        made, where = np.unique(pair[at[long]], return_inverse=True)
        one = np.empty(len(made), np.int64)
        one[where] = at[long]
        begin = starts[one]
        runs = crossing_runs(text, begin, begin + sizes[one], begin + sizes[one] + sizes[one + 1], least)
        # Move the runs of each symbol to all its places.
        bounds = np.searchsorted(runs[0], np.arange(len(made) + 1))
        counts_here = np.diff(bounds)[where]
        which = counted_up(counts_here) + np.repeat(bounds[:-1][where], counts_here)
        shift = np.repeat(starts[at[long]] - begin[where], counts_here)
        found.append(np.stack([runs[1][which] + shift, runs[2][which] + shift, runs[3][which]]))

        symbols[at], sizes[at] = fresh + pair[at], size
        fresh += len(keys)
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, starts, sizes = symbols[stay], starts[stay], sizes[stay]
        if fresh > 1 << 30:
            symbols = np.unique(symbols, return_inverse=True)[1]
            fresh = len(symbols)
    return longest(np.concatenate(found, axis=1), len(values))


def longest(runs: np.ndarray, size: int) -> np.ndarray:
    """Those runs that don't lie in another one of the same period, in order of start and period."""
    runs = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    reach = np.maximum.accumulate(runs[1] + runs[2] * (size + 1))
    runs = runs[:, np.append(True, reach[1:] > reach[:-1])[: runs.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def periodic_runs(words: Words, least: int = LEAST) -> np.ndarray:
    """Start, end and period of all runs, in places among the words of all documents."""
    owners, half = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)), least // 2
    if len(owners) < least:
        return np.empty((3, 0), np.int64)
    whole = np.flatnonzero(owners[: 1 - half] == owners[half - 1 :])
    keys = mixed(run_hashes(words.hashes, half)[whole] + mixed(owners[whole].astype(np.uint64)))
    order = np.argsort(keys)
    again = np.append(False, keys[order][1:] == keys[order][:-1])
    again[:-1] |= again[1:]
    edges = np.zeros(len(owners) + 1, np.int64)
    np.add.at(edges, whole[order[again]], 1)
    np.add.at(edges, whole[order[again]] + half, -1)
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    part = np.cumsum(np.append(True, (np.diff(places) > 1) | (np.diff(owners[places]) > 0))[: len(places)])
    runs = grammar_runs(np.unique(words.hashes[places], return_inverse=True)[1], part, least)
    return np.stack([places[runs[0]], places[runs[1] - 1] + 1, runs[2]]) if runs.shape[1] else runs


def collapsed(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Keep only the first period of each run in ``text``, and list the runs in a new column ``runs``.

    Runs have ``start`` (word number), ``length`` and ``period``, in order of start and period. What is
    left of a text stays as it was; a space stands where words were removed.
    """
    names = [name for name in documents.columns if name != "runs"]
    schema = StructType([field for field in documents.schema if field.name != "runs"]).add("runs", RUNS)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"))
            start, end, period = periodic_runs(words, least)
            edges = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            document = np.searchsorted(words.bounds, start, "right") - 1
            texts = batch.column("text")
            if len(start):
                changed = texts.to_pylist()
                for k in np.unique(document).tolist():
                    changed[k] = words.without(gone, k)
                texts = pa.array(changed, texts.type)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.bounds[document], end - start, period)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(document, np.arange(batch.num_rows + 1)), pa.int32())
            columns = [texts if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, runs)], [*names, "runs"])

    return documents.select(names).mapInArrow(collapse, schema)
