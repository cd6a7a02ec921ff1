"""Periodic runs: stretches of a text that repeat a few words over and over.

A run of period p is a longest stretch in which words p apart are equal. Where it
begins and ends follows from common extensions: how many words are equal from two places on.
Any extension is found in a few steps, for all texts of a batch together:

1. Of 13 neighbouring places, the four of a difference cover are sampled. For any two places
   there is a distance under 13 after which both are samples.
2. Only suffixes that start at samples are sorted: by their first 13 words, then by doubling
   the length that still ties. Their longest common prefixes go into a sparse table of minima.
3. Two places are compared word by word until both are samples; the lowest common
   prefix between the two samples in sorted order gives the rest.

Places to compare lie on a harmonic grid: for each period p, every p words or so. A run of
three periods can't fall between them, and a text of n words needs n log n comparisons.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name

MIN_WORDS = 24
MIN_PERIODS = 3
#: Every difference modulo 13 is one between two of these.
COVER = np.array([0, 1, 3, 9])
CYCLE = 13
WORDS_AT_ONCE = 1 << 19  # words of a batch that are sorted together, unless one text has more
PLACES_AT_ONCE = 1 << 20

FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
_NUMBER = np.full(CYCLE, -1)
_NUMBER[COVER] = np.arange(len(COVER))


def _to_samples() -> np.ndarray:
    """Steps after which two places are both samples, by what they are modulo 13."""
    steps = np.zeros((CYCLE, CYCLE), np.int64)
    for a in range(CYCLE):
        for b in range(CYCLE):
            steps[a, b] = next(d for d in range(CYCLE) if _NUMBER[(a + d) % CYCLE] >= 0 and _NUMBER[(b + d) % CYCLE] >= 0)
    return steps


_STEPS = _to_samples()


class Extensions:
    """Common extensions of places in ``words``, an array of word numbers in which the last one is unique."""

    def __init__(self, words: np.ndarray):
        self.words = np.r_[words, np.zeros(2 * CYCLE, words.dtype)]
        cycles = -(-len(words) // CYCLE)
        places = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        self.places = places[places < len(words)]
        order, ranks = self._sort()
        self.rank = ranks[-1]
        shared = self._shared(order[:-1], order[1:], ranks)
        self.lowest = [shared]
        while 1 << len(self.lowest) <= len(shared):
            last, width = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-width], last[width:]))

    def _sort(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Samples in order of their suffixes, and their ranks by the first 13, 26, 52, ... words."""
        bits = max(1, int(self.words.max()).bit_length())
        each = min(CYCLE, 63 // bits)
        keys = []
        for at in range(0, CYCLE, each):
            key = np.zeros(len(self.places), np.int64)
            for step in range(at, min(at + each, CYCLE)):
                key = key << bits | self.words[np.minimum(self.places + step, len(self.words) - 1)]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.ones(len(order), bool)
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        ranks, hop = [], len(COVER)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        while True:
            ranks.append(rank)
            tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
            if not len(tied):
                return order, ranks
            samples = order[tied]
            ahead = rank[np.minimum(samples + hop, len(order) - 1)]
            within = np.lexsort((ahead, rank[samples]))
            samples, ahead = samples[within], ahead[within]
            order[tied] = samples
            first = np.r_[True, (rank[samples][1:] != rank[samples][:-1]) | (ahead[1:] != ahead[:-1])]
            new[tied] = first
            rank = rank.copy()
            rank[samples] = np.maximum.accumulate(np.where(first, tied, 0))
            hop *= 2

    def _shared(self, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Equal words from samples ``a`` and ``b`` on."""
        shared = np.zeros(len(a), np.int64)
        near = np.flatnonzero(ranks[0][a] == ranks[0][b])  # the others differ within 13 words
        x, y = a[near], b[near]
        for level in range(len(ranks) - 1, -1, -1):
            equal = ranks[level][x] == ranks[level][y]
            shared[near] += equal * (CYCLE << level)
            x, y = x + equal * (len(COVER) << level), y + equal * (len(COVER) << level)
        x, y = self.places[a] + shared, self.places[b] + shared
        left = np.arange(len(a))
        while len(left):
            left = left[self.words[x[left]] == self.words[y[left]]]
            shared[left] += 1
            x[left] += 1
            y[left] += 1
        return shared

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``a[i]`` and ``b[i]`` on; the two differ."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        equal = np.zeros(len(a), np.int64)
        left = np.arange(len(a))
        for step in range(CYCLE):
            left = left[steps[left] > step]
            left = left[self.words[a[left] + step] == self.words[b[left] + step]]
            equal[left] += 1
        far = np.flatnonzero(equal == steps)
        x, y = ((p[far] + steps[far]) for p in (a, b))
        x, y = (self.rank[p // CYCLE * len(COVER) + _NUMBER[p % CYCLE]] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for one in np.unique(level):
            here = level == one
            table = self.lowest[one]
            equal[far[here]] += np.minimum(table[low[here]], table[high[here] - (1 << one)])
        return equal


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (place, period, step) that meet every run of texts at ``starts`` with ``sizes`` words."""
    periods = sizes // MIN_PERIODS
    begin = np.repeat(starts, periods)
    period = np.arange(len(begin)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(period, (MIN_WORDS + 1 - period) // 2)
    places = np.maximum((np.repeat(sizes, periods) - period) // step, 0)
    upto = np.cumsum(places)
    at = 0
    while at < len(places):
        done = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, done + PLACES_AT_ONCE, "right")))
        some = slice(at, end)
        number = np.arange(upto[end - 1] - done) - np.repeat(upto[some] - places[some] - done, places[some])
        wide = np.repeat(step[some], places[some])
        yield np.repeat(begin[some], places[some]) + number * wide, np.repeat(period[some], places[some]), wide
        at = end


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as words, its runs as rows of (start, length, period), by start and period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers = defaultdict(count(1).__next__)
    words = np.empty(int((sizes + 1).sum()), np.int64)
    for text, at in zip(texts, starts.tolist()):
        words[at : at + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    words[starts + sizes] = len(numbers) + 1 + np.arange(len(texts))  # ends differ, so that no extension passes them

    extensions, found = Extensions(words), [np.zeros((3, 0), np.int64)]
    for place, period, step in _grid(starts, sizes):
        near = np.flatnonzero((words[place] == words[place + period]) & (words[place + 1] == words[place + period + 1]))
        place, period, step = place[near], period[near], step[near]
        equal = extensions.of(place, place + period)
        near = equal >= step
        found.append(np.stack([place[near], period[near], place[near] + equal[near]]))
    place, period, end = np.concatenate(found, axis=1)
    order = np.lexsort((place, end, period))
    place, period, end = place[order], period[order], end[order]
    first = np.ones(len(place), bool)
    first[1:] = (period[1:] != period[:-1]) | (end[1:] != end[:-1])
    place, period, end = place[first], period[first], end[first]

    # The run begins less than a step before: the lowest place from which words stay equal up to here.
    text = np.searchsorted(starts, place, "right") - 1
    low = np.maximum(place - np.maximum(period, MIN_WORDS), starts[text])
    high = place.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reaches = extensions.of(middle, middle + period) >= place - middle
        high, low = np.where(reaches, middle, high), np.where(reaches, low, middle + 1)
    length = end + period - high
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    text, start, length, period = text[long], (high - starts[text])[long], length[long], period[long]
    order = np.lexsort((period, length, start, text))
    text, runs = text[order], np.stack([start, length, period], 1)[order]
    smallest = np.ones(len(text), bool)  # a stretch also repeats at multiples of its period
    smallest[1:] = (text[1:] != text[:-1]) | (runs[1:, 0] != runs[:-1, 0]) | (runs[1:, 1] != runs[:-1, 1])
    text, runs = text[smallest], runs[smallest]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return np.split(runs[order], np.searchsorted(text, np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without what repeats: of each run, only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def _search(texts: pa.Array) -> pa.Array:
    """The runs and the collapsed text of each of ``texts``, a struct like ``FOUND``."""
    parts, held, size = [], [], 0

    def done() -> None:
        runs = find_runs(held)
        columns = [pa.array(column) for column in np.concatenate(runs).T.copy()]
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        collapsed = pa.array([collapse(*both) for both in zip(held, runs)], pa.binary())
        parts.append(pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"]))

    for text in texts:
        words = (text.as_py() or b"").split()
        if held and size + len(words) > WORDS_AT_ONCE:
            done()
            held, size = [], 0
        held.append(words)
        size += len(words) + 1
    if held or not parts:
        done()
    return pa.concat_arrays(parts)


def _found(text: Column) -> Column:
    return F.arrow_udf(_search, FOUND)(text.cast("binary"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` (start and length in words, and period, by
    start and period) and ``collapsed``, the text with one period of each run, its words one space apart.

    Words end at ASCII white space. A run has 24 words and three periods or more, and
    its period is the smallest one. Texts may have any length; null and empty ones have no
    runs and collapse to an empty text. Repeated rows and null ids are rows like any
    other. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    found = docs.select("doc_id", _found(F.col("text")).alias("found"))
    return found.select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with one period of each run left in ``text``. Texts without a run stay as they
    are, as do all other columns, whatever their names, and all rows."""
    found = spare_name(docs, "found")
    text = F.when(F.size(F.col(found)["runs"]) > 0, F.col(found)["collapsed"].cast("string")).otherwise(F.col("text"))
    return docs.withColumn(found, _found(F.col("text"))).withColumn("text", text).select(*docs.columns)


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals, the first one, then the one with the smallest period.

    ``runs`` are by start and period, as ``periodic_runs`` gives them. Null if there are none.
    """

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), better)
