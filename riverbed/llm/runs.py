"""Stretches of text that repeat themselves: periodic runs of words.

A run has a smallest period: words that far apart are identical, and no neighbouring word continues
it.  Runs are found as maximal pairs.  When the same passage stands at two places, and neither the
words before nor the words after the two are equal, the distance between the places is a period of
everything from the first to the end of the second.  If the passage is much longer than the
distance, that stretch is a run, and every run is found this way.

Pairs are read off the tree of common prefixes of a text's suffixes, from the bottom up.  Each
interval of the tree keeps the places of its passage in lists by the word before them; where two
intervals join, only places of different lists are paired.  Places whose passage doesn't recur close
enough to be in a run are left out beforehand, and texts are cut into the stretches that remain, so
ordinary text costs only the sorting of its suffixes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# a run has at least so many words, and at least so many periods
LEAST_WORDS = 6
LEAST_PERIODS = 4
# words whose suffixes are sorted together; longer texts are sorted on their own
BATCH_WORDS = 1 << 18


def passage_names(codes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For passages of 1, 2, 4, ... words from every place: numbers that are equal for equal passages.

    The numbers also put suffixes in order, equal beginnings together.  Also returns, for each of these
    lengths, the places whose passages recur, equal ones together.  It ends where no passage recurs.
    """
    order = np.argsort(codes, kind="stable")
    new = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
    name = np.empty(len(codes), np.int32)
    name[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    names, again, width = [name], [], 1
    recurring = order
    while True:
        recurring = recurring[_shared(names[-1][recurring])]
        again.append(recurring)
        if not len(recurring):
            return names, again
        # a recurring passage never reaches the last word, which is a mark of its own
        head, tail = names[-1][recurring], names[-1][recurring + width]
        order = np.lexsort((tail, head))
        recurring, head, tail = recurring[order], head[order], tail[order]
        at = np.arange(len(head))
        group = np.concatenate([[True], head[1:] != head[:-1]])
        new = group | np.concatenate([[True], tail[1:] != tail[:-1]])
        name = names[-1].copy()
        name[recurring] = head + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        names.append(name)
        width *= 2


def _shared(sorted_names: np.ndarray) -> np.ndarray:
    """Where a name equals a neighbour's."""
    same = sorted_names[1:] == sorted_names[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same])


def _repeating_stretches(names: list[np.ndarray], again: list[np.ndarray], least: int, shortest: int) -> np.ndarray:
    """Number of the stretch that each place belongs to, -1 for places that can't be in a pair of a run.

    A pair of a run has a common passage of ``shortest`` words or more, and at least ``least`` times as
    long as its distance.  For the power of two below that length, the passage recurs within two of its
    lengths over ``least``.
    """
    ends = np.zeros(len(names[0]) + 1, np.int64)
    for k, (name, order) in enumerate(zip(names, again)):
        if 2 << k > shortest:
            near = np.flatnonzero((name[order][1:] == name[order][:-1]) & (np.diff(order) * least < 2 << k))
            ends += np.bincount(order[near], minlength=len(ends)) - np.bincount(order[near + 1], minlength=len(ends))
    inside = np.cumsum(ends)[:-1] > 0
    inside[1:] |= inside[:-1].copy()  # the last place of a stretch belongs to it
    starts = inside & ~np.concatenate([[False], inside[:-1]])
    return np.where(inside, np.cumsum(starts) - 1, -1)


def _common_words(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common passage from places ``a[i]`` and ``b[i]``."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        same = names[k][a] == names[k][b]
        step = same.astype(np.int64) << k
        a, b, length = a + step, b + step, length + step
    return length


def _join(into: dict[int, list[int]], other: dict[int, list[int]], length: int, reach: int, pairs: list) -> dict:
    """Pair near places of two intervals whose words before differ, then put their lists together."""
    if sum(map(len, into.values())) < sum(map(len, other.values())):
        into, other = other, into
    for word, places in other.items():
        for before, known in into.items():
            if before != word:
                for p in places:
                    for q in known[bisect_left(known, p - reach):bisect_right(known, p + reach)]:
                        pairs.append((min(p, q), max(p, q), length))
    for word, places in other.items():
        if word in into:
            for p in places:
                insort(into[word], p)
        else:
            into[word] = places
    return into


def maximal_pairs(places: list[int], common: list[int], before: list[int], least: int, shortest: int) -> list[tuple]:
    """``first, second, length`` of every maximal pair at least ``least`` times as long as its distance.

    ``places`` are suffixes in order, ``common[i]`` the length that ``places[i]`` shares with the next, and
    ``before[i]`` the word before ``places[i]``.  Passages under ``shortest`` words are not looked at.
    """
    pairs: list[tuple] = []
    open_: list[tuple[int, dict]] = []  # lengths of the open intervals and their places
    for place, word, after in zip(places, before, [*common, 0]):
        lists = {word: [place]}
        # close the intervals that the next suffix has no part in
        while open_ and open_[-1][0] > after:
            length, held = open_.pop()
            lists = _join(held, lists, length, length // least, pairs)
        if after >= shortest:
            if open_ and open_[-1][0] == after:
                length, held = open_.pop()
                lists = _join(held, lists, length, length // least, pairs)
            open_.append((after, lists))
        else:
            open_.clear()
    return pairs


def find_runs(codes: np.ndarray, starts: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs of several texts, in order.

    ``codes`` are the words of all texts, each text followed by a mark that occurs nowhere else, and
    ``starts`` is where the texts begin.
    """
    found: list[set] = [set() for _ in starts]
    if not len(codes):
        return []
    least = least_periods - 1
    shortest = min(max(least * period, least_words - period) for period in range(1, least_words + 1))
    names, again = passage_names(codes)
    stretch = _repeating_stretches(names, again, least, shortest)
    places = np.flatnonzero(stretch >= 0)
    places = places[np.lexsort((names[-1][places], stretch[places]))]
    if len(places):
        common = _common_words(names, places[:-1], places[1:])
        common[stretch[places[:-1]] != stretch[places[1:]]] = 0
        before = np.where(places > 0, codes[places - 1], -1)
        pairs = maximal_pairs(places.tolist(), common.tolist(), before.tolist(), least, shortest)
        periods: dict[tuple[int, int], int] = {}
        for first, second, length in pairs:
            run = first, second - first + length
            if run[1] >= least_words:
                periods[run] = min(second - first, periods.get(run, second))
        for (first, length), period in periods.items():
            text = int(np.searchsorted(starts, first, "right")) - 1
            found[text].add((first - int(starts[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


class _Codes(dict):
    """Numbers of words, given when first asked for."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def _text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of texts given as words.  Words of different texts are kept apart."""
    number, codes = _Codes(), []
    for k, words in enumerate(texts):
        codes += map(number.__getitem__, words)
        codes.append(-1)
    codes = np.array(codes, np.int64)
    text = np.concatenate([[0], np.cumsum(codes < 0)[:-1]]) if len(codes) else codes
    starts = np.cumsum([0] + [len(words) + 1 for words in texts])[:-1]
    return find_runs(text * (len(number) + 1) + codes + 1, starts)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of every run only the first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``runs`` (array of ``start, length, period``, by start, then period) and ``collapsed`` of a text.

    Words lie between ASCII white space and compare exactly.  A run has at least 6 words and 4 periods.
    ``collapsed`` is the text with a single space between words and each run cut to its first period.
    Null, empty and wordless texts have no runs and collapse to the empty text.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed, held, size = [], [], [], 0
            for i, text in enumerate(batch):
                held.append((text or b"").split())
                size += len(held[-1]) + 1
                if size >= BATCH_WORDS or i == len(batch) - 1:
                    found = _text_runs(held)
                    runs += [[{"start": s, "length": n, "period": p} for s, n, p in x] for x in found]
                    collapsed += [without_repeats(words, x).decode() for words, x in zip(held, found)]
                    held, size = [], 0
            yield pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return run.asNondeterministic()(text.cast("binary"))
