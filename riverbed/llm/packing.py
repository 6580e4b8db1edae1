"""Packing texts into training sequences of several permitted lengths.

Texts are placed longest first, each into the open sequence with the least room that still holds
it.  When none does, a sequence of the least costly permitted length is opened, and at the end
every sequence shrinks to the shortest permitted length that holds its contents.  Which lengths
are worth opening depends on the texts, so each task tries the permitted lengths up to every
limit on the texts it holds and keeps the cheapest plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# bytes of text a task packs together
WINDOW_BYTES = 24 << 20


def sequence_cost(capacity: int) -> float:
    """Cost of computing one sequence: a fixed part, its tokens, and attention between them."""
    return 64 + capacity + capacity * capacity / 32768


def best_fit(lengths: list[int], capacities: tuple[int, ...], cost: Callable[[int], float],
             opened: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Pack items of non-increasing ``lengths``; returns the capacity and item numbers of every bin.

    New bins take a capacity of ``opened`` when one holds the item, else any that does.
    """
    bins: list[list[int]] = []
    used: list[int] = []
    rooms: list[int] = []  # the distinct amounts of room, in order
    having: dict[int, list[int]] = {}
    for item, n in enumerate(lengths):
        at = bisect_left(rooms, n)
        if at < len(rooms):
            room = rooms[at]
            b = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            room = min([c for c in opened if c >= n] or [c for c in capacities if c >= n], key=lambda c: cost(c) / c)
            b = len(bins)
            bins.append([])
            used.append(0)
        bins[b].append(item)
        used[b] += n
        if room > n:
            if room - n not in having:
                insort(rooms, room - n)
            having.setdefault(room - n, []).append(b)
    return [(min((c for c in capacities if c >= u), key=cost), items) for u, items in zip(used, bins)]


def cheapest_packing(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES,
                     cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """The least costly :func:`best_fit` over every largest capacity that bins may be opened with."""
    sizes = tuple(sorted(capacities))
    plans = [best_fit(lengths, sizes, cost, sizes[:k]) for k in range(1, len(sizes) + 1)]
    return min(plans, key=lambda plan: sum(cost(c) for c, _ in plan))


def pieces(text: bytes, most_words: int) -> Iterator[tuple[int, bytes]]:
    """``words, piece``: the text cut before a word wherever ``most_words`` are full.  The pieces join to the text."""
    words = text.split()
    if len(words) <= most_words:
        yield len(words), text
        return
    start = at = 0
    for i, word in enumerate(words):
        at = text.index(word, at)
        if i and i % most_words == 0:
            yield most_words, text[start:at]
            start = at
        at += len(word)
    yield (len(words) - 1) % most_words + 1, text[start:]


def pack_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """One row per training sequence: ``sequence_id, capacity, n_tokens, doc_ids, piece_tokens, pieces``.

    A token is a word between white space, and every piece ends with one separator token.  A text
    longer than the largest capacity is cut into full sequences and a rest; all its pieces together
    are the text.  Null, empty and wordless texts are a separator alone, so every row of ``docs`` is
    in the result, repeated rows as often as they come.  Tasks pack the texts they read, without a
    shuffle.  Other columns are not read.
    """
    most = max(capacities) - 1

    def pack(held: list[tuple[int, object, int, bytes]]) -> pd.DataFrame:
        held.sort(key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2]))
        plan = cheapest_packing([p[0] for p in held], capacities, cost)
        return pd.DataFrame(
            [(c, sum(held[i][0] for i in items), [held[i][1] for i in items], [held[i][0] for i in items],
              [held[i][3] for i in items]) for c, items in plan],
            columns=["capacity", "n_tokens", "doc_ids", "piece_tokens", "pieces"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                doc = None if doc is None else int(doc)
                for k, (words, piece) in enumerate(pieces(text or b"", most)):
                    held.append((words + 1, doc, k, piece))
                    size += len(piece)
                if size >= WINDOW_BYTES:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    # ids travel as text: pandas would turn whole numbers beside a null into floating-point ones
    packed = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInPandas(
        run, "capacity int, n_tokens int, doc_ids array<long>, piece_tokens array<int>, pieces array<binary>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "capacity", "n_tokens", "doc_ids",
                         "piece_tokens", F.col("pieces").cast("array<string>").alias("pieces"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8192 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
