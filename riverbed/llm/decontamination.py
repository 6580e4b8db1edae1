"""Benchmark decontamination with suffix arrays over the training texts.

Every task turns the texts it reads into a shard: the word numbers of all its texts in one long
array.  The shard's suffixes are sorted by their first words, and each suffix of the benchmark
that could be a whole match is looked up by binary search.  The range it finds is the list of
places where the benchmark's words occur verbatim.  A match goes on while neighbouring places hold
neighbouring windows of one item, which gives the longest match.

A match needs a full window of benchmark words, so a suffix that meets a word unknown to the
benchmark too early is left out of the sort.  That changes no result and keeps the sort small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.texts import words_of
from riverbed.sources.sinks import stored
from riverbed.sources.tables import read_table

WINDOW = 10
# bytes of benchmark text searched in one pass over the training texts
BLOCK_BYTES = 16 << 20
# words of training text in one suffix array
SHARD_WORDS = 1 << 22

MATCHES = "n_words long, n_hit long, longest long, hits binary, items array<string>"


def _keys(numbers: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` numbers from each start as one byte string that sorts like the numbers."""
    return np.ascontiguousarray(numbers[starts[:, None] + np.arange(width)].astype(">u4")).view(f"S{4 * width}").ravel()


class BenchmarkSuffixes:
    """The suffixes of some benchmark items that begin a whole window, each window once."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.vocabulary, owners = window, {}, {}
        held = []  # the window that begins at each place of the items, none between two items
        for item, text in items:
            ws = words_of(text)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in ws]
            held.append(None)
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                held.append(tuple(ids[i:i + window]))
                owners.setdefault(held[-1], set()).add(item)
        windows = sorted(owners)
        number = {w: i for i, w in enumerate(windows)}
        at = np.array([number.get(w, -1) for w in held], np.int64)
        self.places = np.argsort(at, kind="stable")  # places in the items, by window
        self.first = np.searchsorted(at[self.places], np.arange(len(windows) + 1))
        self.owners = [sorted(owners[w]) for w in windows]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.shortest = int(self.lengths.min()) if windows else 0
        fill = lambda w, x: list(w) + [x] * (window - len(w))
        first = np.array([fill(w, 0) for w in windows], np.int64).reshape(-1, window)
        last = np.array([fill(w, 2**32 - 1) for w in windows], np.int64).reshape(-1, window)
        self.low, self.high = (_keys(x.ravel(), np.arange(len(windows)) * window, window) for x in (first, last))

    def find(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``places, windows``: every position of ``shard`` where a window begins.  0 marks unknown words."""
        padded = np.concatenate([shard, np.zeros(self.window, np.int64)])
        unknown = np.concatenate([[0], np.cumsum(padded == 0)])
        at = np.arange(len(shard))
        suffixes = at[unknown[at + self.shortest] == unknown[at]] if self.shortest else at[:0]
        keys = _keys(padded, suffixes, self.window)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        lo = np.searchsorted(keys, self.low, "left")
        n = np.maximum(np.searchsorted(keys, self.high, "right") - lo, 0)
        found = np.repeat(np.arange(len(n)), n)
        return suffixes[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())], found


    def longest(self, places: np.ndarray, windows: np.ndarray) -> int:
        """Words of the longest match with one item, from the windows found at ``places`` of a text."""
        best = int(self.lengths[windows].max())
        whole = self.lengths[windows] == self.window
        order = np.argsort(places[whole])
        # windows matched in a row, up to each place in the items
        in_row, ended, before = np.zeros(len(self.places), np.int32), -2, self.places[:0]
        for place, w in zip(places[whole][order].tolist(), windows[whole][order].tolist()):
            here = self.places[self.first[w]:self.first[w + 1]]
            grown = in_row[here - 1] + 1 if place == ended + 1 else np.ones(len(here), np.int32)
            in_row[before] = 0
            in_row[here] = grown
            ended, before = place, here
            best = max(best, int(grown.max()) + self.window - 1)
        return best


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of about :data:`SHARD_WORDS`."""
    group, size = [], 0
    for t in texts:
        group.append(words_of(t))
        size += len(group[-1])
        if size >= SHARD_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search(index: BenchmarkSuffixes, texts: pd.Series, hits: pd.Series, items: pd.Series, longest: pd.Series) -> pd.DataFrame:
    """Matches of one benchmark block in a batch of texts, added to those of the blocks before."""
    rows, done, known = [], 0, index.vocabulary.get
    for group in _shards(texts):
        counts = np.array([len(ws) for ws in group])
        starts = np.concatenate([[0], np.cumsum(counts + 1)])  # an unknown word stands between texts
        shard = np.zeros(starts[-1], np.int64)
        for ws, s in zip(group, starts):
            shard[s:s + len(ws)] = [known(w, 0) for w in ws]
        places, windows = index.find(shard)
        cover = np.zeros(len(shard) + 1, np.int64)
        np.add.at(cover, places, 1)
        np.add.at(cover, places + index.lengths[windows], -1)
        hit = np.cumsum(cover)[:-1] > 0
        doc = np.searchsorted(starts, places, "right") - 1
        order = np.argsort(doc, kind="stable")
        places, windows, doc = places[order], windows[order], doc[order]
        found: dict[int, set[str]] = {}
        for d, w in np.unique(np.stack([doc, windows], 1), axis=0) if len(doc) else ():
            found.setdefault(int(d), set()).update(index.owners[w])
        for d, n in enumerate(counts):
            before, names = hits.iloc[done + d], items.iloc[done + d]
            if d not in found and before is None:
                rows.append((int(n), 0, 0, None, []))
                continue
            own = hit[starts[d]:starts[d] + n]
            if before is not None:
                own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=n).astype(bool)
            part = slice(*np.searchsorted(doc, [d, d + 1]))
            match = index.longest(places[part], windows[part]) if d in found else 0
            if before is not None:
                match = max(match, int(longest.iloc[done + d]))
            rows.append((int(n), int(own.sum()), match, np.packbits(own).tobytes(),
                         sorted(found.get(d, set()) | set([] if names is None else names))))
        done += len(group)
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "longest", "hits", "items"])


def _searcher(index: Broadcast):
    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _search(index.value, *batch)

    return search.asNondeterministic()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, out_col: str = "matches") -> DataFrame:
    """``docs`` with struct ``out_col`` of :data:`MATCHES`: the words that occur in benchmark items.

    An item's windows are its runs of ``window`` words, or the whole item when it is shorter; a word
    is hit when it lies in an occurrence of any window.  ``longest`` is the most words in a row that
    one item has too, ``hits`` one bit per word (null without hits), ``items`` the sorted ids of the items
    found.  Null and wordless texts have no words and no hits; items without words match nothing and
    those without an id are left out.  An existing column named ``out_col`` is replaced.  A benchmark
    of more than :data:`BLOCK_BYTES` is searched in blocks; each one's matches are stored before the
    next is loaded.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("binary").alias("text"))
    tests = tests.where("item is not null and text is not null")
    total = tests.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    out = docs.withColumn(out_col, F.lit(None).cast(f"struct<{MATCHES.replace(' ', ':').replace(',:', ',')}>"))
    for b in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        index = spark.sparkContext.broadcast(BenchmarkSuffixes([(r.item, bytes(r.text)) for r in rows], window))
        out = out.withColumn(out_col, _searcher(index)(
            F.col(text_col).cast("binary"), *(F.col(f"`{out_col}`.{part}") for part in ("hits", "items", "longest"))))
        if b < blocks - 1:
            out = stored(out, "benchmark_matches")
            index.destroy()
    return out


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; the columns stay as they are.

    See :func:`benchmark_matches`; null and empty texts are kept.
    """
    found = benchmark_matches(docs, benchmark, text_col, out_col="_benchmark_matches")
    return found.where(F.col("_benchmark_matches.n_hit") == 0).drop("_benchmark_matches")


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document: counts, and a digest of the ids of the items found."""
    found = benchmark_matches(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                              read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    m = F.col("matches")
    return found.select("doc_id", m.n_words.alias("n_words"), m.n_hit.alias("n_hit"),
                        F.size(m["items"]).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", m["items"]), 256).alias("items_sha256"),
                        (m.n_hit > 0).alias("contaminated"), m.longest.alias("longest_match"))
