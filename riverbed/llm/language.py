"""Language identification for texts that may mix languages.

Every word gets a score per language from its letter sequences.  The script of its letters first
narrows the languages to those written in that script.  Then the most likely language of each word
is found for the whole text at once (Viterbi), with a penalty for every change of language, which
gives spans of one language instead of single stray words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.linear import REMEMBERED, bounded_sample, fit, held_out
from riverbed.sources.tables import read_table

TRAINING_ROWS = 6_000
SLOTS = 1 << 16
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -50.0
# words times languages whose paths are followed at once
PATH_CELLS = 1 << 22
UNKNOWN = "und"

# First code points of the ranges that tell scripts apart, with the script from there on.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2C00, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"),
    (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_NUMBER = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

_LETTERS = re.compile(r"[^\W\d_]+")


def scripts_of(words: list[str]) -> np.ndarray:
    """Number of the script of every word's first letter."""
    return _NUMBER[np.searchsorted(_STARTS, [ord(w[0]) for w in words], "right") - 1]


def _gram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words' letter sequences, and where each word's begin.

    A sequence is three bytes of the word between two spaces, so a word has as many as it has bytes.
    """
    text = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8).astype(np.int64)
    grams = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
    inside = text[1:-1] != 0x20
    slots = (grams[inside] * 0x9E3779B1 >> 12) % SLOTS
    spaces = np.flatnonzero(~inside)
    return slots, np.append(0, spaces - np.arange(len(spaces)))


@dataclass
class LanguageModel:
    """``gram_scores[slot, language]`` are log shares; ``script_scores[script, language]`` 0 or a penalty."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of every word in every language, 0 for the best."""
        slots, starts = _gram_rows(words)
        s = np.add.reduceat(self.gram_scores[slots], starts) + self.script_scores[scripts_of(words)]
        return s - s.max(1, keepdims=True)


def _train(rows: pd.DataFrame, languages: list[str]) -> np.ndarray:
    grams, scripts = np.full((SLOTS, len(languages)), 0.5), np.zeros((len(SCRIPT_NAMES), len(languages)))
    for k, name in enumerate(languages):
        words = Counter(w for t in rows["text"][rows["lang"] == name] for w in _LETTERS.findall(t.lower()))
        if words:
            counts = np.fromiter(words.values(), float)
            slots, starts = _gram_rows(list(words))
            grams[:, k] += np.bincount(slots, np.repeat(counts, np.diff(np.append(starts, len(slots)))), SLOTS)
            scripts[:, k] = np.bincount(scripts_of(list(words)), counts, len(SCRIPT_NAMES)) / counts.sum()
    narrowed = np.where((scripts >= 0.02) | (scripts.max(1, keepdims=True) < 0.02), 0.0, OTHER_SCRIPT)
    return np.concatenate([np.log(grams / grams.sum(0)).ravel(), narrowed.ravel()])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from a sample of at most about ``training_rows`` rows with text and language."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = bounded_sample(known, training_rows, id_col, text_col).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    languages = [r.lang for r in sample.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    x = fit(sample, lambda rows: _train(rows, languages)).astype(np.float32)
    return LanguageModel(languages, x[:SLOTS * len(languages)].reshape(SLOTS, -1) if languages else x,
                         x[SLOTS * len(languages):].reshape(len(SCRIPT_NAMES), -1) if languages else x)


def best_paths(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word: ``words`` holds rows of ``scores`` for texts of ``lengths``, one after the other."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = lengths[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")  # texts longer than t
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    back = np.empty((len(words), scores.shape[1]), np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        at, so_far = starts[:n] + t, total[:n]
        best = so_far.argmax(1)
        change = so_far[np.arange(n), best] - penalty
        back[at] = np.where(so_far < change[:, None], best[:, None], own)
        total[:n] = np.maximum(so_far, change[:, None]) + scores[words[at]]
    path = np.empty(len(words), np.int16)
    state = total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return path


class _Words(dict):
    """Numbers of the words seen, in the order they came."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def _label(model: LanguageModel, texts: list[str | None], penalty: float) -> Iterator[tuple]:
    """For each text its words' languages as runs: ``(language numbers, run lengths)``."""
    known, scores = _Words(), np.zeros((0, len(model.languages)), np.float32)
    at = 0
    while at < len(texts):
        ids, lengths = [], []
        while at < len(texts) and len(ids) * len(model.languages) < PATH_CELLS:
            found = _LETTERS.findall(texts[at].lower()) if texts[at] else []
            ids.extend(map(known.__getitem__, found))
            lengths.append(len(found))
            at += 1
        if len(known) > len(scores):
            scores = np.concatenate([scores, model.word_scores(list(known)[len(scores):])])
        path = best_paths(scores, np.array(ids, np.int64), np.array(lengths), penalty)
        for own in np.split(path, np.cumsum(lengths)[:-1]):
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            yield own[cuts], np.diff(np.append(cuts, len(own)))
        if len(known) > REMEMBERED:
            known, scores = _Words(), scores[:0]


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language",
                  penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with struct ``out_col``: ``main`` language, its ``share`` of the words, and ``spans``.

    A span has a language and its number of words; words are runs of letters.  Texts without letters
    and null texts are ``und`` with share 0 and no spans, and so is every text when nothing was
    learned.  A column named ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("main string, share double, spans array<struct<language:string,words:int>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            rows = []
            for which, words in _label(m, list(texts), penalty) if m.languages else [((), ())] * len(texts):
                if not len(which):
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                by_language = np.bincount(which, words)
                rows.append((m.languages[by_language.argmax()], by_language.max() / by_language.sum(),
                             [{"language": m.languages[k], "words": int(n)} for k, n in zip(which, words)]))
            yield pd.DataFrame(rows, columns=["main", "share", "spans"])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    return docs.withColumn(out_col, label.asNondeterministic()(lettered))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit_languages(docs.where(~held_out("doc_id")))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language.main").alias("lang_pred"),
                        F.col("language.share").alias("score"), F.col("language.spans").alias("spans"))
