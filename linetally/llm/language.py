"""Language identification of mixed-language text.

A word's script narrows the candidates to the languages that are written in it. Every word
then gets a score per candidate from its letter trigrams, and a Viterbi pass over the words
of a text, with a penalty for each switch, labels spans of one language each.

The trigram table is learned from labelled documents. It has a fixed number of hash buckets
per language, so it stays small however much text it is learned from.

Words are runs of letters. A text without any, or a null text, is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import id_remainder, read_table

# First code point of each run of scripts; everything up to the next one belongs to it.
SCRIPT_RANGES = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
                 (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"),
                 (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"),
                 (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"),
                 (0x1800, "mongolian"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
                 (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
                 (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other")]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
BUCKETS = 1 << 16
LEAST_SCRIPT_SHARE = 0.01    # of a language's letters, for the script to count as its own
SWITCH_PENALTY = 12.0        # in natural logarithms of probability
BLOCK_CHARS = 4_000_000      # text scored at a time


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class Words:
    """The words of a block of texts, with the trigram bucket of every letter."""

    def __init__(self, texts: list[str | None]):
        lowered = [(text or "").lower() for text in texts]
        points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 for text in lowered])
        letter = _letters()[points]
        known = np.where(letter, points, 0).astype(np.uint64)
        before = np.concatenate(([0], known[:-1])).astype(np.uint64)
        after = np.concatenate((known[1:], [0])).astype(np.uint64)
        mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (known * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (after * np.uint64(0x165667B19E3779F9))
        at = np.flatnonzero(letter)
        self.buckets = ((mixed[at] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)     # among letters, those that begin a word
        self.first = first
        self.sizes = np.diff(first, append=len(at))
        self.starts = at[first]                                  # in the joined texts
        scripts = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
        self.scripts = scripts[np.searchsorted([start for start, _ in SCRIPT_RANGES], points[self.starts], side="right") - 1]
        self.text_starts = np.concatenate(([0], ends[:-1]))
        self.of_text = np.searchsorted(self.starts, np.concatenate((self.text_starts, ends[-1:])))


class LanguageModel:
    """Log-probabilities of trigram buckets per language, and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        letters = counts[:, :BUCKETS]
        self.scores = np.log((letters + 0.5) / (letters.sum(1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32)
        by_script = counts[:, BUCKETS:]
        self.own_scripts = by_script >= LEAST_SCRIPT_SHARE * np.maximum(by_script.sum(1, keepdims=True), 1)

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.stack([np.add.reduceat(row[words.buckets], words.first) for row in self.scores], axis=1)
        allowed = self.own_scripts[:, words.scripts].T
        narrowed = np.where(allowed, scores, scores.min(1, keepdims=True) - 2 * SWITCH_PENALTY)
        return np.where(allowed.any(1, keepdims=True), narrowed, 0)


def _best_path(scores: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """The best language of every word, for all texts at once: step n takes the n-th word of each."""
    sizes = np.diff(of_text)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    begins = of_text[:-1][order]
    best = np.zeros((len(sizes), scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=np.int16)
    came_from = np.empty(scores.shape, np.int16)
    for step, n in enumerate(active.tolist()):
        rows, so_far = begins[:n] + step, best[:n]
        top = so_far.argmax(1)
        switched = so_far[np.arange(n), top][:, None] - SWITCH_PENALTY
        stays = so_far >= switched
        came_from[rows] = np.where(stays, own, top[:, None])
        best[:n] = np.where(stays, so_far, switched) + scores[rows]
    labels = np.empty(len(scores), np.int16)
    state = best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = begins[:n] + step
        labels[rows] = state[:n]
        state[:n] = came_from[rows, state[:n]]
    return labels


def _blocks(texts: pa.StringArray) -> Iterator[list[str | None]]:
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py())
        chars += len(block[-1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all given documents with a language. Only sums per language and bucket reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for language in set(languages.tolist()):
                chosen = batch.column(0).filter(pa.array(languages == language))
                total = sums.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for block in _blocks(chosen):
                    words = Words(block)
                    total[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.scripts, words.sizes, len(SCRIPTS)).astype(np.int64)
        for language, total in sums.items():
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(buckets)), pa.array(buckets), pa.array(total[buckets])],
                                             names=["language", "bucket", "n"])

    sums = (labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(text_col), F.col(lang_col)).mapInArrow(count, "language string, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["language"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    counts[sums["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(int), sums["bucket"].to_numpy(int)] = sums["n"]
    return LanguageModel(languages, counts)


def label_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its main ``language``, that language's share of the letters, and the ``spans``.

    A span has the character positions at which its first word starts and the next span's starts, and its language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1)):
                words, n = Words(block), len(block)
                if model.languages and len(words.starts):
                    labels = _best_path(model.word_scores(words), words.of_text)
                    text_of = np.repeat(np.arange(n), np.diff(words.of_text))
                    letters = np.bincount(text_of * len(names) + labels, words.sizes, n * len(names)).reshape(n, -1)
                    begins = np.flatnonzero((np.diff(text_of, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                else:
                    letters, begins = np.zeros((n, len(names))), np.array([], int)
                    text_of = labels = begins
                total = letters.sum(1)
                main = np.where(total > 0, letters.argmax(1), len(names) - 1)
                share = letters.max(1) / np.maximum(total, 1)
                owner = text_of[begins]
                last = np.diff(owner, append=-1) != 0
                starts = words.starts[begins] - words.text_starts[owner]
                sizes = np.array([len(text or "") for text in block])
                ends = np.where(last, sizes[owner], np.append(starts[1:], 0))
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                                                pa.array(names[labels[begins]], pa.string())], names=["start", "end", "language"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, n), pa.array(names[main], pa.string()), pa.array(share), spans],
                                                 names=[id_col, "language", "share", "spans"])
                done += n

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        label, f"`{id_col}` {id_type}, language string, share double, spans array<struct<start:int,end:int,language:string>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three of four folds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = learn_languages(documents.filter(~held_out))
    return (label_languages(documents, model)
            .select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                    F.col("share").alias("score"), F.size("spans").alias("n_spans")))
