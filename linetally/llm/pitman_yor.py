"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it (the end of a text, one for first words).
Its customers are the training tokens and its tables serve words. All restaurants share one parent,
whose customers are their tables. The parent has one table per word and falls back on an even choice
among the known words and one place for unknown ones.

Gibbs sampling draws the seating of all customers anew in each sweep. Given the parent's
probabilities and a gamma variable for each context, the numbers of tables of all pairs of a context
and a word are independent. A pair of one customer always has one table and takes no part in the
sweeps. Texts are scored with the numbers of tables averaged over several sweeps.

Pairs lie in the cells of a square grid, in a row chosen by their context and a column chosen by their
word, so that even a common word is spread over many cells but needs no more than one row and one
column. Each context and each word also has a home. In a sweep, cells send their numbers of tables to
the homes, and homes answer with what the cells draw from. Tokens are moved to their cells once. All
travel as packed arrays, in which the most frequent words have short keys.

Words are lower-cased (A-Z); every text ends with one end token. A null text is empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.hashing import blocks, mix, word_hashes
from linetally.llm.tables import id_remainder, pin, read_table

END = np.uint64(0x1F2E3D4C5B6A7988)              # stands for the end of a text among word hashes
CELL_BYTES, LEAST_SIDE = 12_000_000, 7           # of the texts whose tokens fill one cell; cells in a row of the grid
SHORT_KEYS = 2_500_000                           # words have a short key if this many of their kind would fill all texts
DISCOUNT, STRENGTH = 0.8, 5.0                    # of the context restaurants
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 10.0
UNKNOWN_SHARE = 0.5                              # of the parent's fallback, for words never seen
BURN_IN, SAMPLES = 3, 3                          # sweeps, each over all customers
EXACT_CUSTOMERS = 256                            # up to here, tables are drawn from their exact distribution


def _pack(values: np.ndarray) -> bytes:
    """The numbers compressed byte by byte, so that small ones take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(kind).reshape(-1)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end after each text, and the text of each."""
    words, firsts = word_hashes(texts, fold_case=True)
    return np.insert(words, firsts[1:], END), np.repeat(np.arange(len(texts)), np.diff(firsts) + 1)


def _frequent_words(documents: DataFrame, size: int) -> pd.DataFrame:
    """Words that are frequent in the training texts, by hash, with their number ``n``.

    A word takes two bytes or more of the texts' ``size``, so there are at most SHORT_KEYS such words,
    however large the texts are, and usually far fewer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(0)):
                words, text = _tokens(texts)
                trained = batch.column(1).slice(start, len(texts)).to_numpy(zero_copy_only=False)
                found, n = np.unique(words[trained[text]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = documents.select("text", "trained").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") >= size / (2 * SHORT_KEYS)).toPandas()
    return found.assign(word=found["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")


@cache
def _seatings() -> list[np.ndarray]:
    """For each number of customers, the log weights of 1, 2, ... tables (generalised Stirling numbers)."""
    rows = [np.zeros(0), np.zeros(1)]
    for n in range(1, EXACT_CUSTOMERS):
        with np.errstate(divide="ignore"):
            joined = np.append(rows[n] + np.log(n - DISCOUNT * np.arange(1, n + 1)), -np.inf)
        rows.append(np.logaddexp(joined, np.append(-np.inf, rows[n])))
    return rows


def draw_tables(customers: np.ndarray, opening: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Numbers of tables for pairs with so many customers, where each table has the weight ``opening``.

    Above EXACT_CUSTOMERS, they come from the saddle-point approximation of the same distribution.
    """
    tables = np.ones(len(customers), np.int64)
    order = customers.argsort(kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, rows in zip(sizes.tolist(), np.split(order, starts[1:])):
        if 1 < n <= EXACT_CUSTOMERS:
            weights = _seatings()[n] + np.log(opening[rows, None]) * np.arange(1, n + 1)
            total = np.exp(weights - weights.max(1, keepdims=True)).cumsum(1)
            tables[rows] = 1 + (total < random.random((len(rows), 1)) * total[:, -1:]).sum(1)
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    if len(many):
        n, z = customers[many].astype(float), opening[many]
        low, high = np.full(len(n), -700.0), np.zeros(len(n))    # log of the distance of the saddle point from 1
        for _ in range(60):
            middle = (low + high) / 2
            above = np.log(z) + np.log1p(-np.exp(middle)) - (1 - DISCOUNT) * middle > np.log(n)
            low, high = np.where(above, middle, low), np.where(above, high, middle)
        gap = np.exp(low)
        mean = z * (1 - gap ** DISCOUNT) / DISCOUNT
        spread = np.sqrt(np.maximum(mean - n / (1 + (1 - DISCOUNT) * (1 - gap) / gap), 0))
        few = mean < 30                          # then one table holds nearly all customers
        drawn = np.where(few, 1 + random.poisson(np.where(few, mean, 0)), np.rint(random.normal(mean + 1 - mean / n, spread)))
        tables[many] = np.clip(drawn, 1, customers[many])
    return tables


def _parent(orders: np.ndarray, sure: np.ndarray, known: int, total: float) -> np.ndarray:
    """Probability of words with so many ``orders`` in the parent, ``sure`` of them beyond its discount."""
    spare = PARENT_STRENGTH + PARENT_DISCOUNT * known
    fallback = np.where(orders > 0, (1 - UNKNOWN_SHARE) / max(1, known), UNKNOWN_SHARE)
    return (np.where(orders > 0, sure, 0.0) + spare * fallback) / (PARENT_STRENGTH + total)


# What cells and homes tell each other; the notes a cell keeps for itself have the home -1.
LETTERS = "cell int, home int, total long, keys binary, values binary"
PAIRS = "cell int, block long, contexts binary, words binary, n binary"
SIZES = ("tokens", "known", "alone", "tables")
TOKENS = PAIRS + ", places binary, runs binary, texts binary, ids binary, sums binary"


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")])


def _cells(contexts: np.ndarray, words: np.ndarray, side: int) -> np.ndarray:
    """The cell of each pair, in a grid of ``side`` rows and columns."""
    return (mix(contexts) % np.uint64(side) * np.uint64(side) + mix(words, 1) % np.uint64(side)).astype(np.int32)


def _by_home(keys: np.ndarray, kind: int, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts (kind 0) or words (1) in the order of their homes, the place of each key among them,
    the homes and their first places."""
    distinct, which = np.unique(keys, return_inverse=True)
    homes = (mix(distinct, kind) % np.uint64(side ** 2)).astype(np.int64) + kind * side ** 2
    order = homes.argsort(kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return distinct[order], place[which], *np.unique(homes[order], return_index=True)


def _letters(cell: int, pairs: tuple[np.ndarray, np.ndarray], columns: list[np.ndarray], side: int) -> Iterator[tuple]:
    """A cell's sums of each column by context and by word, for their homes."""
    for kind, keys in enumerate(pairs):
        distinct, place, homes, firsts = _by_home(keys, kind, side)
        sums = np.stack([np.bincount(place, column, len(distinct)) for column in columns]).astype(np.int64)
        for home, first, end in zip(homes.tolist(), firsts, [*firsts[1:], len(distinct)]):
            yield cell, home, 0, _pack(distinct[first:end]), _pack(sums[:, first:end].ravel())


def _answers(letters: pd.DataFrame, pairs: tuple[np.ndarray, np.ndarray], side: int, columns: int, kind: type) -> list[np.ndarray]:
    """What the homes of each pair's context and word have answered to :func:`_letters`."""
    letters = letters[letters["home"] >= 0].sort_values("home")
    of_words = letters["home"] >= side ** 2
    answers = []
    for kind_of_key, (keys, chosen) in enumerate(zip(pairs, (~of_words, of_words))):
        values = [_unpack(packed, kind).reshape(columns, -1) for packed in letters["values"][chosen]]
        answers.append(np.concatenate([np.zeros((columns, 0), kind), *values], axis=1)[:, _by_home(keys, kind_of_key, side)[1]])
    return answers


def _read(letters: pd.DataFrame, columns: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys in a home's letters, sums of their columns, and which keys each letter holds."""
    keys = [_unpack(packed, np.uint64) for packed in letters["keys"]]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.concatenate([_unpack(packed, np.int64).reshape(columns, -1) for packed in letters["values"]], axis=1)
    sums = np.stack([np.bincount(which, column, len(distinct)) for column in values])
    return distinct, sums, np.split(which, np.cumsum([len(part) for part in keys])[:-1])


def _pairs(row: pd.Series) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Contexts and words of a cell's pairs, and how often training texts have them."""
    return (_unpack(row["contexts"], np.uint64), _unpack(row["words"], np.uint64)), _unpack(row["n"], np.int64)


def _post(pairs: DataFrame, side: int, columns: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Letters of all cells with the columns that are made from the pairs' numbers."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                keys, n = _pairs(row)
                yield _frame(list(_letters(row["cell"], keys, columns(n), side)), LETTERS)

    return pairs.mapInPandas(write, LETTERS)


def _sample(pairs: DataFrame, side: int) -> tuple[DataFrame, int, int, float]:
    """Sample the seating of ``pairs``, one row of PAIRS for each cell.

    Gives what :func:`_probabilities` needs: letters to each cell, and numbers of training tokens, known words and tables.
    """
    def count(letters: pd.DataFrame) -> pd.DataFrame:
        keys, (n, alone, shared), _ = _read(letters, 3)
        home, kept = letters["home"].iloc[0], (alone > 0) & (shared > 0)
        sizes = [int(size) for size in (n.sum(), (n > 0).sum(), alone.sum(), shared.sum())] if home >= side ** 2 else [0] * 4
        return pd.DataFrame([(-1, home, 0, _pack(keys[kept]), _pack(alone[kept].astype(np.int64)), *sizes)],
                            columns=["cell", "home", "total", "keys", "values", *SIZES])

    def share(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                (contexts, words), n = _pairs(row)
                if (n > 1).any():
                    yield _frame([(row["cell"], -1, *(_pack(part[n > 1]) for part in (contexts, words, n)))], PAIRS)

    def serve(sweep: int, total: int):
        def answer(letters: pd.DataFrame) -> pd.DataFrame:
            _, (orders,), which = _read(letters, 1)
            home = int(letters["home"].iloc[0])
            random = np.random.default_rng([sweep, home])
            drawn = (random.gamma(orders + STRENGTH / DISCOUNT) if home < side ** 2
                     else _parent(orders, random.gamma(orders - PARENT_DISCOUNT), known, total))
            return _frame([(cell, home, 0, None, _pack(drawn[part])) for cell, part in zip(letters["cell"], which) if cell >= 0], LETTERS)
        return answer

    def draw(sweep: int):
        def seat(pairs: pd.DataFrame, letters: pd.DataFrame) -> pd.DataFrame:
            cell = int(pairs["cell"].iloc[0])
            keys, n = _pairs(pairs.iloc[0])
            (gains,), (shares,) = _answers(letters, keys, side, 1, np.float64)
            tables = draw_tables(n, gains * shares * DISCOUNT, np.random.default_rng([sweep, 2 * side ** 2 + cell]))
            return _frame([(cell, -1, tables.sum(), None, _pack(tables)), *_letters(cell, keys, [tables], side)], LETTERS)
        return seat

    def tell(pairs: pd.DataFrame, seatings: pd.DataFrame) -> pd.DataFrame:
        keys, n = _pairs(pairs.iloc[0])
        return _frame(list(_letters(int(pairs["cell"].iloc[0]), keys, [_seated(n, seatings), n], side)), LETTERS)

    def add(letters: pd.DataFrame) -> pd.DataFrame:
        _, sums, which = _read(letters, 2)
        return _frame([(cell, home, 0, None, _pack(sums[:, part].astype(np.int64).ravel()))
                       for cell, home, part in zip(letters["cell"], letters["home"], which)], LETTERS)

    sizes = pin(_post(pairs, side, lambda n: [n, n == 1, n > 1]).groupBy("home")
                .applyInPandas(count, LETTERS + "".join(f", {name} long" for name in SIZES)), "sizes")
    tokens, known, alone, tables = (size or 0 for size in sizes.agg(*map(F.sum, SIZES)).first())
    alone_at_home = sizes.select("cell", "home", "total", "keys", "values")
    shared = pin(pairs.mapInPandas(share, PAIRS), "shared")
    letters, totals, seatings = _post(shared, side, lambda n: [n > 1]), [], []
    for sweep in range(BURN_IN + SAMPLES):
        answers = (letters.filter("home >= 0").union(alone_at_home).groupBy("home")
                   .applyInPandas(serve(sweep, alone + tables), LETTERS))
        letters = pin(shared.groupBy("cell").cogroup(answers.groupBy("cell")).applyInPandas(draw(sweep), LETTERS), "letters")
        tables = letters.agg(F.sum("total")).first()[0] or 0
        totals.append(alone + tables)
        seatings.append(letters.filter("home < 0"))
    seated = reduce(DataFrame.union, seatings[BURN_IN:])
    told = pairs.groupBy("cell").cogroup(seated.groupBy("cell")).applyInPandas(tell, LETTERS)
    answers = told.groupBy("home").applyInPandas(add, LETTERS)
    return pin(answers.union(seated), "seating"), tokens, known, sum(totals[BURN_IN:]) / SAMPLES


def _seated(n: np.ndarray, letters: pd.DataFrame) -> np.ndarray:
    """Numbers of tables of a cell's pairs, summed over all samples."""
    tables = np.where(n > 1, 0, n * SAMPLES)
    for values in letters["values"][letters["home"] < 0]:
        tables[n > 1] += _unpack(values, np.int64)
    return tables


def _probabilities(pairs: pd.Series, letters: pd.DataFrame, side: int, known: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a cell, how often training texts have its word, and the word's probability after the context."""
    keys, n = _pairs(pairs)
    (context_orders, customers), (orders, count) = _answers(letters, keys, side, 2, np.int64)
    new, orders = STRENGTH + DISCOUNT * context_orders / SAMPLES, orders / SAMPLES
    share = _parent(orders, orders - PARENT_DISCOUNT, known, total)
    return count, (n - DISCOUNT * _seated(n, letters) / SAMPLES + new * share) / (STRENGTH + customers)


def learn(pairs: DataFrame, side: int = LEAST_SIDE) -> tuple[DataFrame, int, int]:
    """The ``pairs`` (context, word, n) with their probability ``p`` and their word's ``count``; numbers of training
    tokens and known words."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=_cells(*(frame[name].to_numpy(np.int64).view(np.uint64) for name in ("context", "word")), side))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        return _frame([(rows["cell"].iloc[0], -1, *(_pack(rows[name].to_numpy(np.int64)) for name in ("context", "word", "n")))], PAIRS)

    def rate(pairs: pd.DataFrame, letters: pd.DataFrame) -> pd.DataFrame:
        (contexts, words), n = _pairs(pairs.iloc[0])
        count, p = _probabilities(pairs.iloc[0], letters, side, known, total)
        return pd.DataFrame({"pair": (contexts ^ words).view(np.int64), "n": n, "count": count, "p": p})

    cells = pin(pairs.select("context", "word", "n").mapInPandas(place, "context long, word long, n long, cell int")
                .groupBy("cell").applyInPandas(gather, PAIRS), "pairs")
    letters, tokens, known, total = _sample(cells, side)
    return (cells.groupBy("cell").cogroup(letters.groupBy("cell"))
            .applyInPandas(rate, "pair long, n long, count long, p double"), tokens, known)


def _split_texts(documents: DataFrame, size: int, side: int) -> DataFrame:
    """Tokens of (row, id, text, trained), packed by block of texts and cell.

    What frequent words add to the sums of their texts is known at once; it travels with one of the block's cells.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_words(documents, size))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value["word"].to_numpy(), frequent.value["n"].to_numpy()
        for batch in batches:
            for start, texts in blocks(batch.column(2)):
                words, text = _tokens(texts)
                sums = np.zeros((3, len(texts)))
                sums[0] = np.bincount(text, minlength=len(texts))
                if len(known):
                    place = np.minimum(known.searchsorted(words), len(known) - 1)
                    short = known[place] == words
                    words = np.where(short, place.astype(np.uint64), words)
                    sums[1] = np.bincount(text[short], minlength=len(texts))
                    sums[2] = np.bincount(text[short], np.log10(counts + 0.1)[place[short]], len(texts))
                contexts = np.where(np.diff(text, prepend=-1) != 0, words[-1], np.roll(words, 1))
                cells = _cells(contexts, words, side)
                order = (mix(contexts) >> np.uint64(32) << np.uint64(32) | mix(words, 1) >> np.uint64(32)).argsort()
                order = order[cells[order].argsort(kind="stable")]
                cells, contexts, words, text = cells[order], contexts[order], words[order], text[order]
                new = np.flatnonzero((np.diff(cells, prepend=-1) != 0) | (contexts != np.roll(contexts, 1)) | (words != np.roll(words, 1)))
                trained = batch.column(3).slice(start, len(texts)).to_numpy(zero_copy_only=False)
                n, runs = np.add.reduceat(trained[text].astype(np.int64), new), np.diff(new, append=len(text))
                block = batch.column(0)[start].as_py()
                own = block % side ** 2
                rows = []
                for cell in np.union1d(cells[new], [own]).tolist():
                    pairs = slice(*np.searchsorted(cells[new], [cell, cell + 1]))
                    tokens = slice(*np.searchsorted(cells, [cell, cell + 1]))
                    ids = batch.column(1).slice(start, len(texts)).to_numpy(zero_copy_only=False) if cell == own else None
                    rows.append((cell, block, _pack(contexts[new][pairs]), _pack(words[new][pairs]), _pack(n[pairs]), None, _pack(runs[pairs]),
                                 _pack(text[tokens]), None if ids is None else _pack(ids), None if ids is None else _pack(sums.ravel())))
                yield pa.RecordBatch.from_pandas(_frame(rows, TOKENS), pa.schema([
                    (name, {"int": pa.int32(), "long": pa.int64()}.get(kind, pa.binary()))
                    for name, kind in (column.split() for column in TOKENS.split(", "))]), preserve_index=False)

    return documents.mapInArrow(split, TOKENS)


def _gather_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Count the pairs of one cell over all blocks of texts; tokens then name pairs by their place."""
    parts = [_pairs(row) for _, row in rows.iterrows()]
    contexts, words = (np.concatenate([keys[side] for keys, _ in parts]) for side in (0, 1))
    order = np.lexsort((mix(words, 1), mix(contexts)))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(contexts[order]) != 0) | (np.diff(words[order]) != 0)
    place = np.empty_like(order)
    place[order] = np.cumsum(new) - 1
    n = np.bincount(place, np.concatenate([n for _, n in parts]), new.sum()).astype(np.int64)
    places = np.split(place, np.cumsum([len(n) for _, n in parts])[:-1])
    rows = rows.assign(contexts=None, words=None, n=None, places=[_pack(np.diff(part, prepend=0)) for part in places])
    pairs = (rows["cell"].iloc[0], -1, _pack(contexts[order][new]), _pack(words[order][new]), _pack(n), *[None] * 5)
    return pd.concat([_frame([pairs], TOKENS).astype(object), rows.astype(object)])


def _merge_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up what all cells found for the texts of one block."""
    own = rows[rows["ids"].notna()].iloc[0]
    ids = _unpack(own["ids"], np.int64)
    tokens, known, base = _unpack(own["total"], np.float64).reshape(3, -1)
    total = np.stack([known, base, np.zeros(len(ids))])
    for texts, sums in zip(rows["texts"], rows["sums"]):
        total[:, np.cumsum(_unpack(texts, np.int64))] += _unpack(sums, np.float64).reshape(3, -1)
    return pd.DataFrame({"doc_id": ids, "tokens": tokens, **dict(zip(("known", "base", "score"), total))})


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffled data of each table as soon as that is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def score_texts(documents: DataFrame, trained: Column) -> DataFrame:
    """Learn from the documents that are ``trained`` and score all.

    One row per document: doc_id, n_tokens, n_known, train_tokens, the log10 probability of its text (``score``),
    and that by smoothed word frequencies alone (``base_score``).
    """
    documents = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text",
                                 F.coalesce(trained, F.lit(False)).alias("trained"))
    size = documents.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 0
    side = max(LEAST_SIDE, math.ceil(math.sqrt(size / CELL_BYTES)))
    with _shuffles_freed(documents.sparkSession):
        cells = pin(_split_texts(documents, size, side).groupBy("cell").applyInPandas(_gather_cell, TOKENS), "tokens")
        letters, tokens, known, total = _sample(cells.filter("block < 0").select("cell", "block", "contexts", "words", "n"), side)

    def score(rows: pd.DataFrame, letters: pd.DataFrame) -> pd.DataFrame:
        pairs = rows[rows["block"] < 0].iloc[0]
        count, p = _probabilities(pairs, letters, side, known, total)
        rare = _unpack(pairs["words"], np.uint64) >= SHORT_KEYS
        values = (rare & (count > 0), np.where(rare, np.log10(count + 0.1), 0), np.log10(p))
        results = []
        for _, row in rows[rows["block"] >= 0].iterrows():
            place = np.repeat(np.cumsum(_unpack(row["places"], np.int64)), _unpack(row["runs"], np.int64))
            present, where = np.unique(_unpack(row["texts"], np.int64), return_inverse=True)
            sums = np.stack([np.bincount(where, value[place], len(present)) for value in values])
            sums[2] = sums[2].astype(np.float32)         # single precision is enough here and packs better
            results.append((row["block"], row["ids"], row["sums"], _pack(np.diff(present, prepend=0)), _pack(sums.ravel())))
        return pd.DataFrame(results, columns=["block", "ids", "total", "texts", "sums"])

    sums = (cells.groupBy("cell").cogroup(letters.groupBy("cell"))
            .applyInPandas(score, "block long, ids binary, total binary, texts binary, sums binary")
            .groupBy("block").applyInPandas(_merge_block, "doc_id long, tokens double, known double, base double, score double"))
    even = float(np.log10(tokens + 0.1 * (known + 1)))
    return sums.select("doc_id", F.round("tokens").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"),
                       F.lit(tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("tokens") * even).alias("base_score"), "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of nine of ten folds."""
    held_out = id_remainder("doc_id", 10) == 0
    return (score_texts(read_table(spark, folder, "documents"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                    F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))
