"""Vector codes, hard negatives and token files against plain computations, on small rows made up for the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm import hard_negatives, token_files, vector_codes
from linetally.llm.whole_vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD = [(9001, None, 1), (9002, [], 1), (9003, [math.nan] * 8, 1), (9004, [None] + [1.0] * 7, 1), (9005, [math.inf] * 8, 1)]


def vectors(seed: int, count: int, width: int = 8) -> list[tuple]:
    """Clustered vectors with many equal ones; a few have no label."""
    random = np.random.default_rng(seed)
    values = random.normal(size=(12, width))[random.integers(0, 12, count)] + random.normal(scale=0.2, size=(count, width))
    values[count // 2: count * 2 // 3] = values[0]
    return [(n, [float(x) for x in row], None if n % 17 == 5 else n % 3) for n, row in enumerate(values)]


def floored(rows: list[tuple]) -> np.ndarray:
    return np.floor(256 * np.array([row[1] for row in rows])).astype(np.int64)


def test_the_tree_finds_the_first_of_the_nearest_entries():
    random = np.random.default_rng(1)
    for width, spread in ((2, 3), (4, 40)):
        entries, queries = random.integers(-spread, spread, (64, width)), random.integers(-spread, spread, (3000, width))
        squares = ((queries[:, None] - entries) ** 2).sum(2)
        number, square = vector_codes.SplitTree(entries).nearest(queries)
        assert (number == squares.argmin(1)).all() and (square == squares.min(1)).all()


def test_codes_equal_plain_quantisation(spark):
    rows = vectors(2, 400)
    table = spark.createDataFrame(rows + ODD + rows[:3], SCHEMA).withColumn("code", F.lit("x")).repartition(5)
    codes, books = vector_codes.compress(table, parts=4)
    values = floored(sorted(rows + rows[:3]))
    parts = values.reshape(len(values), 4, 2).transpose(1, 0, 2)
    wanted = parts[:, :64].copy()
    for last in (False, False, True):
        squares = ((parts[:, :, None] - wanted[:, None]) ** 2).sum(3)
        nearest = squares.argmin(2)
        if not last:
            for part, entry in {(p, e) for p in range(4) for e in nearest[p]}:
                own = parts[part, nearest[part] == entry]
                wanted[part, entry] = own.sum(0) // len(own)
    assert (books == wanted).all()
    got = sorted((row.vec_id, tuple(row.code), row.error) for row in codes.collect())
    ids = [row[0] for row in sorted(rows + rows[:3])]
    assert got == sorted(zip(ids, map(tuple, nearest.T.tolist()), squares.min(2).sum(0).tolist()))


def test_no_vectors_give_no_codes(spark):
    codes, books = vector_codes.compress(spark.createDataFrame(ODD, SCHEMA))
    assert codes.count() == 0 and books.size == 0
    assert whole_vectors(spark.createDataFrame([(1, [1e30, -0.001], 1)], SCHEMA)).first().vector == [1 << 22, -1]


@pytest.mark.parametrize("shard_rows,wave_rows", [(8192, 16384), (90, 7)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, shard_rows, wave_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "WAVE_ROWS", wave_rows)
    rows = vectors(3, 600)
    table = spark.createDataFrame(rows + ODD + rows[:30] + [(9006, [1.0] * 3, 1)], SCHEMA).withColumn("rank", F.lit("x"))
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 20 == 0)
    rows = [row for row in rows if row[2] is not None]
    ids, labels, values = np.array([row[0] for row in rows]), np.array([row[2] for row in rows]), floored(rows)
    wanted = set()
    for anchor in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [n for n in order if labels[n] == labels[anchor] and n != anchor][:5]:
            high = scores[positive]
            fits = [n for n in order if labels[n] != labels[anchor] and 80 * high <= 100 * scores[n] <= 100 * high]
            wanted |= {(ids[anchor], ids[positive], rank, ids[n], high, scores[n]) for rank, n in enumerate(fits[:5], 1)}
    assert len(wanted) > 100 and sorted(map(tuple, got.collect())) == sorted(wanted)


def test_no_anchors_give_no_negatives(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame(ODD, SCHEMA), F.col("vec_id") > 0).count() == 0
    assert hard_negatives.mine_negatives(spark.createDataFrame([(1, [0.0, 0.0], 1), (2, [0.0, 0.0], 2)], SCHEMA), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


TEXTS = ["Hello, WORLD!", None, "", " ", "it's 3.14...\n\nÉté́ ΑΣ. ΑΣ", "a" * 5000, "tab\tand　wide\x1cspace ́x", "###. 中文。 don'T?!",
         "<|endoftext|> is text", "Hello, WORLD!", "word " * 30_000]


def test_files_give_back_the_ids_of_the_tokenizer(spark, scratch, monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "FILE_BYTES", 2000)         # several files
    rows = [(7 * n % 101, TEXTS[n % len(TEXTS)]) for n in range(90)] + [(5, "again"), (5, "again"), (None, "nobody")]
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("start", F.lit("x")).repartition(4)
    token_files.write_tokens(table, f"{scratch}/tokens", tokenizer)
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    ids = lambda text: plain.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
    got = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda row: row.start)
    assert [row.start for row in got] == [0, *np.cumsum([row.n_tokens for row in got])[:-1]]
    assert [row.doc_id for row in got] == sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert sorted((row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in got) == \
        sorted((doc_id, ids(text)) for doc_id, text in rows if doc_id is not None)
    few = token_files.read_tokens(spark, f"{scratch}/tokens", wanted=[5, 14]).collect()
    assert sorted(few) == sorted(row for row in got if row.doc_id in (5, 14))


def test_an_empty_table_gives_empty_files(spark, scratch, tokenizer):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_another_dictionary_is_refused():
    with pytest.raises(ValueError):
        list(token_files.read_file(b"token-ids/1 00 0 0\n", b"other"))
