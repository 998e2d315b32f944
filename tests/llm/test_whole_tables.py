"""The corpus pipeline and the functions that read whole tables, on a small folder made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm import language, minhash, toxicity

WORDS = ("river mill spring water field farmer sheep hill sun ground barley parent year winter road bridge runs rises waits keeps "
         "moves dries grows turns falls opens stands holds old green small quiet early late near under over behind").split()


def prose(seed: int) -> str:
    """Ninety words in random order, so that few windows of three words repeat."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, 90))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(n) for n in range(120)]
    for n in range(0, 120, 4):                   # the insult is made up for the test
        texts[n] += " You are a blorgface." * 3
    texts += [None, "", " \n", "buy $$$ now ### " * 40, texts[1], texts[1] + " again", "day after day " * 80]
    rows = [(n, text, "en", f"s{n % 3}" if n % 5 else None, len(text or "")) for n, text in enumerate(texts)]
    rows += rows[2:3]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{base}/documents.parquet"))
    (spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(120)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet"))
    return base


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: sorted(row.doc_id for row in frame.select("doc_id").collect())
    left = [ids(docs)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.pin(stage(spark, docs, folder), "tested-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append(ids(docs))
    clean = [n for n in range(120) if n % 4]
    good, harmless, distinct, mixed = map(set, left[1:])
    assert not good & {120, 121, 122, 123, 126} and set(range(120)) <= good
    assert harmless == {*clean, 124, 125} and distinct == set(clean) and len(left[3]) == len(clean)
    assert mixed <= distinct
    tokens = corpus_pipeline.run(spark, folder)
    assert ids(tokens) == left[4] and tokens.filter(F.octet_length("token_ids") == 0).count() == 0


def test_an_empty_table_passes_all_stages(spark, folder, scratch):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("query,divisor,remainder", [(toxicity.toxicity_scores, 5, 0), (language.document_languages, 4, 2)])
def test_folds_that_are_held_out(spark, folder, query, divisor, remainder):
    got = query(spark, folder).collect()
    assert len(got) == 128
    for row in got:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % divisor == remainder) and 0 <= row.score <= 1


def test_repeated_rows_share_a_group(spark, folder):
    got = {(row.doc_id, row.group_id) for row in minhash.duplicate_groups(spark, folder).collect()}
    assert {(1, 1), (124, 1), (125, 1), (2, 2)} <= got
