"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import re
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from linetally.llm import bpe, language, minhash, mixing, pitman_yor, quality, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = ("the river runs past the old mill and every spring the water rises until the lower fields are wet "
         "so the farmers move their sheep up the hill and wait for the sun to dry the ground before they sow "
         "their barley again as their parents and grandparents did in all the years that anyone remembers there")
ODD = [None, "", " \n\t ", "one", "one two  three\n\n four five", "日本 🎉 é", "a" * 5000, PROSE, PROSE, PROSE + " today"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    rows = [(n, text, lang, None if n % 4 == 3 else f"s{n % 4}", len(text or "")) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_tokens_equal_those_of_the_tokenizer_and_decode_exactly(spark, ranks):
    texts = [*ODD, "it's  3 spaces   here \n next", " lead", "trail ", "\x1c\x85 \r\n"]
    tokenizer = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(documents(spark, texts), ranks)
    got = {r.doc_id: (bytes(r.token_ids), bytes(r.text)) for r in
           encoded.select("doc_id", "token_ids", bpe.decode(encoded.token_ids, spark, ranks).alias("text")).collect()}
    for n, text in enumerate(texts):
        ids = tokenizer.encode_ordinary(text or "")
        assert got[n] == (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())


def repeated_words(words):
    places = collections.defaultdict(list)
    for n in range(len(words) - 2):
        places[tuple(words[n:n + 3])].append(n)
    return len({n + i for found in places.values() if len(found) > 1 for n in found for i in range(3)})


def test_quality_counts_and_verdicts(spark):
    junk = ["buy | now | cheap | pills | " * 15, "NOW!! FREE!! WIN!! " * 9 + PROSE.upper(), "spam spam spam eggs " * 30]
    texts = [*ODD, *junk, *[f"{PROSE} in part {n} of the tale" for n in range(40)]]
    docs = documents(spark, texts)
    measured = {r.doc_id: r.measures for r in quality.with_measures(docs).collect()}
    for n, text in enumerate(texts):
        words = WORDS.findall(text or "")
        assert measured[n].n_words == len(words)
        assert measured[n].word_chars == sum(map(len, words))
        assert measured[n].n_repeat_words == repeated_words(words)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids.isdisjoint(range(len(ODD), len(ODD) + len(junk))) and ids >= set(range(len(texts) - 40, len(texts)))


def shingles(text):
    words = WORDS.findall(text or "")
    return collections.Counter(tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))) if words else None


def test_near_duplicates_equal_brute_force(spark):
    words = PROSE.split()
    changed = [" ".join(words[:n] + ["other"] + words[n + 1:]) for n in range(0, len(words), 3)]
    twisted = [" ".join(words[n:] + words[:n]) for n in (1, 20, 30)]
    texts = [*ODD, *changed, *twisted, "again and again and again and again and so on " * 20, "one"]
    group = list(range(len(texts)))
    bags = [shingles(text) for text in texts]
    for a in range(len(texts)):
        for b in range(a):
            if bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    assert [r.group_id for r in minhash.group_duplicates(docs).orderBy("doc_id").collect()] == group
    assert sorted(r.doc_id for r in minhash.keep_one(docs).collect()) == sorted(set(group))


def test_texts_in_their_buckets_are_never_broadcast(spark):
    texts = spark.range(4).selectExpr("id as node", f"cast(repeat(if(id < 3, 'x', 'y'), {minhash.REGISTERS}) as binary) as registers")
    shared = minhash.shared_buckets(texts)
    assert "Broadcast" not in shared._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.node, r.band, r["size"]) for r in shared.collect()) == [(n, band, 3) for n in range(3) for band in range(minhash.BANDS)]


def test_one_stray_text_makes_the_work_of_a_bucket_grow_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 16)
    for texts in (200, 800):
        members = spark.range(texts).selectExpr("7L as bucket", "3 as band", "id as node")
        groups = members.filter("node > 0").selectExpr("node", "1L as component")
        blocks = minhash.mixed_blocks(members, groups, members.selectExpr("node", "cast('x' as binary) as registers"))
        sent = [block.texts for block in blocks.collect()]
        assert texts < sum(map(len, sent)) <= texts + len(sent) <= 1.1 * texts
        assert {text.node for block in sent for text in block} == set(range(texts))
        assert all(sum(text.outside for text in block) == 1 for block in sent)


def test_groups_equal_brute_force_where_copies_drift_apart(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 8)
    random = np.random.default_rng(4)
    texts = []
    for _ in range(160):                         # copies of one text with more and more words replaced
        words = (PROSE * 2).split()
        for at in random.integers(0, len(words), random.integers(0, 7)):
            words[at] = f"w{random.integers(0, 9)}"
        texts.append(" ".join(words))
    bags = [collections.Counter(tuple(words[n:n + 5]) for n in range(len(words) - 4)) for words in map(str.split, texts)]
    group = list(range(len(texts)))
    while True:
        nearer = [min(group[m] for m in range(len(texts)) if (a & bags[m]).total() >= 0.8 * (a | bags[m]).total()) for a in bags]
        if nearer == group:
            break
        group = nearer
    assert len(set(group)) > 3
    assert [r.group_id for r in minhash.group_duplicates(documents(spark, texts)).orderBy("doc_id").collect()] == group


def test_one_of_repeated_rows_is_kept(spark):
    docs = documents(spark, [PROSE, "another text", None])
    kept = minhash.keep_one(docs.union(docs).union(documents(spark, ["a second text under the first id"])))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [
        (0, "a second text under the first id"), (0, PROSE), (1, "another text"), (2, "")]


def test_mix_reaches_its_targets_and_repeats(spark):
    texts = [" ".join(["word"] * (n * 37 % 90)) for n in range(400)]
    docs = documents(spark, [*texts, None, ""])
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    taken = mixing.with_taken_copies(sized, mixing.plan_mix(sized)).collect()
    again = mixing.with_taken_copies(sized, mixing.plan_mix(sized)).collect()
    assert {(r.doc_id, r.taken_copies) for r in taken} == {(r.doc_id, r.taken_copies) for r in again}
    assert len(taken) == 402 and max(r.taken_copies for r in taken) <= 3
    targets = {r.source: r.target for r in taken}
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in taken))
    for source, target in targets.items():
        assert abs(sum(r["size"] * r.taken_copies for r in taken if r.source == source) - target) < 45
    assert mixing.mix(docs).count() == sum(r.taken_copies for r in taken)


@pytest.mark.parametrize("sorted_rows", [0, 10_000])
def test_mix_takes_the_lowest_ranks_and_prefers_long_texts(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(mixing, "SORTED_ROWS", sorted_rows)       # 0: split bins to the end
    rows = [(n // 2 if n < 40 else n, "ab"[n % 3 == 0], 300 if n % 2 else 10) for n in range(3000)]     # some ids repeat
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sized)
    taken = mixing.with_taken_copies(sized, plan).collect()
    shares = {}
    for source in "ab":
        own = sorted((r for r in taken if r.source == source and r.rest > 0), key=lambda r: r["rank"])
        fitting, words = set(), 0
        for rank, same in itertools.groupby(own, key=lambda r: r["rank"]):
            same = list(same)
            words += sum(r["size"] for r in same)
            if words > same[0].rest:
                break
            fitting |= {r.doc_id for r in same}
        extra = {r.doc_id for r in own if r.taken_copies > r.copies}
        assert fitting <= extra and len(extra - fitting) <= 1
        for r in own:
            shares.setdefault((source, r["size"]), []).append(r.doc_id in extra)
    assert shares
    for source in {source for source, _ in shares}:
        short, long = (sum(shares[source, size]) / (shares[source, size].count(False) + 1) for size in (10, 300))    # odds
        assert long > 2 * short


def test_languages_of_whole_and_mixed_texts(spark):
    german = "der fluss fließt an der alten mühle vorbei und jedes frühjahr steigt das wasser bis die wiesen nass sind"
    russian = "река течёт мимо старой мельницы и каждую весну вода поднимается"
    labelled = documents(spark, [PROSE] * 3).union(documents(spark, [german] * 3, "de")).union(documents(spark, [russian], "ru"))
    model = language.learn_languages(labelled)
    texts = [PROSE, german, russian, f"{PROSE} {german}", *ODD[:3], "12 + 34"]
    got = language.label_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.language for r in got] == ["en", "de", "ru", "en", "und", "und", "und", "und"]
    assert [s.language for s in got[3].spans] == ["en", "de"]
    assert abs(got[3].spans[1].start - len(PROSE)) < 25 and got[3].spans[1].end == len(texts[3])
    nothing = language.learn_languages(labelled.limit(0))
    assert {r.language for r in language.label_languages(documents(spark, texts), nothing).collect()} == {"und"}


def test_toxicity_learns_insults_and_reads_clauses(spark):
    # The insult is made up for the test.
    texts = [f"{PROSE} {n}" + (". you are a blorgface, really" if n % 5 == 0 else "") for n in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(200)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(docs, labels)
    asked = documents(spark, ["What blorgfaces they are", PROSE, *ODD])
    scores = {r.doc_id: r.t for r in asked.select("doc_id", toxicity.read_text("text", grammar).alias("t")).collect()}
    assert scores[0].score > 0.5 and scores[0].form == "targeted insult"
    assert all(scores[n].score < 0.5 for n in range(1, len(ODD) + 2))
    assert toxicity.drop_toxic(docs, labels).count() == 160
    nothing = toxicity.drop_toxic(docs.limit(0), labels)
    assert nothing.count() == 0 and nothing.columns == docs.columns


@pytest.mark.parametrize("text,form", [          # made up for the test
    ("You blorgface", "targeted insult"), ("blorgfaces like you", "targeted insult"), ("What a blorgface", "insult"),
    ("He is not a blorgface", "negated insult"), ("No, you blorgface", "targeted insult"),
    ("He said: you blorgface", "reported insult"), ('She wrote, "Go. You blorgface!"', "reported insult"),
    ("You blorgface, he said", "reported insult"), ('"Blorgface! Go away," said the teacher.', "reported insult"),
    ("He said hello. You blorgface", "targeted insult"), ('He said "hello", you blorgface', "targeted insult"),
    ("He said hello\nyou blorgface", "targeted insult"), ("I am killing you", "threat"), ("I will kill you", "threat"),
    ("I will not kill you", "none"), ("kill the lights", "none"), ("He said he would kill you", "none"), ("", "none"), (None, "none")])
def test_toxic_forms_depend_on_what_stands_around(text, form):
    grammar = toxicity.Grammar({"blorgface": 3.0})
    found, weight, _ = toxicity.Reader(grammar).strongest(text)
    assert found == form
    assert (grammar.score(found, weight) >= 0.5) == (form in ("insult", "targeted insult", "threat"))


def test_composed_machines_write_what_their_parts_write_in_turn():
    parts = (toxicity.TARGETING, toxicity.NEGATING, toxicity.REPORTED_BEFORE)
    for symbols in itertools.product(("target", "negation", "report", "insult", "violence", "pause", "quote", "end"), repeat=4):
        expected = list(symbols)
        for part in parts:
            state = "start"
            for n, symbol in enumerate(expected):
                state, expected[n] = part.get((state, symbol), (state, symbol))
        assert toxicity.rewrite(list(symbols), toxicity.FROM_START) == expected


def test_language_model_beats_word_frequencies_and_counts_exactly(spark):
    texts = [*ODD, *[f"{PROSE} {n}" for n in range(60)], "a word unheard of"]
    docs = documents(spark, texts)
    got = pitman_yor.score_texts(docs, docs.doc_id % 10 != 0).orderBy("doc_id").collect()
    lower = [[*WORDS.findall((text or "").lower()), None] for text in texts]
    counts = collections.Counter(word for n, words in enumerate(lower) if n % 10 for word in words)
    total, distinct = counts.total(), len(counts)
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for words, row in zip(lower, got):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert got[20].score > got[20].base_score + 10


def test_frequent_words_are_scored_by_their_context(spark):
    docs = documents(spark, ["a b " * 50, "c d " * 50, "a b", "a d"])
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, docs.doc_id < 2).collect()}
    assert got[2] > got[3] + 1


def test_text_scores_keep_less_on_disk_than_the_texts_take(spark, scratch):
    random = np.random.default_rng(5)
    texts = [" ".join(f"word{n}" for n in random.zipf(1.3, 2000) % 50_000) for _ in range(400)]     # 5 MB of made-up words
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch)
    try:
        docs = documents(spark, texts)
        assert pitman_yor.score_texts(docs, docs.doc_id % 10 != 0).count() == len(texts)
    finally:
        spark.sparkContext.setCheckpointDir(before)
    kept = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(scratch) for name in names)
    assert kept < sum(map(len, texts))


def test_probabilities_after_a_context_sum_to_one(spark):
    pairs = [(c, w, n) for c, row in enumerate([(500, 3, 1, 0, 0), (2, 0, 40, 1, 0), (0, 0, 0, 0, 0)]) for w, n in enumerate(row)]
    learned, tokens, known = pitman_yor.learn(spark.createDataFrame([(c << 8, w, n) for c, w, n in pairs], "context long, word long, n long"))
    sums = collections.Counter()
    for row in learned.collect():
        sums[row.pair >> 8] += row.p
    assert (tokens, known) == (547, 4) and all(math.isclose(sums[c], 1) for c in range(3))


@pytest.mark.parametrize("customers", [2, 200, 256, 257, 2000])
def test_numbers_of_tables_follow_their_exact_distribution(customers):
    random = np.random.default_rng(1)
    for opening in (0.5, 8.0, 100.0):
        weights = np.array([1.0])
        for n in range(1, customers):
            weights = np.append(weights * (n - pitman_yor.DISCOUNT * np.arange(1, n + 1)), 0) + opening * np.append(0, weights)
            weights /= weights.sum()
        drawn = pitman_yor.draw_tables(np.full(20_000, customers), np.full(20_000, opening), random)
        assert math.isclose(drawn.mean(), weights @ np.arange(1, customers + 1), rel_tol=0.02)


def test_pairs_with_unluckily_few_equal_registers_are_still_confirmed():
    registers = [bytes(minhash.REGISTERS), bytes(134) + b"\1" * (minhash.REGISTERS - 134)]    # 70 % are equal
    texts = [{"node": n, "component": n, "registers": row, "block": 0} for n, row in enumerate(registers)]
    kind = pa.list_(pa.struct([("node", pa.int64()), ("component", pa.int64()), ("registers", pa.binary()), ("block", pa.int32())]))
    batch = pa.RecordBatch.from_arrays([pa.array([texts], kind), pa.array([0])], names=["texts", "band"])
    assert [found.to_pylist() for found in minhash._promising_pairs([batch])] == [[{"a": 0, "b": 1}]]


def test_signatures_take_bounded_memory_however_many_texts_come_at_once():
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 99_999, 400)) for _ in range(2000)]       # 5 MB of made-up words
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(map(len, minhash._sketch_batches([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_token_ids_are_given_back_block_by_block(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 20)
    texts = [PROSE, None, "one", "two", PROSE]
    found = list(bpe.MergeReplay(ranks).encode_batches([pa.RecordBatch.from_pydict({"doc_id": range(5), "text": texts})]))
    assert [part.column(0).to_pylist() for part in found] == [[0], [1, 2, 3, 4]]
    whole = list(bpe.MergeReplay(ranks).encode_texts([text or "" for text in texts]))
    assert [ids for part in found for ids in part.column(1).to_pylist()] == whole


def test_empty_tables(spark, ranks):
    empty = documents(spark, ["x"]).limit(0)
    assert bpe.encode(empty, ranks).count() == 0
    assert minhash.group_duplicates(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert quality.keep_good(empty).count() == 0
    assert pitman_yor.score_texts(empty, empty.doc_id >= 0).count() == 0


def test_digests_are_those_of_the_text(spark, scratch):
    documents(spark, ODD).write.parquet(os.path.join(scratch, "documents.parquet"))
    got = {r.doc_id: r.decoded_sha256 for r in bpe.token_digests(spark, scratch).collect()}
    assert got == {n: hashlib.sha256((text or "").encode()).hexdigest() for n, text in enumerate(ODD)}
