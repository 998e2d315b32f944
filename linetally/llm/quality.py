"""Quality filtering by weak supervision.

Several simple rules look at each document. Every rule votes for keeping it, votes against
it, or abstains. How far a rule can be trusted is not set by hand: expectation-maximisation
over the counts of vote patterns estimates, without labels, how often each rule votes either
way on good and on bad documents. Without a limit, the most common fault alone would explain
"bad" best, and all others would pass as good; so no rule is believed to be wrong about more
than a small share of good documents. The votes then give each document a probability of being
good. Everything is a DataFrame expression or aggregate.

A null text counts as empty. Two three-word windows are taken as equal when the 64-bit
hashes of their words agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import SPACES, pin, read_table

# What a rule needs to see to vote against a document, and to vote for it.
RULES = {
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 15 * n_words",
                    "word_chars between 3 * n_words and 10 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.6 * n_lines", "n_dup_lines < 0.4 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.3 * n_words"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    "exclamations": ("n_exclamations > 0.1 * n_words", "n_exclamations < 0.02 * n_words"),
}
VOTES = (-1, 0, 1)
# Starting belief about all rules: a rule rarely votes against a good document, while a bad one,
# which has only some of the faults, still gets many votes for it.
ON_GOOD = {1: 0.9, 0: 0.095, -1: 0.005}
ON_BAD = {1: 0.7, 0: 0.1, -1: 0.2}
GOOD_SHARE = 0.8
MOST_WRONG = 0.005           # a rule never votes against more than this share of good documents
PRIOR_SHARE = 0.02           # weight of that starting belief, as a share of all documents


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, unwanted: str) -> Column:
    """Number of characters that are left without the unwanted ones."""
    return F.length(F.regexp_replace(text, unwanted, "")).cast("long")


def _words_in_repeats(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(windows: Column) -> Column:
        same = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"])
                        | (F.get(windows, i + 1)["hash"] == w["hash"]))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.size(hashes) - 2),
                              lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long"))
                    .otherwise(_let(F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
                                    lambda ordered: _let(repeated_starts(ordered), covered))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda hashes: F.when(F.size(hashes) < 3, F.lit(0).cast("long")).otherwise(count(hashes)))


def text_measures(text: Column) -> Column:
    """Counts that the rules look at, as one struct."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _words_in_repeats(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda line: F.struct(
        F.size(line).cast("long").alias("n_lines"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    _count(whole, r"[^#*$%&|<>]+").alias("n_symbols"),
                    _count(whole, r"\P{Lu}+").alias("n_capitals"),
                    _count(whole, r"[^!]+").alias("n_exclamations"))


def with_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with a struct ``measures`` of all counts."""
    m = F.col("measures")
    return (documents.withColumn("measures", text_measures(F.col(text_col)))
            .withColumn("measures", F.struct("measures.words.*", "measures.lines.*", m["n_symbols"].alias("n_symbols"),
                                             m["n_capitals"].alias("n_capitals"),
                                             m["n_exclamations"].alias("n_exclamations"))))


def votes() -> Column:
    """Each rule's vote on the row's ``measures``: 1 to keep, -1 to reject, 0 to abstain."""
    def of(condition: str) -> Column:
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words",
                     "n_capitals", "n_exclamations"):
            condition = condition.replace(f"{name} ", f"measures.{name} ")
            if condition.endswith(name):
                condition = f"{condition[:-len(name)]}measures.{name}"
        return F.expr(condition)

    return F.struct(*[F.when(of(against), -1).when(of(favour), 1).otherwise(0).alias(rule)
                      for rule, (against, favour) in RULES.items()])


class RuleTrust:
    """How often each rule casts each vote on good and on bad documents, and the share of good ones."""

    def __init__(self, good_share: float, good: dict[tuple[str, int], float], bad: dict[tuple[str, int], float]):
        self.good_share, self.good, self.bad = good_share, good, bad

    @classmethod
    def start(cls) -> RuleTrust:
        return cls(GOOD_SHARE, {(rule, vote): ON_GOOD[vote] for rule in RULES for vote in VOTES},
                   {(rule, vote): ON_BAD[vote] for rule in RULES for vote in VOTES})

    def probability(self) -> Column:
        """Probability that the row with these ``votes`` is good.

        The weights stand in one array, which Spark passes to its compiled code as data; written as
        numbers of their own they would make it compile new code for every estimate.
        """
        prior = math.log(self.good_share / (1 - self.good_share)) / len(RULES)
        weights = F.array(*[F.lit(prior + math.log(self.good[rule, vote] / self.bad[rule, vote])) for rule in RULES for vote in VOTES])
        odds = [F.get(weights, F.col(f"votes.{rule}") + (len(VOTES) * n + 1)) for n, rule in enumerate(RULES)]
        return 1 / (1 + F.exp(-sum(odds[1:], odds[0])))


def learn_trust(voted: DataFrame, rounds: int = 20) -> RuleTrust:
    """Estimate the rules' trust from the ``votes`` of all rows by expectation-maximisation.

    The rows are first counted by vote pattern, of which there are at most 3 to the number of rules.
    """
    patterns = pin(voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    cast = patterns.select("votes", "n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"votes.{rule}").alias("vote")) for rule in RULES])).alias("cast"))
    start = trust = RuleTrust.start()
    for _ in range(rounds):
        p = trust.probability()
        sums = cast.groupBy("cast").agg(F.sum(F.col("n") * p).alias("good"), F.sum(F.col("n") * (1 - p)).alias("bad")).collect()
        if not sums:
            return start                         # no rows
        seen = {(kind, *row["cast"]): row[kind] for row in sums for kind in ("good", "bad")}
        total = {kind: sum(row[kind] for row in sums) / len(RULES) for kind in ("good", "bad")}
        prior = PRIOR_SHARE * (total["good"] + total["bad"]) + 1
        share = lambda kind, believed: {
            (rule, vote): (seen.get((kind, rule, vote), 0) + prior * believed[rule, vote]) / (total[kind] + prior)
            for rule in RULES for vote in VOTES}
        good = share("good", start.good)
        good |= {(rule, -1): min(good[rule, -1], MOST_WRONG) for rule in RULES}
        before, trust = trust, RuleTrust((total["good"] + prior * start.good_share) / (total["good"] + total["bad"] + prior),
                                         good, share("bad", start.bad))
        if abs(before.good_share - trust.good_share) < 1e-5:
            break
    return trust


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return F.expr("measures.n_words < 50 or 100 * measures.n_repeat_words > 50 * measures.n_words")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass the base checks and are probably good, with their own columns."""
    own = [F.col(f"document.`{c}`") for c in documents.columns]
    # Written with their measures, which a filter on them would otherwise make Spark compute anew for every use.
    voted = pin(with_measures(documents.select(F.struct(*documents.columns).alias("document")), "document.text"),
                "measured-documents").withColumn("votes", votes())
    trust = learn_trust(voted)
    return voted.filter(~base_failed() & (trust.probability() >= 0.5)).select(*own)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, its probability of being good, and the verdict."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = pin(with_measures(documents).drop("text"), "text-measures").withColumn("votes", votes())
    trust = learn_trust(measured)
    return (measured.withColumn("probability", trust.probability())
            .select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
                    "measures.n_repeat_words", base_failed().alias("base_failed"),
                    (~base_failed() & (F.col("probability") >= 0.5)).alias("kept"), "probability"))
