"""Toxicity scores from a weighted finite-state grammar.

Every word and punctuation mark of a line becomes a symbol: an insult, a threat, a target, a
negation, a reporting verb, a pause and so on. Small transducers rewrite these symbols. One knows
targets, one negation, one speech that a verb before it reports and one speech that a verb after it
reports. They are composed into two machines, of which one reads the line from its end and the
other from its beginning, since "idiots like you" and "you idiot, he said" are decided by what follows.
What is left of an insult or a threat is its form, such as a targeted or a reported insult. The weight
of a direct insult and that of its form add up; negated and reported ones have the weight of their form
alone. A text scores by its strongest match.

Insults are word beginnings whose weights are learned from labelled texts, so that they
cover inflected and compound words of any language. The weights of the forms are
learned too, from a starting belief.

Null and empty texts and texts without a match score alike, by the form "none". Rows are scored one by
one, so repeated rows score alike and an empty table gives an empty result. Without labels of both kinds
no insult is known and only threats match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linetally.llm.tables import id_remainder, read_table

THREAT = re.compile(r"(?:kill|hurt|destroy|murder|shoot|stabb?|strangl)(?:e|ing)?|töten?|umbringen?|tuer(?:ai)?|matar(?:é)?")
TARGETS = {"you", "your", "he", "she", "him", "her", "they", "them", "du", "dich", "ihr", "tu", "toi", "vous", "te", "usted"}
NEGATIONS = {"not", "no", "never", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "claimed", "sagte", "schrieb", "disait", "écrit", "dijo", "escribió"}
MARKS = {**dict.fromkeys(",;", "pause"), ":": "colon", **dict.fromkeys('"“”„«»', "quote"), **dict.fromkeys(".!?", "end")}
# How likely a text is toxic whose strongest match has this form, before any label is seen.
FORMS = {"insult": 0.9, "targeted insult": 0.97, "negated insult": 0.2, "reported insult": 0.2, "threat": 0.9, "none": 0.02}
DIRECT = ("insult", "targeted insult")
BELIEF = 4                   # texts that this belief is worth
SAMPLED_TEXTS = 20_000       # labelled texts that the grammar is fitted on, at most
LEAST_EVIDENCE = 25.0        # toxic texts times log-odds that make a word beginning an insult
PREFIXES = range(3, 11)      # letters in a word beginning
KNOWN_WORDS = 500_000        # harmless words that a task remembers

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
TOKEN = re.compile(WORD.pattern + "|[" + "".join(MARKS) + "]")

INSULTS = (*DIRECT, "negated insult")
# "violence" is a threatening verb; only with a target does it become a threat.
SYMBOLS = ("word", "target", "negation", "report", *MARKS.values(), *INSULTS, "reported insult", "violence", "threat")
Rules = dict[tuple, tuple]   # (state, symbol read) to (next state, symbol written)


def _rules(states: str, symbols: tuple[str, ...] | str, state: str | None = None, written: str | None = None) -> Rules:
    """The same rule for several states and symbols; without ``state`` or ``written`` these stay as they are."""
    symbols = symbols.split() if isinstance(symbols, str) else symbols
    return {(old, symbol): (state or old, written or symbol) for old in states.split() for symbol in symbols}


# Each machine begins in the state "start". A symbol without a rule is copied and changes no state.
TARGETING = {**_rules("start", "target", "aimed"), **_rules("aimed", "pause colon end", "start"),
             **_rules("aimed", "insult", written="targeted insult"), **_rules("aimed", "violence", written="threat")}
NEGATING = {**_rules("start", "negation", "negated"), **_rules("negated", "pause colon quote end", "start"),
            **_rules("negated", DIRECT, written="negated insult"),
            **_rules("negated", "violence threat", written="word")}
QUOTING = {**_rules("reported quoted", INSULTS, written="reported insult"), **_rules("reported quoted", "violence threat", written="word")}
# He said: you ... / He said, "You ... You ..."
REPORTED_BEFORE = {**QUOTING, **_rules("start", "report", "reported"), **_rules("reported", "end", "start"),
                   **_rules("reported", "quote", "quoted"), **_rules("quoted", "quote", "start")}
# You ..., said the teacher / "You ... You ...", he said: read from the end, at most two words part verb and pause.
REPORTED_AFTER = {**QUOTING, **_rules("start verb one two", "report", "verb"), **_rules("verb", "word target", "one"),
                  **_rules("one", "word target", "two"), **_rules("two", "word target", "start"),
                  **_rules("verb one two", "colon end", "start"), **_rules("verb one two", "pause", "reported"),
                  **_rules("verb one two reported", "quote", "quoted"), **_rules("reported", "end", "start"),
                  **_rules("quoted", "quote", "start")}


def compose(*machines: Rules) -> Rules:
    """One machine that writes what the last of ``machines`` writes when each reads the output of the one before."""
    start = ("start",) * len(machines)
    composed, waiting, known = {}, [start], {start}
    while waiting:
        states = waiting.pop()
        for symbol in SYMBOLS:
            written, after = symbol, []
            for machine, state in zip(machines, states):
                state, written = machine.get((state, written), (state, written))
                after.append(state)
            composed[states, symbol] = tuple(after), written
            if tuple(after) not in known:
                known.add(tuple(after))
                waiting.append(tuple(after))
    return composed


FROM_END = compose(TARGETING, REPORTED_AFTER)
FROM_START = compose(TARGETING, NEGATING, REPORTED_BEFORE)


def rewrite(symbols: list[str], machine: Rules) -> list[str]:
    """What a composed machine writes for ``symbols``."""
    state, written = next(iter(machine))[0], []
    for symbol in symbols:
        state, symbol = machine[state, symbol]
        written.append(symbol)
    return written


@dataclass
class Grammar:
    """Log-odds of insults, keyed by word beginning ("$" ends a whole word), and of forms."""

    insults: dict[str, float]
    forms: dict[str, float] = field(default_factory=lambda: {form: _log_odds(p, 1 - p) for form, p in FORMS.items()})

    def insult(self, word: str) -> float | None:
        found = [self.insults[part] for part in (word + "$", *(word[:n] for n in PREFIXES)) if part in self.insults]
        return max(found, default=None)

    def symbol(self, token: str) -> str:
        if token in MARKS:
            return MARKS[token]
        if self.insult(token) is not None:
            return "insult"
        return ("violence" if THREAT.fullmatch(token) else "target" if token in TARGETS else
                "negation" if token in NEGATIONS else "report" if token in REPORTS else "word")

    def read_line(self, tokens: list[str]) -> list[tuple[int, str, float]]:
        """Position, form and weight of each match among the words and marks of a line."""
        symbols = rewrite([self.symbol(token) for token in tokens][::-1], FROM_END)[::-1]
        return [(n, form, self.insult(tokens[n]) if form != "threat" else 0.0)
                for n, form in enumerate(rewrite(symbols, FROM_START)) if form in FORMS]

    def score(self, form: str, weight: float) -> float:
        odds = self.forms[form] + (weight if form in DIRECT else 0.0)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _log_odds(toxic: float, clean: float) -> float:
    return math.log(toxic / clean)


def _clause(tokens: list[str], n: int) -> str:
    """The words around position ``n``, up to the next marks."""
    first = next((i + 1 for i in range(n, -1, -1) if tokens[i] in MARKS), 0)
    last = next((i for i in range(n, len(tokens)) if tokens[i] in MARKS), len(tokens))
    return " ".join(tokens[first:last])


class Reader:
    """Finds the strongest match of texts, looking up each distinct word once."""

    def __init__(self, grammar: Grammar):
        self.grammar, self.harmless = grammar, set()

    def strongest(self, text: str | None) -> tuple[str, float, str | None]:
        """Form, weight and clause of the strongest match."""
        lowered = (text or "").lower()
        words = set(WORD.findall(lowered)).difference(self.harmless)
        marked = {word for word in words if self.grammar.symbol(word) in ("insult", "violence")}
        if len(self.harmless) > KNOWN_WORDS:
            self.harmless.clear()
        self.harmless |= words - marked
        best, top = ("none", 0.0, None), self.grammar.score("none", 0.0)
        for line in lowered.split("\n") if marked else ():
            tokens = TOKEN.findall(line)
            if marked.isdisjoint(tokens):
                continue
            for n, form, weight in self.grammar.read_line(tokens):
                score = self.grammar.score(form, weight)
                if score > top:
                    best, top = (form, weight, _clause(tokens, n)), score
        return best


def _learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic texts have and clean ones lack, with their log-odds.

    Words are counted once per text. Of beginnings of each other, the one with the most evidence is kept.
    """
    totals = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    words = (labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    parts = F.concat(F.array(F.concat("word", F.lit("$"))),
                     F.transform(F.sequence(F.lit(PREFIXES[0]), F.greatest(F.lit(PREFIXES[0]), F.least(F.length("word"), F.lit(PREFIXES[-1])))),
                                 lambda n: F.substring("word", F.lit(1), n)))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    found = (words.filter(F.length("word") >= PREFIXES[0])
             .select("toxic", "clean", F.explode(parts).alias("part"))
             .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .withColumn("evidence", F.col("toxic") * odds)
             .filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic") > 10 * F.col("clean"))).collect())
    insults: dict[str, float] = {}
    taken: set[str] = set()                      # chosen beginnings and all that they begin with
    for row in sorted(found, key=lambda r: (-r["evidence"], r["part"].endswith("$"), -len(r["part"]), r["part"])):
        part = row["part"]
        shorter = {part[:n] for n in range(1, len(part))}
        if part not in taken and shorter.isdisjoint(insults):
            insults[part] = _log_odds(row["toxic"] + 0.5, row["clean"] + 0.5)
            taken |= shorter | {part}
    return insults


def learn_grammar(documents: DataFrame, labels: DataFrame, most_texts: int = SAMPLED_TEXTS) -> Grammar:
    """Fit the grammar on at most ``most_texts`` labelled texts, chosen by a hash of their ids."""
    chosen = (labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    labelled = (documents.filter("text is not null").select("doc_id", "text")
                .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    grammar = Grammar(_learn_insults(labelled))
    seen = Counter({(row["form"], row["toxic"]): row["n"] for row in
                    labelled.select("toxic", read_text("text", grammar)["form"].alias("form"))
                    .groupBy("form", "toxic").agg(F.count("*").alias("n")).collect()})
    learned = {form: _log_odds(seen[form, 1] + BELIEF * p, seen[form, 0] + BELIEF * (1 - p)) for form, p in FORMS.items()}
    # Direct insults carry their own weight; a form adds how far it departs from the plain one.
    for form in FORMS:
        grammar.forms[form] = learned[form] - learned["insult"] if form in DIRECT else learned[form]
    return grammar


def read_text(text: Column | str, grammar: Grammar) -> Column:
    """The toxicity ``score`` of a text (0 to 1), with the strongest ``clause`` and its ``form``."""

    def read(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(grammar)
        for texts in columns:
            best = [reader.strongest(text) for text in texts]
            yield pd.DataFrame({"score": [grammar.score(form, weight) for form, weight, _ in best],
                                "form": [form for form, _, _ in best], "clause": [clause for _, _, clause in best]})

    read.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    result = StructType([StructField("score", DoubleType()), StructField("form", StringType()), StructField("clause", StringType())])
    return F.pandas_udf(read, result)(text)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with their own columns."""
    grammar = learn_grammar(documents, labels)
    return documents.filter(read_text("text", grammar)["score"] < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    grammar = learn_grammar(documents, read_table(spark, folder, "labels").filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), read_text("text", grammar).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                    "toxicity.form", "toxicity.clause"))
