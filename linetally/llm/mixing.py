"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target is at least its size
contributes all its documents once or more as certain whole copies. For the rest of the
target, its documents are ranked by a random number's odds divided by the odds of being
included, and taken in that order until the rest is used up. These odds differ within a source:
a text of many words is likelier to be included than one of few, which offers a model little context.
One more document, the one whose size comes closest to the words still missing, closes the gap.

The random numbers are hashes of the document ids, so reruns agree. Rows that repeat a
document id are taken or left together. A null text has no words; a null source is a source
of its own and comes last. Everything is a DataFrame expression, aggregate or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import WORDS, pin, read_table

WEIGHTS = (5, 2, 1)          # of the sources in code point order, repeating
MOST_COPIES = 3              # a source gives at most so many times its size
HALF_PREFERRED = 100         # words of a text whose inclusion odds are half those of a very long one
RANK_BITS, BIN_BITS = 40, 10  # of a rank, and how many of them each narrowing of the cut decides
SORTED_ROWS = 10_000         # of a source, at most, unless they share the first RANK_BITS of their ranks


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its size, target, certain copies and the rest of the target.

    Targets share all words by weight. A source stops at its most copies and what is left is
    shared again among the others, which comes to ``min(most, level * weight)`` with one level
    for all; the level is the largest of those at which the first sources stop.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))) \
        / F.sum("weight").over(onward)
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(in_order))
            .withColumn("weight", weight)
            .withColumn("most", MOST_COPIES * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
            .select(F.col("source").alias("plan_source"), "source_no", "source_size", "target", "copies", "rest"))


def _with_rank(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The rows with their source's plan and their ``rank``, between 0 and 1.

    The rank grows with the random odds over the inclusion odds. A factor that all inclusion odds of a
    source share doesn't change its order, so they need no scaling to the rest.
    """
    chance = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    included = F.col("rest") / F.col("source_size")
    preference = (F.col("size") + 1) / (F.col("size") + HALF_PREFERRED)
    odds = (chance / (1 - chance)) * ((1 - included) / included) / preference
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("rank", F.when(F.col("rest") > 0, odds / (1 + odds))))


def _find_cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the first rank that no longer fits into its rest, and the words of all ranks before it.

    The bin of ranks in which the rest runs out is split again until few rows are left in it. Only these
    are sorted, so a source may hold any share of all rows.
    """
    place = F.least(F.floor(F.col("rank") * (1 << RANK_BITS)), F.lit((1 << RANK_BITS) - 1))
    inside = ranked.select("source_no", "rank", "size", "rest", place.alias("place"), F.lit(0).cast("long").alias("before"))
    for bits in range(RANK_BITS - BIN_BITS, -1, -BIN_BITS):
        bins = (inside.groupBy("source_no", F.shiftright("place", bits).alias("bin"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("rest").alias("rest"), F.first("before").alias("before")))
        earlier = F.sum("words").over(Window.partitionBy("source_no").orderBy("bin")) - F.col("words")
        last = pin(bins.withColumn("before", F.col("before") + earlier)
                   .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
                   .select(F.col("source_no").alias("last_no"), "bin", "rows", F.col("before").alias("words_before")), "last-bins")
        inside = (inside.join(last, (F.col("source_no") == F.col("last_no")) & (F.shiftright("place", bits) == F.col("bin")))
                  .select("source_no", "rank", "size", "rest", "place", F.col("words_before").alias("before")))
        if (last.agg(F.max("rows")).first()[0] or 0) <= SORTED_ROWS:
            break
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source_no").orderBy("rank"))
    return (inside.withColumn("so_far", so_far).groupBy(F.col("source_no").alias("cut_no"))
            .agg(F.min(F.when(F.col("so_far") > F.col("rest"), F.col("rank"))).alias("cut"),
                 F.coalesce(F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("so_far"))), F.first("before")).alias("taken")))


def plan_mix(sized: DataFrame) -> DataFrame:
    """Per source, all that decides how often a document is taken.

    ``sized`` has ``doc_id``, ``source`` and ``size``.
    """
    targets = pin(source_targets(sized), "source-targets")
    cuts = _find_cuts(_with_rank(sized, targets).filter("rank is not null"))
    cut_targets = pin(targets.join(cuts, F.col("source_no") == F.col("cut_no"), "left")
                      .select(*targets.columns, F.coalesce("cut", F.lit(0.0)).alias("cut"),
                              (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("missing")), "source-cuts")
    distance = F.abs(F.col("size") - F.col("missing"))
    closing = (_with_rank(sized, cut_targets)
               .filter((F.col("rank") >= F.col("cut")) & (F.col("size") > 0) & (distance < F.col("missing")))
               .groupBy(F.col("source_no").alias("closing_no"))
               .agg(F.min(F.struct(distance.alias("distance"), "rank", "doc_id")).alias("closing")))
    return pin(cut_targets.join(closing, F.col("source_no") == F.col("closing_no"), "left")
               .select(*cut_targets.columns, F.col("closing.doc_id").alias("closing_id")), "mix-plan")


def with_taken_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with their source's size and target, and ``taken_copies``."""
    extra = (F.col("rank") < F.col("cut")) | F.col("doc_id").eqNullSafe(F.col("closing_id")) & F.col("closing_id").isNotNull()
    return (_with_rank(sized, plan)
            .withColumn("taken_copies", F.col("copies") + F.coalesce(extra, F.lit(False)).cast("int")))


def mix(documents: DataFrame) -> DataFrame:
    """The mixed collection: each document as often as it is taken, with its own columns."""
    packed = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.struct(*documents.columns).alias("document"))
    plan = plan_mix(pin(packed.select("doc_id", "source", "size"), "document-sizes"))
    return (with_taken_copies(packed, plan)
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("taken_copies"))).alias("copy"))
            .select("document.*"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes from it."""
    documents = read_table(spark, folder, "documents")
    sized = pin(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return (with_taken_copies(sized, plan_mix(sized))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("taken_copies")).alias("taken")))
