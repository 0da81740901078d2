"""Mixes document sources to target shares of words by repeating or thinning them.

Sources share the words of a mix by weight; none gets more than ``MOST_COPIES`` times its own
words, and what it cannot take goes to the others by weight.

Within a source, longer documents appear more often: the expected copies of a document grow with
the binary digits of its size, up to ``MOST_COPIES``, and are scaled so that the expected words of
the source meet its target.  A document that is to appear 2.3 times gives two whole copies and has
odds of 0.3 for one more.  Those are drawn by Pareto order sampling: documents are ranked by their
random odds divided by their odds of inclusion, and taken from the lowest rank on until the words
are reached.  The random number of a document depends on its id, text and the seed only, so reruns
agree.

Sources are ordered by code point, null last; null is a source like any other.  Texts without
words have size 0 and follow the same draw; a source without any words is left out.  Rows with equal id and text are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.quality_rules import GAPS
from tillroll.session import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICES = 4096  # parts of a source whose words are added up before one of them is sorted


def n_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")).cast("long")


def random_number(seed: int, *cols: Column) -> Column:
    """Between 0 and 1, both excluded, from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 12) + 0.5) / float(1 << 52)


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from rows (source, size); targets add up to all words.

    Works on one row per source.  A source is full when its limit, divided by its weight, is below the
    level that the others reach; sorted by that ratio, the full sources come first.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    limited = sizes.withColumn("weight", weight).withColumn("limit", (F.col("source_size") * most_copies).cast("double"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    others = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy())
    level = (all_words - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) / F.sum("weight").over(others)
    levels = limited.withColumn("level", level).withColumn("order", F.row_number().over(by_ratio))
    # the first source that is not full sets the level for all after it
    open_ = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("order", "level"))
    reached = F.min(open_).over(Window.partitionBy())["level"]
    return levels.select(
        "source", "source_size", F.least("limit", F.coalesce(reached * F.col("weight"), "limit")).alias("target")
    )


def size_class(size: Column) -> Column:
    """Binary digits of a document's words: 1 for none or one, 10 for 512 to 1023."""
    return F.length(F.bin(size))


def expected_copies(sized: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, class, source_size, target, expected)``: copies that documents of each size class are to have.

    They are in proportion to the class.  Where that exceeds ``most_copies``, the class stays there and the
    others take more, so that the words of all classes add up to the source's target.
    """
    words = sized.groupBy("source", size_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words"))
    same = words["source"].eqNullSafe(targets["source"])
    classes = words.join(targets, same).drop(targets["source"])
    largest_first = Window.partitionBy("source").orderBy(F.col("class").desc())
    larger = F.sum("words").over(largest_first.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum(F.col("class") * F.col("words")).over(largest_first.rowsBetween(0, Window.unboundedFollowing))
    open_words = F.col("target") - most_copies * F.coalesce(larger, F.lit(0))
    levels = classes.withColumn("level", F.try_divide(open_words, others.cast("double")))
    # the largest class that stays below the limit sets the level for all smaller ones
    below = F.when(F.col("level") * F.col("class") <= most_copies, F.struct("class", "level"))
    reached = F.max(below).over(Window.partitionBy("source"))["level"]
    copies = F.least(F.lit(float(most_copies)), F.coalesce(reached * F.col("class"), F.lit(float(most_copies))))
    copies = F.when(F.col("source_size") > 0, copies).otherwise(0.0)
    return levels.select("source", "class", "source_size", "target", "words", copies.alias("expected"))


def _drawn(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """Sized rows with their whole copies and their rank in the draw for one more."""
    rates = classes.drop("words").withColumn("copies", F.floor("expected"))
    rates = rates.withColumn("chance", F.col("expected") - F.col("copies"))
    u, p = F.col("random"), F.col("chance")
    same = sized["source"].eqNullSafe(rates["source"]) & (size_class(sized["size"]) == rates["class"])
    return sized.join(rates, same).drop(rates["source"]).withColumn("rank", F.when(p > 0, u / (1 - u) / (p / (1 - p))))


def mixing_plan(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Sized documents (id, source, size, random), and per source and size class its copies and the last rank taken.

    Only the slice of a source in which its words are reached is sorted; the slices before it
    are added up.  That slice lies near rank 1, where slices hold few documents whatever their odds.
    """
    sized = stored(
        docs.select(
            F.col("doc_id"),
            F.col("source"),
            n_words(F.col("text")).alias("size"),
            random_number(seed, F.col("doc_id"), F.col("text")).alias("random"),
        )
    )
    classes = stored(expected_copies(sized, source_targets(sized)))
    chance = F.col("expected") - F.floor("expected")
    wanted = classes.groupBy(F.col("source").alias("_of")).agg(F.sum(chance * F.col("words")).alias("wanted"))
    drawn = _drawn(sized, classes).where("chance > 0")
    drawn = drawn.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    passed = slices.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    passed = passed.join(wanted, F.col("source").eqNullSafe(F.col("_of")))
    last = passed.where("before <= wanted AND before + words > wanted").select(
        F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before", "wanted"
    )
    there = drawn["source"].eqNullSafe(last["_source"]) & (drawn["slice"] == last["_slice"])
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    # a document on the border is taken if that comes nearer to the words wanted
    inside = drawn.join(last, there).withColumn("half_taken", F.col("before") + running - F.col("size") / 2)
    edge = inside.groupBy("source").agg(
        F.max(F.when(F.col("half_taken") <= F.col("wanted"), F.col("rank"))).alias("within"), F.min("rank").alias("first")
    )
    edge = edge.select(F.col("source").alias("_source"), F.coalesce("within", F.col("first") * (1 - 1e-15)).alias("last_rank"))
    # a source whose documents all fit in the words wanted has no border: all of them are taken
    plan = classes.join(edge, classes["source"].eqNullSafe(edge["_source"]), "left").drop("_source")
    return sized, stored(plan.withColumn("last_rank", F.coalesce("last_rank", F.lit(float("inf")))))


def _copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Sized rows with the number of times that the mix takes each."""
    drawn = _drawn(sized, plan)
    extra = (F.col("chance") > 0) & (F.col("rank") <= F.col("last_rank"))
    return drawn.withColumn("copies", F.col("copies") + F.when(extra, 1).otherwise(0))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    _, plan = mixing_plan(docs, seed)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    carried = docs.select(
        row.alias("_row"),
        F.col("source"),
        n_words(F.col("text")).alias("size"),
        random_number(seed, F.col("doc_id"), F.col("text")).alias("random"),
    )
    taken = _copies(carried, plan).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    sized, plan = mixing_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return _copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source"
    )
