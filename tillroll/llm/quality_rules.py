"""Document quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule, so a policy (a set of rules that reject) can be
changed, compared or replayed later without reading the texts again.

Null texts count as empty: they measure zero everywhere and fail ``few_words``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"
WORD_BYTE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Failure conditions over the measurements.  A rule's place is its bit: append, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_lines >= 10 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

BASE_POLICY = ("few_words", "repeated_words")
#: Policies by version.  Add a version instead of changing one, so that earlier results can be replayed.
POLICIES: dict[str, Sequence[str]] = {"1": BASE_POLICY, "2": tuple(RULES)}
CURRENT_POLICY = "2"


def policy_mask(rules: Sequence[str]) -> int:
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus the columns of ``MEASURES``."""
    names = [c for c in docs.columns if c != text_col and c not in MEASURES]
    # the other columns travel as one, so that their names are free
    keep = ["_row"] if names else []
    row = [F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row")] if names else []
    split = docs.select(
        *row,
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"),
    ).select(
        *keep,
        F.array_remove(F.split("_text", GAPS), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD_BYTE)).alias("_lines"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *keep,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - WINDOW),
                lambda at: F.xxhash64(*[F.get("_words", at + k) for k in range(WINDOW)]),
            ),
        ).alias("_grams"),
    )
    # most texts repeat no window: only the others are sorted to find the places of the repeats
    placed = counted.withColumn(
        "_ranked",
        F.when(
            F.size(F.array_distinct("_grams")) < F.size("_grams"),
            F.sort_array(F.transform("_grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))),
        ),
    ).drop("_grams")
    same = lambda entry, other: F.coalesce(F.get("_ranked", other)["gram"] == entry["gram"], F.lit(False))
    repeats = placed.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter("_ranked", lambda entry, k: same(entry, k - 1) | same(entry, k + 1)),
                lambda entry: entry["at"],
            )
        ),
    ).drop("_ranked")
    covered = F.aggregate(
        F.transform(
            "_starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - at, F.lit(WINDOW)))
        ),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    back = [F.col("_row")[c].alias(c) for c in names]
    return repeats.select(*back, *MEASURES[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measurements of each document and ``failures``, with bit k set if the k-th rule of ``RULES`` fails."""
    bits = [F.when(F.expr(test), F.lit(1 << place)).otherwise(F.lit(0)) for place, test in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    measured = measure(docs.drop("failures"), text_col)
    return measured.withColumn("failures", failures.cast("long"))


def fails(rules: Sequence[str]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(rules))) != 0


def ablation(ledger: DataFrame, rules: Sequence[str]) -> DataFrame:
    """For each rule of a policy: documents it rejects, and documents that only it rejects.

    The ledger is reduced to one row per distinct failure pattern before the rules are looked at.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(rules))).alias("pattern")).count()
    masks = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).alias("mask")) for r in rules])
    each = patterns.select("pattern", "count", F.explode(masks).alias("r"))
    hit = F.col("pattern").bitwiseAND(F.col("r.mask")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("pattern") == F.col("r.mask"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass every rule of the policy, columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    carried = docs.select(row.alias("_row"), F.col(f"`{text_col}`").alias("_body"))
    # the row number keeps the filter above the measurements: moved below, it would repeat them for each mention
    ledger = rule_ledger(carried, "_body").withColumn("_number", F.monotonically_increasing_id())
    return ledger.where(~fails(POLICIES[policy]) & (F.col("_number") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails(BASE_POLICY).alias("base_failed"),
        (~fails(BASE_POLICY) & ~fails(POLICIES[CURRENT_POLICY])).alias("kept"),
        "failures",
        "n_lines",
    )
