"""How much the sources of a language differ in vocabulary, and which terms set each apart.

A term is a run of letters: A-Z and a-z, which count as equal, and every character beyond ASCII.
A language keeps the terms that enough of its documents hold.  Each source gives every kept term a
price, its smoothed share of the source's terms in billionths.  The divergence of two sources sums
``(p - q)^2 / q`` over all kept terms, p being the price in the first and q that in the second.

A price depends only on how often the source uses the term, its count level.  So the terms are not
compared one by one.  A block of terms becomes a matrix with an indicator column for each (source,
level) pair.  The product of its transpose and itself holds, for every two sources at once, how many
terms are on level a here and on level b there.  Each cell of these joint tables is priced once.
The columns are multiplied in slabs, so memory stays bounded for any number of sources.  All
arithmetic is on integers, so results don't depend on how the rows were split.

A null text, language or source counts as empty.  Repeated rows count as separate documents.  A
source without terms still has its pairs.  Tables without rows give no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.sorted_runs import sorted_runs
from tillroll.llm.word_codes import LOWER, codes, word_codes
from tillroll.llm.words import pieces
from tillroll.session import stored

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BLOCK_TERMS = 4096  # terms in one matrix at most
BLOCK_LEVELS = 1024  # indicator columns beyond one for each source before a block is halved
SLAB_SOURCES = 256  # sources whose divergences are summed at a time
SLOT_ROWS = 250_000  # (source, term) rows of a language that one task compares, about

_NO_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])

_COUNTS = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)


def _term_counts(batches) -> Iterator[pa.RecordBatch]:
    """For rows (lang, source, text): occurrences and documents of each term in each group of a piece."""
    for whole in batches:
        for batch in pieces(whole, 2, 4 << 20):
            terms, distinct, firsts = word_codes(batch.column(2), _NO_LETTER, LOWER)
            if not len(terms):
                continue
            documents = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            langs, lang_names = codes(batch.column(0))
            sources, source_names = codes(batch.column(1))
            groups = langs * len(source_names) + sources
            held, times = np.unique(documents * len(distinct) + terms, return_counts=True)
            keys, place = np.unique(
                groups[held // len(distinct)] * len(distinct) + held % len(distinct), return_inverse=True
            )
            group = keys // len(distinct)
            yield pa.RecordBatch.from_arrays(
                [
                    lang_names.take(pa.array(group // len(source_names))),
                    source_names.take(pa.array(group % len(source_names))),
                    distinct.take(pa.array(keys % len(distinct))).cast(pa.string()),
                    pa.array(np.bincount(place, weights=times).astype(np.int64)),
                    pa.array(np.bincount(place)),
                ],
                schema=_COUNTS,
            )


def _price(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a count in billionths, rounded down, plus one."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (count + 1)
    share = F.call_function("div", scaled, F.greatest(F.col(total) + F.col(terms), F.lit(1)))
    return (share + 1).cast("long")


def _distance(p: str, q: str) -> Column:
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(q))


def _blocks(firsts: np.ndarray, levels: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Ranges of terms whose rows have few distinct levels; terms are sorted by count, so most ranges are long."""
    if stop - start > 1:
        distinct = len(np.unique(levels[firsts[start] : firsts[stop]]))
        if stop - start > BLOCK_TERMS or distinct > BLOCK_LEVELS:
            middle = (start + stop) // 2
            yield from _blocks(firsts, levels, start, middle)
            yield from _blocks(firsts, levels, middle, stop)
            return
    if stop > start:
        yield start, stop


def joint_divergences(absent: np.ndarray, terms: np.ndarray, sources: np.ndarray, prices: np.ndarray):
    """Summed distances between all sources: slabs of (first source, matrix of slab x all sources).

    ``absent`` has each source's price of a term that it lacks.  The other arrays have a row for each
    (term, source) pair that occurs, rows of a term together.
    """
    n = len(absent)
    firsts = np.append(np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)]), len(terms))
    levels = np.unique(np.stack([sources, prices]), axis=1, return_inverse=True)[1].ravel() if len(terms) else terms
    blocks = list(_blocks(firsts, levels, 0, len(firsts) - 1))
    for low in range(0, n, SLAB_SOURCES):
        high = min(n, low + SLAB_SOURCES)
        sums = np.zeros((high - low, n), dtype=np.int64)
        for start, stop in blocks:
            rows = slice(firsts[start], firsts[stop])
            source, price = sources[rows], prices[rows]
            term = np.repeat(np.arange(stop - start), np.diff(firsts[start : stop + 1]))
            # columns: each source's level of absence, then the levels that occur
            pairs, column = np.unique(np.stack([source, price]), axis=1, return_inverse=True)
            owner, level = np.append(np.arange(n), pairs[0]), np.append(absent, pairs[1])
            marks = np.zeros((stop - start, len(owner)), dtype=np.float32)
            marks[:, :n] = 1
            marks[term, source] = 0
            marks[term, n + column.ravel()] = 1
            own = np.flatnonzero((owner >= low) & (owner < high))
            joint = marks[:, own].T @ marks  # whole numbers below 2^24, so exact
            a, b = np.nonzero(joint)
            p, q = level[own[a]], level[b]
            np.add.at(sums, (owner[own[a]] - low, owner[b]), joint[a, b].astype(np.int64) * ((p - q) ** 2 // q))
        yield low, sums


def _pair_sums(batches) -> Iterator[pa.RecordBatch]:
    """Partial divergences from sorted rows (lang, slot, total, term, source, price); sources' own rows come first."""
    for run in sorted_runs(batches, 2):
        run = run.combine_chunks()
        heads = run.column("total").to_numpy() < 0
        names = run.column("source").filter(pa.array(heads)).combine_chunks()
        entries = run.filter(pa.array(~heads))
        place = {name: k for k, name in enumerate(names.to_pylist())}
        sources, distinct = codes(entries.column("source").combine_chunks())
        if len(sources):
            sources = np.array([place[name] for name in distinct.to_pylist()])[sources]
        terms = codes(entries.column("term").combine_chunks())[0]
        absent = run.column("price").to_numpy()[heads]
        for low, sums in joint_divergences(absent, terms, sources, entries.column("price").to_numpy()):
            for k, row in enumerate(sums):
                others = np.delete(np.arange(len(names)), low + k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(run.column("lang")[0], len(others)),
                        pa.repeat(names[low + k], len(others)),
                        names.take(pa.array(others)),
                        pa.array(row[others]),
                    ],
                    names=["lang", "source", "item", "value"],
                )


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` over columns ``lang``, ``source`` and ``text``.

    Part ``pair`` ranks all other sources of the language by divergence.  Part ``term`` ranks the
    terms that the source uses more than its language does, the first ``top_terms`` of them.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    found = named.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    kept = stored(
        counts.select(
            "lang",
            "source",
            "term",
            "n",
            F.sum("n").over(in_lang).alias("total"),
            F.sum("docs").over(in_lang).alias("lang_docs"),
            (F.min("source").over(in_lang) == F.col("source")).cast("long").alias("first"),
        )
        .where(F.col("lang_docs") >= LEAST_DOCUMENTS)
        .drop("lang_docs")
    )
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.sum("first").alias("firsts"))
    own_lang = Window.partitionBy("lang")
    groups = stored(
        named.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("firsts", F.lit(0)).alias("firsts"))
        .select(
            "lang",
            "source",
            "size",
            F.sum("size").over(own_lang).alias("lang_size"),
            F.sum("firsts").over(own_lang).alias("terms"),
        )
    )
    priced = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "total",
        _price("n", "size", "terms").alias("price"),
        _price("total", "lang_size", "terms").alias("usual"),
    )

    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    telling = (
        priced.where(F.col("price") > F.col("usual"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("price", "usual").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )

    # every slot of a language's terms meets all its sources
    slots = kept.count() // SLOT_ROWS + 1
    entries = priced.select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(slots)).cast("int").alias("slot"), "total", "term", "source", "price"
    )
    heads = groups.select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
        F.lit(-1).cast("long").alias("total"),
        F.lit("").alias("term"),
        "source",
        _price(F.lit(0), "size", "terms").alias("price"),
    )
    pairs = (
        entries.union(heads)
        .repartition("lang", "slot")
        .sortWithinPartitions("lang", "slot", "total", "term")
        .mapInArrow(_pair_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(ranked))
    )
    return pairs.union(telling)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, and the terms that set each apart."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
