"""How far the vocabularies of a language's sources lie apart, in exact whole numbers.

A term's price in a comparison of two sources depends only on how often each of them uses
it.  So terms needn't be priced one by one: every source has an indicator column for each of
its count levels, and the product of these columns with their own transpose counts, for any
two sources, how many terms have each combination of levels.  That joint table is then priced
cell by cell.

Spark counts the terms and deals the kept ones to buckets of bounded size; each task
multiplies the indicators of its bucket block by block, and the sums of all buckets are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices
from ledgerloom.session import fresh_dir, stage

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Terms held by a task before it passes their counts on, and (term, source) rows of a bucket.
REMEMBERED = 400_000
BUCKET_ROWS = 500_000
# Columns of one product, and cells of one indicator matrix.
COLUMNS = 1024
CELLS = 1 << 23
# Lower-cases A-Z and turns every other ASCII character but letters into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def split_terms(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Runs of letters and non-ASCII characters, in lists that cover about ``size`` bytes each."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of each task's documents; a NULL term marks each group."""

    def flush(counts: dict, docs: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        rows += [(*group, None, 0, 0) for group in counts]
        lang, source, term, n, held = zip(*rows) if rows else ((),) * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(held, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}
        holders: dict[tuple[str, str], Counter] = {}
        for batch in slices(batches, 4 << 20):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found, held = counts.setdefault((lang, source), Counter()), set()
                for terms in split_terms(text):
                    found.update(terms)
                    held.update(terms)
                holders.setdefault((lang, source), Counter()).update(held)
            if sum(map(len, counts.values())) > REMEMBERED:
                yield flush(counts, holders)
                counts.clear()
                holders.clear()
        yield flush(counts, holders)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q) in whole numbers."""
    return (p - q) * (p - q) // q


def pair_sums(term: np.ndarray, group: np.ndarray, share: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Summed price of all terms for every (group, other group), both numbered from 0.

    ``term``, ``group`` and ``share`` list each group's terms (numbered from 0) with their
    share there; a term that a group doesn't have has the share ``absent[group]``.  A level is
    known by its share, as equal shares have equal prices.
    """
    groups = len(absent)
    totals = np.zeros((groups, groups), np.int64)
    if not len(term):
        return totals
    # Terms of similar frequency lie together, so each block meets few levels.
    place = np.empty(term.max() + 1, np.int64)
    place[np.argsort(np.bincount(term, share), kind="stable")] = np.arange(len(place))
    order = np.argsort(place[term], kind="stable")
    term, group, share = place[term][order], group[order].astype(np.int64), share[order]
    missing = (np.arange(groups) << 31) | absent
    todo = [(0, len(place))]
    while todo:
        low, high = todo.pop()
        rows = slice(*np.searchsorted(term, (low, high)))
        levels, column = np.unique(np.concatenate([missing, (group[rows] << 31) | share[rows]]), return_inverse=True)
        if high - low > 1 and (len(levels) > 4 * groups + COLUMNS // 2 or len(levels) * (high - low) > CELLS):
            todo += [(low, (low + high) // 2), ((low + high) // 2, high)]
            continue
        indicators = np.zeros((high - low, len(levels)), np.float32)
        indicators[:, column[:groups]] = 1
        indicators[term[rows] - low, column[group[rows]]] = 0
        indicators[term[rows] - low, column[groups:]] = 1
        owner, value = levels >> 31, levels & (1 << 31) - 1
        for i in range(0, len(levels), COLUMNS):
            for j in range(0, len(levels), COLUMNS):
                # Sums of at most CELLS ones are exact in single precision.
                joint = indicators[:, i : i + COLUMNS].T @ indicators[:, j : j + COLUMNS]
                a, b = np.nonzero(joint)
                np.add.at(totals, (owner[i + a], owner[j + b]), joint[a, b].astype(np.int64) * price(value[i + a], value[j + b]))
    return totals


def _compare_bucket(rows: pa.Table) -> pa.Table:
    """``pair_sums`` of one bucket of a language; rows without a term list its sources."""
    listed = pc.is_null(rows["term"])
    groups, terms = rows.filter(listed), rows.filter(pc.invert(listed))
    sources = groups["source"].combine_chunks()
    numbers = terms["term"].combine_chunks().dictionary_encode().indices
    totals = pair_sums(numbers.to_numpy(), pc.index_in(terms["source"].combine_chunks(), sources).to_numpy(),
                       terms["share"].to_numpy(), groups["share"].to_numpy())
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(one), pa.string()), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": totals[one, other]})


def _share(n: str | Column, total: str, terms: str = "n_terms") -> Column:
    """1 + floor(UNIT * (n + 1) / (total + n_terms)), through decimals, which hold the product."""
    n = F.expr(n) if isinstance(n, str) else n
    whole = F.when(F.col(terms) > 0, F.col(total) + F.col(terms)).otherwise(F.lit(UNIT))
    product = (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    rest = product % whole.cast("decimal(20,0)")
    return F.lit(1) + ((product - rest) / whole.cast("decimal(20,0)")).cast("long")


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, text_col: str = "text",
               lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Sources compared by term use: ``lang, source, part, item, value, rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case; those in at
    least ``min_documents`` documents of a language are kept.  Part ``pair`` compares a source
    with every other one (``item``) of its language over all kept terms.  Part ``term`` names
    the ``top`` terms that it uses most beyond the language as a whole.  Values are chi-square
    contributions of smoothed shares in billionths; ranks go from the largest value down, ties
    in byte order.

    Null texts, languages and sources are read as ''.  A source without terms is compared too;
    a language without kept terms gives pairs of value 0; an empty table gives no rows.
    Repeated rows count each time.  Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "source_divergence")
    given = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    given = given.withColumn("text", F.col("text").cast("binary"))
    # One shuffle by term serves both groupings: by source, and over all sources.
    by_term = Window.partitionBy("lang", "term")
    counts = stage(
        _count_terms(given).repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(by_term).alias("lang_n"), F.sum("docs").over(by_term).alias("lang_docs"),
                (F.min("source").over(by_term) == F.col("source")).alias("first"))
        .filter((F.col("lang_docs") >= min_documents) | F.col("term").isNull()).drop("lang_docs"), f"{folder}/counts")

    known = F.col("term").isNotNull()
    sources = stage(counts.groupBy("lang", "source").agg(
        F.sum("n").alias("source_total"), F.count_if(known & F.col("first")).alias("n_first"), F.count_if(known).alias("n_rows")),
        f"{folder}/sources")
    langs = stage(sources.groupBy("lang").agg(
        F.sum("source_total").alias("lang_total"), F.sum("n_first").alias("n_terms"),
        F.expr(f"1 + sum(n_rows) div {BUCKET_ROWS}").alias("buckets")), f"{folder}/langs")
    sources = stage(sources.select("lang", "source", "source_total").join(langs, "lang"), f"{folder}/totals")

    shares = counts.filter(known).join(sources, ["lang", "source"]).withColumn("share", _share("n", "source_total"))
    bucket = F.pmod(F.xxhash64("term"), F.col("buckets"))
    listed = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"), "source",
                            F.lit(None).cast("string").alias("term"), _share(F.lit(0), "source_total").alias("share"))
    pairs = (shares.select("lang", bucket.alias("bucket"), "source", "term", "share").union(listed)
             .groupBy("lang", "bucket").applyInArrow(_compare_bucket, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    over = (shares.withColumn("usual", _share("lang_n", "lang_total")).filter("n > 0 AND share > usual")
            .select("lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best)).select(columns)
    terms = over.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return pairs.union(terms.select(columns))
