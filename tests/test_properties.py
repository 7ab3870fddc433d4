"""Properties over generated inputs (hypothesis): strategies agree, splits cover every row,
round trips are exact and partitioning never changes a result."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.aggregates import average_histogram, profile_bands, word_count
from ledgerloom.operators.joins import enrich
from ledgerloom.operators.rows import parity_route
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["1", "2", "3", "07", "x", None])
# Made-up text values: any text, and many with the characters that delimited files treat specially.
texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                  st.text(alphabet="\\\n\r\t\"nrN ", max_size=8))


@SETTINGS
@given(facts=st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=30),
       dims=st.dictionaries(st.sampled_from(["1", "2", "3", "4"]), st.text(max_size=4), max_size=4))
def test_shuffle_and_broadcast_joins_agree(spark, facts, dims):
    fact = spark.createDataFrame(facts, "k string, v int")
    dim = spark.createDataFrame(list(dims.items()), "k string, name string")
    merge = sorted(map(repr, enrich(fact, dim, "k", "merge").collect()))
    bcast = sorted(map(repr, enrich(fact, dim, "k", "broadcast").collect()))
    assert merge == bcast and len(merge) == len(facts)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-100, 100).map(str), st.text(max_size=4),
                                 st.floats(allow_nan=True).map(str)), max_size=40))
def test_routes_and_bands_cover_every_row(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    routes = [r[0] for r in df.select(parity_route("s")).collect()]
    assert len(routes) == len(values) and set(routes) <= {"even", "odd", "other"}
    ints = [int(v.strip(" ")) for v in values if v is not None and re.fullmatch(r"-?[0-9]+", v.strip(" "))]
    assert routes.count("even") + routes.count("odd") == len(ints)
    nums = spark.createDataFrame([(i,) for i in ints], "v long")
    assert sum(profile_bands(nums, "v").first()) == len(ints)


@SETTINGS
@given(stats=st.lists(st.tuples(st.integers(0, 200), st.integers(0, 20)), max_size=25),
       unrated=st.integers(0, 5))
def test_histogram_sums_to_items(spark, stats, unrated):
    rows = [(f"i{i}", s * n // max(n, 1) if n else 0, n) for i, (s, n) in enumerate(stats)]
    items = spark.createDataFrame([(r[0],) for r in rows] + [(f"u{j}",) for j in range(unrated)], "k string")
    st_df = spark.createDataFrame([r for r in rows if r[2] > 0], "k string, s long, n long")
    hist = average_histogram(items, st_df, "k", "s", "n").collect()
    assert sum(r["n_items"] for r in hist) == len(rows) + unrated


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=15))
def test_text_folder_round_trip(spark, scratch, values):
    schema = T.StructType([T.StructField("i", T.LongType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = f"{scratch}/rt-{abs(hash(tuple(values)))}"
    write_delimited(df, path, sep="\t", mode="overwrite")
    back = dict((r["i"], r["v"]) for r in read_delimited_folder(spark, path, schema, sep="\t").collect())
    assert [back[i] for i in range(len(values))] == values


@SETTINGS
@given(lines=st.lists(st.text(alphabet=" \tab.ABé", max_size=20), max_size=20), parts=st.integers(1, 6))
def test_partitioning_never_changes_word_counts(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    one = sorted(map(tuple, word_count(df.repartition(1)).collect()))
    many = sorted(map(tuple, word_count(df.repartition(parts)).collect()))
    assert one == many
    expected = {}
    for x in lines:
        for w in x.replace("\t", " ").split(" "):
            if w:
                expected[w] = expected.get(w, 0) + 1
    assert dict(one) == expected
