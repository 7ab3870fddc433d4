"""Filters of documents whose columns have the names that the filters would choose themselves, and empty tables."""

import pytest

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, leak long, Repeated_In string, repeated_lines string, repeated_lines_ string"
LINE = "a line of more than forty characters that is repeated"


@pytest.mark.parametrize("rows", [[], [(1, LINE, 7, "x", "y", "z"), (2, f"own words\n{LINE}", 8, "x", "y", "z"), (3, None, None, None, None, None)]])
def test_clashing_names_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([("i", "own words")], "item_id string, text string")
    lines, clean = drop_repeated_lines(docs), drop_contaminated(docs, items)
    assert lines.columns == clean.columns == docs.columns
    assert {tuple(r) for r in lines.collect()} == {(i, "own words" if i == 2 else t, *rest) for i, t, *rest in rows}
    assert {tuple(r) for r in clean.collect()} == {r for r in rows if r[0] != 2}
