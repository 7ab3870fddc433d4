"""Edit distance, and repeated lines against a comparison of all lines."""

import random

import pytest

from ledgerloom.llm import line_dedup


def plain(a, b):
    row = list(range(len(a) + 1))
    for j, c in enumerate(b, 1):
        new = [j]
        for i, d in enumerate(a, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (c != d)))
        row = new
    return row[-1]


def edited(draw, text, n):
    for _ in range(n):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "é", "bb"][:3]) + text[at + draw.randint(0, 1) :]
    return text


@pytest.mark.parametrize("limit", [1, 2, 3, 5])
def test_edit_distance(limit):
    draw = random.Random(limit)
    for _ in range(6000):
        a = "".join(draw.choices("ab", k=draw.randint(0, 14)))
        b = edited(draw, a, draw.randint(0, 7))
        assert line_dedup.edit_distance(a, b, limit) == min(plain(a, b), limit + 1), (a, b)


def test_repeated_lines(spark):
    # Lines made up for the test, with edits, copies and short lines among them.
    draw = random.Random(8)
    base = ["".join(draw.choices("abcde fgh", k=draw.randint(8, 30))) for _ in range(40)]
    docs = [(i, "\n".join(edited(draw, draw.choice(base), draw.randint(0, 3)) for _ in range(draw.randint(0, 5))))
            for i in range(90)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "x" * 50_000), (104, "x" * 49_999 + "y")]
    table = spark.createDataFrame([(*d, 7) for d in docs] + [(None, base[0], 7)], "doc_id long, text string, line int")
    lines = sorted((d, n, x) for d, t in docs for n, x in enumerate((t or "").split("\n")) if len(x) >= 10)
    expected = set()
    for at, (d, n, x) in enumerate(lines):
        first = next(((e, m) for e, m, y in lines[:at] if abs(len(x) - len(y)) <= 2 and (
            x == y or len(x) < 100 and plain(x, y) <= 2 or len(x) > 100 and x[:-1] == y[:-1])), None)
        first = first or ((103, 0) if d == 104 else None)
        if first:
            expected.add((d, n, *first))
    found = line_dedup.repeated_lines(table, edits=2, min_characters=10).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert line_dedup.repeated_lines(table.limit(0)).count() == 0


def test_text_without_repeated_lines(spark):
    own, shared = "own text of this document, long enough " * 3, "a footer that every page of the site carries"
    rows = [(1, f"{own}1\n{shared}"), (2, f"{own[::-1]}\n{shared}!\nshort"), (3, f"{own}1\n{shared}"), (4, None), (None, shared)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, lang string")
    kept = line_dedup.drop_repeated_lines(table)
    assert kept.columns == table.columns
    expected = {**dict(rows), 2: f"{own[::-1]}\nshort"}  # document 3 is a copy and stays whole
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == expected


def test_pages_of_shared_lines_and_copies(spark):
    # Pages made up for the test.
    draw = random.Random(5)
    footer, menu, *own = ["".join(draw.choices("abcdefgh ijklmnop", k=n)) for n in (350, 300, 150, 150, 150, 150, 150)]
    rows = [(1, f"{own[0]}\n{footer}"), (2, f"{own[1]}\n{menu}"),
            (3, f"{own[2]}\n{footer}"),  # 70% shared footer
            (4, f"{footer}\n{menu}\n{own[3][:60]}"),  # nearly all of it shared, but by no single page
            (5, f"{own[4]}\n{own[4]}\n{own[4]}"),  # repeats itself
            (6, f"{own[2]}\n{footer}\nend"),  # a copy of page 3
            (7, f"{own[4]}\n{own[4]}\n{own[4]}")]  # a copy of page 5
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: rows[0][1], 2: rows[1][1], 3: own[2], 4: own[3][:60], 5: own[4], 6: f"{own[2]}\nend", 7: own[4]}


def test_short_lines_repeat_equal_lines_only(spark):
    notice, indented = "All rights reserved.", " " * 20 + "}"
    rows = [(1, f"{notice}\nThing.\n{indented}"), (2, f"Thing.\n{notice}\n{indented}"), (3, "All rights reserved!")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(2, 1, 1, 0)]
