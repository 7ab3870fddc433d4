"""Lines that repeat an earlier line of the corpus, give or take a few edits.

Segment-partition edit join: a line is cut into one segment more than the number of edits
allowed, so a line within that distance holds one segment unchanged, at nearly the same
place.  Segments are joined with the substrings that longer lines have at the places where
the segment can be.  Pairs whose counts of characters differ too much are out; banded
bit-parallel edit distance verifies the others.

Equal lines are one entry throughout, so a line found in a third of all documents is
joined once.  Line texts are fetched only for candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices, unused_name
from ledgerloom.session import fresh_dir, stage

EDITS = 2
MIN_CHARACTERS = 40
# Equal lines count from here on, without white space around them; chance repeats of a word or two are shorter.
MIN_EQUAL = 12
FILTER_BITS = 1 << 24
REMEMBERED = 200_000


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line; the later ones are longer by one at most."""
    base, longer = divmod(length, edits + 1)
    sizes = [base + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """(length of the shorter line, segment, start, size) of all substrings to look up.

    Segment i of the shorter line may have moved by i edits at most from the left, and by
    as many as remain from the right.
    """
    out = []
    for shorter in range(max(edits + 1, length - edits), length + 1):
        gap = length - shorter
        for i, (start, size) in enumerate(segments(shorter, edits)):
            low = max(start - i, start + gap - (edits - i), 0)
            high = min(start + i, start + gap + (edits - i), length - size)
            out += [(shorter, i, at, size) for at in range(low, high + 1)]
    return out


def edit_distance(a: str, b: str, limit: int) -> int:
    """Levenshtein distance, or ``limit`` + 1 if it is larger.

    Columns of the dynamic-programming table are bit vectors of vertical differences, kept
    only for the 2 * ``limit`` + 1 cells around the diagonal.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return limit + 1
    if a == b:
        return 0
    # Equal ends cost nothing.
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[-middle:] == b[-middle:] else (low, middle - 1)
    a, b = a[: len(a) - low], b[: len(b) - low]
    m, n, width = len(a), len(b), 2 * limit + 1
    if m <= limit:  # the band is larger than the table
        row = list(range(m + 1))
        for j, c in enumerate(b, 1):
            corner, row[0] = row[0], j
            for i in range(1, m + 1):
                corner, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, corner + (a[i - 1] != c))
        return min(row[m], limit + 1)
    mask = (1 << width) - 1
    up, down, distance = mask & ~((1 << limit) - 1), 0, limit
    where: dict[str, int] = {}
    for i in range(limit):  # bit limit + 1 + i of column 0 stands for a[i]
        where[a[i]] = where.get(a[i], 0) | 1 << (limit + 1 + i)
    for j in range(1, n + 1):
        where = {c: bits >> 1 for c, bits in where.items() if bits > 1}
        if j + limit <= m:
            c = a[j + limit - 1]
            where[c] = where.get(c, 0) | 1 << (width - 1)
        match = where.get(b[j - 1], 0)
        diagonal = ((((match & up) + up) ^ up) | match | down) & mask
        more, less = (down | ~(diagonal | up)) & mask, diagonal & up
        if j + limit <= m:
            distance += not diagonal >> (width - 1) & 1
        else:
            bit = m - j + limit
            distance += (more >> bit & 1) - (less >> bit & 1)
        if distance > limit + (n - m) + 2 * limit:
            return limit + 1
        up, down = (less | ~((diagonal >> 1) | more)) & mask, (diagonal >> 1) & more
    return min(distance, limit + 1)


def character_counts(line: str) -> int:
    """How many characters of each of 32 kinds a line has, modulo 4, packed into 64 bits.

    Each count is a two-bit Gray code, so counts that differ by one differ in one bit.
    """
    counts = np.bincount(np.frombuffer(line.encode("utf-32-le"), np.uint32) & 31, minlength=32).astype(np.uint64) & np.uint64(3)
    return int(((counts ^ (counts >> np.uint64(1))) << _PLACES).sum(dtype=np.uint64).view(np.int64))


_PLACES = np.arange(0, 64, 2, dtype=np.uint64)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _lines(docs: DataFrame, min_characters: int, min_equal: int) -> DataFrame:
    """``id``, ``line_no`` (from 0), ``line`` (hash), ``length`` and ``whole`` (length of the text) of every line long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            rows = [(i, n, _hash(line), len(line), len(text)) for i, text in enumerate(batch.column(1).to_pylist())
                    for n, line in enumerate((text or "").split("\n"))
                    if len(line) >= min_characters or len(line) >= min_equal and len(line.strip()) >= min_equal]
            at, number, line, length, whole = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int32())), pa.array(number, pa.int32()), pa.array(line, pa.int64()),
                 pa.array(length, pa.int32()), pa.array(whole, pa.int32())],
                names=["id", "line_no", "line", "length", "whole"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, line_no int, line long, length int, whole int")


def _signatures(docs: DataFrame, edits: int, min_characters: int) -> DataFrame:
    """Segments (``indexed``) and substrings to look up of each line, as hashes.

    A task skips lines that it has seen before; what remains of repeats is dropped later.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        plans: dict[int, tuple] = {}
        for batch in slices(batches, 2 << 20):
            keys, lines, kinds, counts = [], [], [], []
            for text in batch.column(1).to_pylist():
                for line in (text or "").split("\n"):
                    if len(line) < min_characters or (own := _hash(line)) in seen:
                        continue
                    if len(seen) > REMEMBERED:
                        seen.clear()
                    seen.add(own)
                    size = len(line)
                    if size not in plans:
                        plans[size] = (segments(size, edits), probes(size, edits))
                    cut, look = plans[size]
                    keys += [_hash(f"{size} {i} {line[a : a + n]}") for i, (a, n) in enumerate(cut)]
                    keys += [_hash(f"{shorter} {i} {line[a : a + n]}") for shorter, i, a, n in look]
                    kinds += [True] * len(cut) + [False] * len(look)
                    lines += [own] * (len(cut) + len(look))
                    counts += [character_counts(line)] * (len(cut) + len(look))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(lines, pa.int64()), pa.array(kinds, pa.bool_()),
                 pa.array(counts, pa.int64())], names=["segment", "line", "indexed", "counts"])

    return docs.mapInArrow(run, "segment long, line long, indexed boolean, counts long")


def _texts(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``line`` and ``content`` of the lines that the bitmap lets pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, 2 << 20):
            found = {}
            for text in batch.column(1).to_pylist():
                for line in (text or "").split("\n"):
                    own = _hash(line)
                    bit = own % FILTER_BITS
                    if bitmap[bit >> 3] >> (bit & 7) & 1 and own not in seen:
                        found[own] = line
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], names=["line", "content"])

    return docs.mapInArrow(run, "line long, content string").groupBy("line").agg(F.min("content").alias("content"))


def similar_lines(docs: DataFrame, folder: str, edits: int, min_characters: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines (as hashes) at most ``edits`` apart."""
    signatures = stage(_signatures(docs, edits, min_characters), f"{folder}/signatures")
    index = signatures.filter("indexed").select("segment", F.col("line").alias("a"), F.col("counts").alias("counts_a"))
    probe = signatures.filter("not indexed").select("segment", F.col("line").alias("b"), F.col("counts").alias("counts_b"))
    # An edit changes two counts by one at most.
    possible = (F.col("a") != F.col("b")) & (F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= 2 * edits)
    pairs = stage(index.join(probe, "segment").filter(possible).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/pairs")
    bit = F.pmod(F.col("line"), F.lit(FILTER_BITS)) + 1
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in (pairs.select(F.explode(F.array("a", "b")).alias("line"))
                        .groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
                        .collect()):  # 512 blocks of 4 KB at most
        bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)
    texts = stage(_texts(docs, bitmap), f"{folder}/texts")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [edit_distance(x, y, edits) <= edits for x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("content").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(close, "a long, b long"))


def _repeats(docs: DataFrame, folder: str, edits: int, min_characters: int, min_equal: int, id_col: str,
             text_col: str) -> DataFrame:
    """``id``, ``line_no``, ``origin`` (id and line number), ``length`` and ``whole`` of every repeated line."""
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = stage(_lines(texts, min_characters, min_equal), f"{folder}/lines")
    place = F.struct("id", "line_no")
    firsts = stage(lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), f"{folder}/firsts")
    pairs = stage(similar_lines(texts, folder, edits, min_characters), f"{folder}/similar")
    near = (pairs.union(pairs.select("b", "a")).toDF("line", "other")
            .join(firsts.select(F.col("line").alias("other"), F.col("first").alias("near")), "other")
            .groupBy("line").agg(F.min("near").alias("near")))
    origins = stage(firsts.join(near, "line", "left").filter("n > 1 or near < first")
                    .select("line", F.least("first", "near").alias("origin")), f"{folder}/origins")
    return (lines.join(origins, "line").filter(F.struct("id", "line_no") > F.col("origin"))
            .select("id", "line_no", "origin", "length", "whole"))


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_characters: int = MIN_CHARACTERS,
                   id_col: str = "doc_id", text_col: str = "text", min_equal: int = MIN_EQUAL) -> DataFrame:
    """Every line that repeats an earlier one: ``id_col``, ``line_no``, ``first_id``, ``first_line_no``.

    Earlier means a smaller id, then a smaller line number (from 0).  The line named is the
    first that equals the repeated line or differs from it by ``edits`` characters at most
    (inserted, deleted or replaced).  Lines under ``min_characters`` characters repeat only
    equal lines, and those under ``min_equal`` (without white space around them) are left
    alone, as are null texts and rows without an id.  Rows that share an id and a line tie:
    none repeats the other.  Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "line_dedup")
    return _repeats(docs, folder, edits, min_characters, min_equal, id_col, text_col).select(
        F.col("id").alias(id_col), "line_no", F.col("origin.id").alias("first_id"),
        F.col("origin.line_no").alias("first_line_no"))


def _copies(repeats: DataFrame, share: float) -> DataFrame:
    """``id`` of every document that is a copy, and the earlier document (``source``) that holds ``share`` of it.

    What a copy has from documents later than its source is less than the rest, so the
    source is the latest document from which more than the rest comes.  (If the source has
    less text of its own than that, it is boilerplate itself.)  Lines that the source
    repeats from elsewhere are found by their common origin.
    """
    enough, rest = share * F.col("whole"), (1 - share) * F.col("whole")
    sources = (repeats.filter("origin.id != id").groupBy("id", F.col("origin.id").alias("source"))
               .agg(F.sum("length").alias("length"), F.max("whole").alias("whole"))
               .groupBy("id").agg(F.max(F.when(F.col("length") > rest, F.col("source"))).alias("source"),
                                  F.sum("length").alias("length"), F.max("whole").alias("whole"))
               .filter(F.col("source").isNotNull() & (F.col("length") >= enough)).select("id", "source"))
    held = repeats.select(F.col("id").alias("source"), "origin", F.lit(True).alias("held")).distinct()
    return (repeats.join(sources, "id").join(held, ["source", "origin"], "left")
            .filter("held or origin.id = source").groupBy("id", "source")
            .agg(F.sum("length").alias("length"), F.max("whole").alias("whole"))
            .filter(F.col("length") >= enough).select("id", "source"))


def drop_repeated_lines(docs: DataFrame, copy_share: float = 0.85, edits: int = EDITS, min_characters: int = MIN_CHARACTERS,
                        id_col: str = "doc_id", text_col: str = "text", min_equal: int = MIN_EQUAL) -> DataFrame:
    """``docs`` without repeated lines, whatever their share of a document.

    Only a document of which a single earlier one holds ``copy_share`` (in characters) is a
    copy, for removal as a document: it keeps the lines that its source keeps, so that the
    two stay alike.  Texts of one length that share 0.85 have a Jaccard similarity of about 0.75.
    Null texts and rows without an id stay as they are; an empty table gives no rows.  Other
    columns may have any name.
    """
    own, gone = unused_name(docs, "repeated_in"), unused_name(docs, "repeated_lines")
    folder = fresh_dir(docs.sparkSession, "line_dedup")
    repeats = stage(_repeats(docs, folder, edits, min_characters, min_equal, id_col, text_col), f"{folder}/repeats")
    numbers = F.array_sort(F.collect_set("line_no"))
    dropped = (repeats.groupBy("id", "origin").agg(numbers.alias("numbers"))
               .join(_copies(repeats, copy_share), "id", "left")
               .withColumn("numbers", F.when(F.col("origin.id") == F.col("source"), F.slice("numbers", 2, F.size("numbers")))
                           .otherwise(F.col("numbers")))
               .groupBy(F.col("id").alias(own)).agg(F.flatten(F.collect_list("numbers")).alias(gone)))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(dropped, F.col(id_col) == F.col(own), "left")
    return joined.withColumn(text_col, F.when(F.col(gone).isNotNull(), kept).otherwise(F.col(text_col))).select(docs.columns)
