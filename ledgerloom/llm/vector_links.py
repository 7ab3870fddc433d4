"""Vectors that point almost the same way, found by an epsilon grid order join.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart.  A grid of that width over the leading
principal dimensions puts them into one sequence, sorted by cell.  Stretches of the sequence are
joined with each other; a pair of stretches is halved again and again, and halves whose bounding
boxes are further apart than a cell's width are skipped with everything in them.

Spark sorts the sequence, cuts it into blocks of bounded size and brings together only blocks
that can hold a link.  Equal vectors are one entry with a number of copies.  Links inside a block
are reduced to one root for each connected set before blocks meet, so that a crowd of near copies
gives a few links between roots and not one for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.session import fresh_dir, stage

COSINE = 0.98
LEADING = 8
# Vectors that the principal dimensions are fitted on; they steer what is skipped, not what is found.
SAMPLE = 2_000
BLOCK_BYTES = 1 << 20
LEAF = 256


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def usable_rows(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and values of the vectors that have a direction, for each length that occurs."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        matrix = values[starts[rows][:, None] + np.arange(width)]
        good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if good.any():
            yield rows[good], matrix[good]


def principal_dimensions(vectors: DataFrame, sample: int = SAMPLE, leading: int = LEADING) -> np.ndarray:
    """Orthonormal rows along which the directions of a fixed sample of ``v`` vary most."""
    some = vectors.select("v", F.xxhash64("v").alias("at")).orderBy("at").limit(sample).select("v").toArrow()
    found = max(usable_rows(some["v"].combine_chunks()), key=lambda f: len(f[0]), default=None)
    if found is None:
        return np.eye(1)
    units = unit_rows(found[1])
    return np.linalg.svd(units - units.mean(axis=0), full_matrices=False)[2][:leading]


def projected(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Places on the leading dimensions, where no two vectors lie further apart than they do themselves."""
    width = min(units.shape[1], axes.shape[1])
    return units[:, :width] @ axes[:, :width].T


def close_stretches(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray,
                    cosine: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start in ``x``, start in ``y``, which rows are linked) wherever there is a link."""
    limit = 2 - 2 * cosine + 1e-9
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        left, right = at_x[a:b], at_y[c:d]
        gap = np.maximum(0, np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0)))
        if gap @ gap > limit:
            continue
        if max(b - a, d - c) <= LEAF:
            linked = x[a:b] @ y[c:d].T >= cosine
            if linked.any():
                yield a, c, linked
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def connected(stretches: list[tuple[int, int, np.ndarray]], n: int) -> np.ndarray:
    """The smallest row number that each of ``n`` rows is connected with through ``stretches``."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        for a, c, linked in stretches:
            best = np.where(linked, roots[c : c + linked.shape[1]], n).min(axis=1)
            roots[a : a + len(linked)] = np.minimum(roots[a : a + len(linked)], best)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _prepared(vectors: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """``key`` (digest of label and direction's values), ``cell`` and ``vector``; NULL keys link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_pylist()
            keys, cells, rows = [None] * len(labels), [None] * len(labels), [None] * len(labels)
            for at, matrix in usable_rows(batch.column(2)):
                grid = np.floor(projected(unit_rows(matrix), axes) / width).astype(int).tolist()
                for i, cell, row in zip(at.tolist(), grid, matrix + 0.0):  # -0.0 equals 0.0
                    if labels[i] is not None:
                        keys[i] = xxhash.xxh3_128_digest(labels[i].encode() + b"\0" + row.tobytes())
                        cells[i], rows[i] = cell, row.astype(stored).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(cells, pa.list_(pa.int32())),
                 pa.array(rows, pa.binary())], names=["id", "label", "key", "cell", "vector"])

    stored = _stored_type(vectors)
    return vectors.select("id", "label", "v").mapInArrow(run, "id long, label string, key binary, cell array<int>, vector binary")


def _stored_type(vectors: DataFrame) -> str:
    return "f4" if vectors.schema["v"].dataType.elementType.typeName() == "float" else "f8"


def _blocks(entries: DataFrame, axes: np.ndarray, cosine: float, stored: str) -> DataFrame:
    """The sorted sequence in blocks, each with its bounds, its inner links and their roots."""
    size = np.dtype(stored).itemsize

    def pack(number: int, label: str, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids, copies = (np.array(c, np.int64) for c in list(zip(*rows))[:2])
        raw = b"".join(r[2] for r in rows)
        units = unit_rows(np.frombuffer(raw, stored).reshape(len(rows), -1).astype(np.float64))
        at = projected(units, axes)
        links, inner = -copies, []
        for a, c, linked in close_stretches(units, units, at, at, cosine):
            links[a : a + len(linked)] += linked @ copies[c : c + linked.shape[1]]
            if a != c or linked.sum() > len(linked):
                inner.append((a, c, linked))
        # A vector's cosine with itself may round to below 1, but not to below the limit.
        roots = ids[connected(inner, len(ids))]
        columns = [[number], [label], [units.shape[1]], [ids.tobytes()], [copies.tobytes()], [links.tobytes()], [roots.tobytes()],
                   [raw], [at.min(0).tolist()], [at.max(0).tolist()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("label", pa.string()), ("width", pa.int32()), ("ids", pa.binary()),
                        ("copies", pa.binary()), ("links", pa.binary()), ("roots", pa.binary()), ("vectors", pa.binary()),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kind, rows = TaskContext.get().partitionId() << 32, None, []
        for batch in batches:
            for label, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and ((label, len(row[2])) != kind or len(rows) * kind[1] >= BLOCK_BYTES):
                    yield pack(number, kind[0], rows)
                    number, rows = number + 1, []
                kind = label, len(row[2])
                rows.append(row)
        if rows:
            yield pack(number, kind[0], rows)

    order = ["label", F.length("vector"), "cell", "id"]
    return (entries.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "id", "copies", "vector")
            .mapInArrow(run, "block long, label string, width int, ids binary, copies binary, links binary, roots binary, "
                             "vectors binary, low array<double>, high array<double>"))


def _inner_links(blocks: DataFrame) -> DataFrame:
    """``id``, ``n`` links inside its block, and ``other``, the root that it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in zip(*(c.to_pylist() for c in batch.columns)):
                ids, links, roots = (np.frombuffer(c, np.int64) for c in columns)
                some = np.flatnonzero((links > 0) | (ids != roots))
                yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (ids, links, roots)], names=["id", "n", "other"])

    return blocks.select("ids", "links", "roots").mapInArrow(run, "id long, n long, other long")


def _outer_links(blocks: DataFrame, cosine: float, axes: np.ndarray, stored: str) -> DataFrame:
    """The same between blocks: ``id`` and ``n`` for counts, roots ``id`` and ``other`` for connections (``n`` 0)."""
    cell = float(np.sqrt(2 - 2 * cosine))
    bounds = blocks.select("block", "label", "width", "low", "high").withColumn(
        "from", F.floor(F.col("low")[0] / cell)).withColumn("to", F.floor(F.col("high")[0] / cell))
    # Blocks meet through the grid cells of the first dimension that both reach, in the lowest of them only.
    left = bounds.select("*", F.explode(F.sequence("from", "to")).alias("slab"))
    right = bounds.withColumn("from", F.col("from") - 1).select("*", F.explode(F.sequence("from", F.col("to") + 1)).alias("slab"))
    left, right = (side.select([F.col(c).alias(c if c in ("label", "width", "slab") else f"{c}_{name}") for c in side.columns])
                   for side, name in ((left, "a"), (right, "b")))
    gap = F.expr("""aggregate(zip_with(zip_with(low_a, high_b, (x, y) -> x - y), zip_with(low_b, high_a, (x, y) -> x - y),
                              (x, y) -> power(greatest(x, y, 0D), 2)), 0D, (x, y) -> x + y)""")
    pairs = (left.join(right, ["label", "width", "slab"]).filter("block_a < block_b AND slab = greatest(from_a, from_b)")
             .filter(gap <= 2 - 2 * cosine + 1e-9).select("block_a", "block_b"))
    sides = [blocks.select([F.col(c).alias(f"{c}_{name}") for c in ("block", "width", "ids", "copies", "roots", "vectors")])
             for name in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                both = []
                for name in ("a", "b"):
                    if (block := row[f"block_{name}"]) not in held:
                        if len(held) > 1:
                            held.pop(next(iter(held)))
                        units = unit_rows(np.frombuffer(row[f"vectors_{name}"], stored).reshape(-1, row[f"width_{name}"]).astype(np.float64))
                        held[block] = (units, projected(units, axes),
                                       *(np.frombuffer(row[f"{c}_{name}"], np.int64) for c in ("ids", "copies", "roots")))
                    both.append(held[block])
                (x, at_x, ids_x, copies_x, roots_x), (y, at_y, ids_y, copies_y, roots_y) = both
                n_x, n_y, joined = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), set()
                for a, c, linked in close_stretches(x, y, at_x, at_y, cosine):
                    b, d = a + len(linked), c + linked.shape[1]
                    n_x[a:b] += linked @ copies_y[c:d]
                    n_y[c:d] += copies_x[a:b] @ linked
                    own, own_at = np.unique(roots_x[a:b], return_inverse=True)
                    other, other_at = np.unique(roots_y[c:d], return_inverse=True)
                    met = np.zeros((len(own), len(other)), bool)
                    one, two = np.nonzero(linked)
                    met[own_at[one], other_at[two]] = True
                    one, two = np.nonzero(met)
                    joined.update(zip(own[one].tolist(), other[two].tolist()))
                some_x, some_y, edges = n_x > 0, n_y > 0, np.array(list(joined), np.int64).reshape(-1, 2)
                ids = np.concatenate([ids_x[some_x], ids_y[some_y], edges[:, 0]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.concatenate([n_x[some_x], n_y[some_y], 0 * edges[:, 0]])),
                     pa.array(np.concatenate([ids[: len(ids) - len(edges)], edges[:, 1]]))], names=["id", "n", "other"])

    return (pairs.join(sides[0], "block_a").join(sides[1], "block_b").mapInArrow(run, "id long, n long, other long"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Every row with its links to other vectors of its label whose cosine is ``cosine`` or more.

    Returns ``id_col``, ``n_links``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is its own id).  Ids are whole numbers.  A vector that is null, empty,
    zero or holds a null or non-finite component links with nothing, nor does one without a label
    or an id; vectors of different lengths have no cosine.  Equal vectors of one label are linked,
    rows that repeat an id among them; rows that share an id share its class.  An empty table
    gives no rows.  Other columns are ignored.
    """
    folder = fresh_dir(vectors.sparkSession, "vector_links")
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).alias("v"))
    axes, stored = principal_dimensions(given), _stored_type(given)
    rows = stage(_prepared(given, axes, float(np.sqrt(2 - 2 * cosine))), f"{folder}/rows")
    entries = stage(rows.filter("key IS NOT NULL AND id IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("label").alias("label"), F.min("cell").alias("cell"),
        F.min("vector").alias("vector")), f"{folder}/entries")
    blocks = stage(_blocks(entries, axes, cosine, stored), f"{folder}/blocks")
    links = stage(_inner_links(blocks).union(_outer_links(blocks, cosine, axes, stored)), f"{folder}/links")
    classes = components(links.select("id", "other"), f"{folder}/classes")
    found = stage(
        entries.select("key", "id", "copies").join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(classes.toDF("id", "root"), "id", "left").filter("copies > 1 OR n > 0 OR root IS NOT NULL")
        .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root")),
        f"{folder}/found")
    component = F.coalesce("root", "id")
    return rows.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")).join(found, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))
