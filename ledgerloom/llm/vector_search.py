"""Exact top-k by inner product over a bit-sliced index.

Each block of vectors is turned into bitmaps: one per dimension and binary digit of the
coarsely quantised component.  For a query, the slices of all dimensions are added with
bitmap arithmetic (full adders on whole bitmaps), which gives every row's approximate
score as a few bitmaps.  The k-th best approximate score is found from the most
significant slice downward; the rows within the quantisation error of it are the
boundary rows, and only those are scored exactly.

Queries and candidates meet block by block: Spark sends each block of queries to each
block of candidates, and the k best of every block are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 65_536
CELLS_PER_BLOCK = 1 << 22  # 32 MB
QUERIES_PER_BLOCK = 512
ROW_STEP = 8
QUERY_STEP = 8


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x); unusable vectors are left out.

    A vector takes no part if it or its id is null, or a component is null or not finite.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.col(vector_col)
    return (vectors.filter(F.col(id_col).isNotNull() & v.isNotNull() & F.forall(v, finite))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def packed(rows: DataFrame, per_block: int) -> DataFrame:
    """Blocks of up to ``per_block`` vectors: ``ids``, ``width`` and ``matrix`` as raw int64.

    Wide vectors make blocks of fewer rows: a matrix has ``CELLS_PER_BLOCK`` numbers at most.
    Shorter vectors are filled up with zeros, which add nothing to a product.
    """

    def pack(ids: list[int], rows: list[np.ndarray], width: int) -> pa.RecordBatch:
        matrix = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            matrix[i, : len(row)] = row
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([width], pa.int32()),
             pa.array([matrix.tobytes()])], names=["ids", "width", "matrix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, width = [], [], 0
        for batch in batches:
            column = batch.column(1)
            ends = np.cumsum(pc.list_value_length(column).to_numpy())
            for i, row in zip(batch.column(0).to_pylist(), np.split(column.flatten().to_numpy(), ends[:-1])):
                if ids and (len(ids) == per_block or (len(ids) + 1) * max(width, len(row)) > CELLS_PER_BLOCK):
                    yield pack(ids, vectors, width)
                    ids, vectors, width = [], [], 0
                ids.append(i)
                vectors.append(row)
                width = max(width, len(row))
        if ids:
            yield pack(ids, vectors, width)

    return rows.mapInArrow(run, "ids binary, width int, matrix binary")


class BitSlicedIndex:
    """Bitmaps of a block's quantised components; bit r of a bitmap belongs to row r."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.rows = matrix, len(matrix)
        self.largest = float(np.abs(matrix).max(initial=0))
        self.floats = matrix.astype(np.float64)
        self.low = matrix.min(axis=0) // ROW_STEP if matrix.size else np.zeros(matrix.shape[1], np.int64)
        steps = matrix // ROW_STEP - self.low
        self.digits = int(steps.max(initial=0)).bit_length()
        middle = (steps + self.low) * ROW_STEP + (ROW_STEP - 1) / 2
        self.row_error = np.sqrt(((matrix - middle) ** 2).sum(axis=1)).max(initial=0)
        self.norm = np.sqrt((middle**2).sum(axis=1)).max(initial=0)
        fill = -self.rows % 64
        self.slices = [[self._bitmap(steps[:, d] >> b & 1, fill) for b in range(self.digits)]
                       for d in range(matrix.shape[1])]
        self.all = self._bitmap(np.ones(self.rows, np.int64), fill)

    @staticmethod
    def _bitmap(bits: np.ndarray, fill: int) -> np.ndarray:
        return np.packbits(np.r_[bits, np.zeros(fill, np.int64)].astype(np.uint8), bitorder="little").view(np.uint64)

    def add_up(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of each row's sum of |weight| * component, negative ones counted down."""
        columns: list[list[np.ndarray]] = [[] for _ in range(64)]
        for d in np.flatnonzero(weights):
            weight = abs(int(weights[d]))
            own = self.slices[d] if weights[d] > 0 else [s ^ self.all for s in self.slices[d]]
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for b, s in enumerate(own):
                        columns[shift + b].append(s)
        out = []
        for at, column in enumerate(columns):
            while len(column) >= 3:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[at + 1].append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                column[:] = [a ^ b]
                columns[at + 1].append(a & b)
            out.append(column[0] if column else np.zeros_like(self.all))
        while out and not out[-1].any():
            out.pop()
        return out

    def kth_largest(self, scores: list[np.ndarray], k: int) -> int:
        """The k-th largest score (the smallest, if there are fewer rows)."""
        tied, above, value = self.all, 0, 0
        for b in range(len(scores) - 1, -1, -1):
            ones = tied & scores[b]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                tied, value = ones, value | 1 << b
            else:
                above, tied = above + n, tied & ~scores[b]
        return value if int(np.bitwise_count(tied).sum()) else 0

    def at_least(self, scores: list[np.ndarray], bound: int) -> np.ndarray:
        """Rows whose score is ``bound`` or more."""
        if bound <= 0:
            return np.arange(self.rows)
        if bound.bit_length() > len(scores):
            return np.arange(0)
        more, tied = np.zeros_like(self.all), self.all
        for b in range(len(scores) - 1, -1, -1):
            if bound >> b & 1:
                tied = tied & scores[b]
            else:
                more, tied = more | (tied & scores[b]), tied & ~scores[b]
        return np.flatnonzero(np.unpackbits((more | tied).view(np.uint8), bitorder="little")[: self.rows])

    def boundary(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best of ``query``."""
        weights = np.rint(query / QUERY_STEP).astype(np.int64)
        if not weights.any() or not self.digits:
            return np.arange(self.rows)
        # |true - approximate| by Cauchy-Schwarz, for the rounded row and the rounded query.
        error = (np.linalg.norm(query) * self.row_error
                 + np.linalg.norm(query - weights * QUERY_STEP) * self.norm) / (QUERY_STEP * ROW_STEP)
        scores = self.add_up(weights)
        return self.at_least(scores, self.kth_largest(scores, k) - int(np.ceil(2 * error)) - 1)

    def top(self, query: np.ndarray, own: int, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, id) of the k best rows other than ``own``, ties to the smaller id."""
        rows = self.boundary(query, k + int((ids == own).sum()))
        rows = rows[ids[rows] != own]
        # Sums below 2 ** 53 are exact in floating point, which is much faster.
        if self.largest * float(np.abs(query).sum()) < 2**53:
            exact = (self.floats[rows] @ query.astype(np.float64)).astype(np.int64)
        else:
            exact = self.matrix[rows] @ query
        best = np.lexsort((ids[rows], -exact))[:k]
        return list(zip(exact[best].tolist(), ids[rows][best].tolist()))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; all candidates if
    there are fewer than ``k``; nothing for empty inputs.  A candidate with the query's own
    id is skipped; ties go to the smaller id.  See ``quantised`` for unusable vectors.
    """
    asked = packed(quantised(queries, id_col, vector_col, scale), QUERIES_PER_BLOCK).select(
        F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("matrix").alias("q_matrix"))
    blocks = packed(quantised(candidates, id_col, vector_col, scale), ROWS_PER_BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if held != (row["ids"], row["matrix"]):
                    held = row["ids"], row["matrix"]
                    ids = np.frombuffer(row["ids"], np.int64)
                    index = BitSlicedIndex(np.frombuffer(row["matrix"], np.int64).reshape(len(ids), row["width"]))
                q_ids = np.frombuffer(row["q_ids"], np.int64)
                asked = np.frombuffer(row["q_matrix"], np.int64).reshape(len(q_ids), row["q_width"])
                found = []
                for own, query in zip(q_ids.tolist(), asked):
                    fitted = np.zeros(row["width"], np.int64)
                    fitted[: len(query)] = query[: row["width"]]
                    found += [(own, i, s) for s, i in index.top(fitted, own, ids, k)]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["query_id", "id", "score"])

    # Blocks, not rows, meet here: one pair per 512 queries and 65,536 candidates (fewer if they are wide).
    found = blocks.crossJoin(asked).mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
