"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded, gated attention weighs the
passages, and the weighted sum is scored.  Only documents carry labels: the attention
weights are learned from them.  Fitting uses a bounded sample of labelled documents on
one machine; scoring reads every passage of every document inside the scan's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1024
LAGS = 8
CHUNK = 1 << 18  # a multiple of PASSAGE_BYTES

# Kinds of bytes whose shares and successions describe a passage.
_KINDS = [b" ", b"\n\r\t", b"aeiouy", b"bcdfghjklmnpqrstvwxz", b"AEIOUY", b"BCDFGHJKLMNPQRSTVWXZ",
          b"0123456789", b".", b",;:", b"!?", b"|", b"#$%&*@^~", b"'\"`-_", b"()[]{}<>/\\=+"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
_KIND[0xC0:] = len(_KINDS) + 1
_N = len(_KINDS) + 2
N_FEATURES = _N * _N + LAGS + 2
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage of ``texts``, and the text that each belongs to.

    Features: how often each kind of byte follows each other kind, how many words repeat the
    word 1 to 8 places before, the mean word length, and the passage's length.  An empty text
    is one passage without bytes.
    """
    sizes = np.array([len(t) for t in texts])
    per_text = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    owner = np.repeat(np.arange(len(texts)), per_text)
    first = np.r_[0, np.cumsum(per_text)[:-1]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(owner)
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(data):
        return out, owner
    start = np.r_[0, np.cumsum(sizes)[:-1]]
    passage = (np.arange(len(data)) - np.repeat(start, sizes)) // PASSAGE_BYTES + np.repeat(first, sizes)
    length = np.bincount(passage, minlength=n)
    kind = _KIND[data]
    inside = passage[1:] == passage[:-1]
    pairs = np.bincount((passage[:-1] * _N * _N + kind[:-1] * _N + kind[1:])[inside], minlength=n * _N * _N)
    out[:, : _N * _N] = pairs.reshape(n, -1) / np.maximum(length, 1)[:, None]

    word = kind > 1
    begins = np.flatnonzero(word & np.r_[True, ~word[:-1] | ~inside])
    if len(begins):
        number = np.cumsum(np.isin(np.arange(len(data)), begins, assume_unique=True))[word] - 1
        place = np.flatnonzero(word) - begins[number]
        hashes = np.add.reduceat(data[word] * _POWERS[place & 63], np.flatnonzero(np.r_[True, np.diff(number) > 0]))
        home = passage[begins]
        words = np.maximum(np.bincount(home, minlength=n), 1)
        for lag in range(1, LAGS + 1):
            again = (hashes[lag:] == hashes[:-lag]) & (home[lag:] == home[:-lag])
            out[:, _N * _N + lag - 1] = np.bincount(home[lag:][again], minlength=n) / words
        out[:, -2] = length / words / 20
    out[:, -1] = np.log1p(length) / 7
    return out, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``e``, gated attention ``v``, ``u``, ``w`` and scorer ``s`` over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's representation and its attention before normalisation."""
        p = self.weights
        h = np.tanh(np.clip((features - self.mean) * self.scale, -5, 5) @ p["e"] + p["e0"])
        return h, (np.tanh(h @ p["v"]) * _sigmoid(h @ p["u"])) @ p["w"]

    def score(self, h: np.ndarray, attention: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for each of ``n`` documents."""
        share = np.exp(attention)
        total = np.bincount(owner, share, n)
        pooled = np.bincount(owner, share * (h @ self.weights["s"]), n) / np.maximum(total, 1e-30)
        return _sigmoid(pooled + self.weights["s0"][0])


def fit(texts: list[bytes], labels: np.ndarray, hidden: int = 24, epochs: int = 30, seed: int = 7) -> AttentionModel:
    """Learn from document labels (0 or 1) with Adam on the log loss."""
    random = np.random.default_rng(seed)
    features, owner = passage_features(texts)
    mean, deviation = features.mean(axis=0), features.std(axis=0)
    scale = np.where(deviation > 1e-6, 1 / np.maximum(deviation, 1e-6), 0)
    x = np.clip((features - mean) * scale, -5, 5)
    shapes = {"e": (N_FEATURES, hidden), "e0": (hidden,), "v": (hidden, hidden), "u": (hidden, hidden),
              "w": (hidden,), "s": (hidden,), "s0": (1,)}
    p = {k: random.normal(0, shape[0] ** -0.5, shape) * (k not in ("e0", "s0")) for k, shape in shapes.items()}
    moment, spread, step = {k: 0 * v for k, v in p.items()}, {k: 0 * v for k, v in p.items()}, 0
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 128):
            docs = order[at : at + 128]
            rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
            bag = np.repeat(np.arange(len(docs)), starts[docs + 1] - starts[docs])
            xb = x[rows]
            h = np.tanh(xb @ p["e"] + p["e0"])
            t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
            a = np.exp((t * g) @ p["w"])
            a /= np.bincount(bag, a)[bag]
            z = h @ p["s"]
            pooled = np.bincount(bag, a * z)
            error = (_sigmoid(pooled + p["s0"]) - labels[docs]) / len(docs)
            d_z, d_a = error[bag] * a, error[bag] * a * (z - pooled[bag])
            d_tg = d_a[:, None] * p["w"]
            d_t, d_g = d_tg * g * (1 - t * t), d_tg * t * g * (1 - g)
            d_h = (d_z[:, None] * p["s"] + d_t @ p["v"].T + d_g @ p["u"].T) * (1 - h * h)
            grads = {"e": xb.T @ d_h, "e0": d_h.sum(0), "v": h.T @ d_t, "u": h.T @ d_g,
                     "w": (t * g).T @ d_a, "s": h.T @ d_z, "s0": np.array([error.sum()])}
            step += 1
            for k, grad in grads.items():
                grad = grad + 1e-4 * p[k]
                moment[k] = 0.9 * moment[k] + 0.1 * grad
                spread[k] = 0.99 * spread[k] + 0.01 * grad * grad
                p[k] -= 0.01 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(mean.astype(np.float32), scale.astype(np.float32), {k: v.astype(np.float32) for k, v in p.items()})


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = 3000, max_bytes: int = 32_768,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionModel | None:
    """Fit on at most ``max_documents`` labelled documents of at most ``max_bytes`` bytes each.

    The sample is taken by a hash of the id, so it is the same in every run; only fitting is
    bounded in this way.  Null labels and ids are left out.  Without labelled documents, or
    with one label only, there is nothing to learn and the result is None.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col), F.col(label_col).cast("int").alias("label"))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    short = docs.select(F.col(id_col), text.alias("content")).filter(F.octet_length("content") <= max_bytes)
    # Twice as many labels as needed, as some belong to long or missing documents.
    sample = known.orderBy(F.xxhash64(id_col), id_col).limit(2 * max_documents)
    rows = (short.join(F.broadcast(sample), id_col).orderBy(F.xxhash64(id_col), id_col)
            .limit(max_documents).select("content", "label").toArrow())
    truth = np.array(rows["label"].to_pylist(), np.float64)
    if len(set(truth)) < 2:
        return None
    return fit(rows["content"].to_pylist(), truth)


def quality_of(text_col: str, model: AttentionModel | None) -> Column:
    """The score of each text, 0 to 1, as a column.  Null texts count as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or b"" for t in batch.to_pylist()]
            if model is None:
                yield pa.array([0.5] * len(texts), pa.float64())
                continue
            # Long texts are encoded in chunks; attention then spans all their passages.
            chunks = [(i, t[at : at + CHUNK]) for i, t in enumerate(texts) for at in range(0, max(1, len(t)), CHUNK)]
            parts, group, size = [], [], 0
            for i, chunk in [*chunks, (None, None)]:
                if group and (chunk is None or size + len(chunk) > CHUNK):
                    features, owner = passage_features([c for _, c in group])
                    parts.append((*model.encode(features), np.array([d for d, _ in group])[owner]))
                    group, size = [], 0
                if chunk is not None:
                    group.append((i, chunk))
                    size += len(chunk)
            h, attention, owner = map(np.concatenate, zip(*parts)) if parts else (np.zeros((0, 1)),) * 3
            yield pa.array(model.score(h, attention, owner, len(texts)).astype(np.float64) if parts else [], pa.float64())

    return F.arrow_udf(run, "double")(F.col(text_col).cast("binary"))


def score(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``quality_score``, 0 to 1, for every row.

    Scores depend on the text alone.  An empty text is one empty passage.  Without a model
    every score is 0.5.
    """
    return docs.select(F.col(id_col), quality_of(text_col, model).alias("quality_score"))


def keep_good(docs: DataFrame, model: AttentionModel | None, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score below ``least``."""
    return docs.filter(quality_of(text_col, model) >= least)
