"""Source comparison against plain loops over all terms and sources."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import source_divergence
from ledgerloom.llm.source_divergence import divergence, pair_sums, price

SCHEMA = "lang string, source string, text string, value int, rank string"


def brute(rows, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        usual, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in own if o != s]
            terms = [(-((p[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


def made_up(n):
    """Made-up texts in three languages; words differ in frequency, and sources in their favourites."""
    rnd = random.Random(n)
    words = ["Été", "straße", "λόγος", "don't", "A1b", "x_y", "Ünder", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    rows = []
    for i in range(n):
        source = rnd.choice(["a", "a", "a", "é", "Z", None, "s 1"])
        start = len(source or "") * 7
        rows.append((rnd.choice(["en", "xx", None]), source,
                     " ".join(words[start + int(rnd.expovariate(0.05)) % 290] for _ in range(rnd.randrange(1, 80)))))
    return rows + rows[:5] + [("en", "silent", None), ("en", "silent", " 12 "), ("one", "only", "a b c"), ("no", "p", "a"), ("no", "q", None)]


@pytest.mark.parametrize("bucket", [500_000, 40])
def test_equals_plain_loops(spark, monkeypatch, bucket):
    monkeypatch.setattr(source_divergence, "BUCKET_ROWS", bucket)
    rows = made_up(300)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in divergence(docs, top=20).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, 20)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_products_equal_single_terms():
    random_state = np.random.default_rng(3)
    groups, terms = 7, 900
    counts = random_state.poisson(random_state.exponential(4, terms) ** 2, (groups, terms))
    share = 1 + 10**9 * (counts + 1) // (counts.sum(1, keepdims=True) + terms)
    group, term = np.nonzero(counts)
    absent = 1 + 10**9 // (counts.sum(1) + terms)
    found = pair_sums(term, group, share[group, term], absent)
    assert all(found[a, b] == price(share[a], share[b]).sum() for a in range(groups) for b in range(groups))


def test_long_texts_are_split_between_words():
    text = ("aB cd, " * 50).encode()
    assert sum(source_divergence.split_terms(text, 10), []) == [b"ab", b"cd"] * 50
