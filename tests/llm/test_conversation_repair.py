"""Repairs against a plain search over all edit sequences.  All messages are made up for the tests."""

import heapq
import random
import re

from ledgerloom.llm.conversation_repair import Edits, Repair, audit, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, row string"


def cheapest(messages):
    """Dijkstra over (messages read, roles so far), by cost and then by the edits as text."""
    todo, done = [(0, "", 0, "", ())], set()
    while todo:
        cost, edits, at, roles, texts = heapq.heappop(todo)
        if (at, roles[-1:] if roles != "s" else "S") in done:
            continue
        done.add((at, roles[-1:] if roles != "s" else "S"))
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, texts
        if at < len(messages):
            role, text, must_go, cut_off = messages[at]
            heapq.heappush(todo, (cost + 4, edits + "D", at + 1, roles, texts))
        for new in "sua":
            if re.fullmatch("s?(ua)*u?", roles + new):
                name = {"u": "user", "a": "assistant", "s": None}[new]
                if name:
                    heapq.heappush(todo, (cost + 3, edits + "I", at, roles + new, (*texts, (name, ""))))
                if at < len(messages) and not must_go:
                    if name:
                        heapq.heappush(todo, (cost + 3 + 3 * cut_off, edits + "R", at + 1, roles + new, (*texts, (name, text))))
                    if role[:1] == new:
                        heapq.heappush(todo, (cost + 3 * cut_off, edits + "K", at + 1, roles + new, (*texts, (role, text))))


def brute(rows):
    """The audit and the remaining messages of one conversation, by plain loops."""
    rows = sorted(((t is not None, t or 0), r or " " if r is None else r, " " if x is None else x) for _, t, r, x in rows)
    turns, seen, messages, counts = [t for (known, t), _, _ in rows if known], set(), [], [0, 0, 0]
    for _, role, text in rows:
        visible = re.sub("[\x20\x09-\x0d]+$", "", text)
        fault = 0 if not visible else 1 if (role, text) in seen else 2 if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        messages.append((role, text, fault in (0, 1), fault == 2))
    initials = [m[0][:1] for m in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, texts = cheapest(messages)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *counts, illegal, cost, edits), texts


def made_up(n, seed):
    rnd = random.Random(seed)
    texts = ["Hello.", "Hello.", "Why?", "no end", "", " \t\x0b", None, "Yes! \r\n", "a\x85", "Fine.\xa0", "x.", "ok!", "Well..."]
    return [(i, rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rnd.choice(texts))
            for i in range(n) for _ in range(rnd.randrange(1, 10))]


def test_equals_plain_search(spark):
    rows = made_up(250, 4) + [(900, 1, "user", "Hi."), (900, 1, "user", "Hi."), (901, None, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "Hi.", "x")], SCHEMA).repartition(5)
    found = audit(turns)
    kept = {}
    for r in repaired_messages(turns, found).collect():
        kept.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    found = {r.conv_id: (*r[1:7], "".join(s.edit for s in r.steps)) for r in found.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        want, texts = brute([r for r in rows if r[0] == conv])
        assert found[conv] == want, conv
        assert tuple(t[1:] for t in sorted(kept.get(conv, []))) == texts


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert audit(turns).collect() == [] and repaired_messages(turns, audit(turns)).collect() == []


def test_sequences_compare_like_texts(monkeypatch):
    for modulus in ((1 << 61) - 1, 3):  # hashes modulo 3 collide all the time
        monkeypatch.setattr("ledgerloom.llm.conversation_repair.MODULUS", modulus)
        rnd, edits, texts = random.Random(modulus), Edits(), [""]
        for _ in range(600):
            parent, edit = rnd.randrange(max(0, len(texts) - 30), len(texts)), rnd.choice("DKIR")
            edits.add(parent, edit, 0)
            texts.append(texts[parent] + edit)
        for _ in range(4000):
            a, b = rnd.randrange(len(texts)), rnd.randrange(len(texts))
            assert edits.less(a, b) == (texts[a] < texts[b])


def test_long_conversation():
    repair = Repair()
    for i in range(20_000):
        repair.read("ua"[i % 2], False, False, i)
    cost, steps = repair.result()
    assert cost == 0 and len(steps) == 20_000 and {s[0] for s in steps} == {"K"}
