"""Periodic runs against a search over all periods; all texts are made up."""

from __future__ import annotations

import random
import re

from churnkit.llm.periodic_runs import collapse_runs, find_runs


def runs_by_trial(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words one period apart, shortest periods first."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(least, times * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rnd: random.Random) -> list[str]:
    some = lambda n, k: rnd.choices(["a", "b", "é", "dd", "e", "f"][:k], k=n)
    unit = some(rnd.randint(1, 12), rnd.randint(1, 6))
    return some(rnd.randint(0, 20), 6) + unit * rnd.randint(0, 12) + unit[: rnd.randint(0, 5)] + some(rnd.randint(0, 20), 3)


def test_runs_of_short_lists():
    rnd = random.Random(9)
    for _ in range(400):
        words = made_up_words(rnd)
        codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
        assert [tuple(run) for run in find_runs([codes[w] for w in words], 6).tolist()] == runs_by_trial(words, 6)


def test_collapsed_texts(spark):
    rnd = random.Random(3)
    texts: list[str | None] = [rnd.choice([" ", "\n", " \t "]).join(made_up_words(rnd) + made_up_words(rnd)) for _ in range(150)]
    long = [str(rnd.random()) for _ in range(300)]
    texts += [" ".join(long * 4), " ".join(long * 2), "x " * 24, "x " * 23, "x", None, "", "\v \f", texts[0]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    found = {r["row"]["id"]: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trial(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i]["collapsed_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert sum(bool(r["runs"]) for r in found.values()) > 30
    assert collapse_runs(docs.limit(0)).count() == 0
