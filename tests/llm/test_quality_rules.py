"""Quality measures against a plain count of the same things; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from churnkit.llm.quality_rules import RULES, STOP_WORDS, Rule, judge_quality


def measures(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}),
            "n_stop_words": sum(w in STOP_WORDS for w in words)}


def made_up_texts() -> list[str | None]:
    rnd = random.Random(2)
    some = lambda n, k: " ".join(rnd.choices(["the", "of", "naïve", "日本", "a#b", "<x>", "𝒳", "y"][:k], k=n))
    texts = [some(rnd.randint(0, 60), rnd.randint(1, 8)) for _ in range(60)]
    texts += ["\n".join(rnd.choices(["one line", "two lines ", "two lines", " ", "\x0b"], k=9)) for _ in range(20)]
    phrase = some(11, 8)
    return [*texts, f"{phrase} {some(30, 8)}\t{phrase}", some(20_000, 8), None, "", " \r\n", "w", "w", "   x"]


def test_measures_match_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5, "old") for i, t in enumerate(texts)], "id long, text string, n_words long, row string")
    found = {r["row"]["id"]: r for r in judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = measures(text)
        assert {name: found[i][name] for name in want} == want
        assert found[i]["row"]["n_words"] == 5


def test_rules_name_what_a_text_fails(spark):
    sound = " ".join(f"the word{i} of" for i in range(20))
    texts = [sound, sound.replace(" ", "### "), "too few", None, sound.replace("the", "xx").replace("of", "yy")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    failed = {r["row"]["id"]: (r["kept"], r["failed"]) for r in judge_quality(docs).collect()}
    assert failed[0] == (True, [])
    assert "too many symbols" in failed[1][1] and not failed[1][0]
    assert {"too short or too long"} <= set(failed[2][1]) & set(failed[3][1])
    assert failed[4] == (False, ["too few stop words"])
    # A bound itself passes; a table without rules keeps everything.
    exact = judge_quality(docs.where("id = 2"), [Rule("length", "n_words", 2, 2)])
    assert exact.first()["kept"] and judge_quality(docs, []).where("kept").count() == len(texts)
    assert judge_quality(docs.limit(0), RULES).count() == 0
