"""The corpus pipeline from raw documents to packed sequences; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from churnkit.llm.token_files import SequenceFile, write_token_files
from churnkit.llm.queries import tokenizer_file
from churnkit.llm.shared import saved
from churnkit.session import run_folder

ENGLISH = "the of and to in is that for with as on are this be at by from have it was not they which".split()
GERMAN = "der die das und ist den von zu mit ein eine im auf nicht sich auch werden wird bei einer".split()


def made_up_rows() -> list[tuple]:
    rnd = random.Random(12)
    some = lambda words, n: " ".join(rnd.choice(words) + rnd.choice(["", "", "er", "ing", "s", str(rnd.randint(0, 99))]) for _ in range(n))
    passage = some(ENGLISH, 70)
    texts = [(some(ENGLISH, 150), "en") for _ in range(30)] + [(some(GERMAN, 150), "de") for _ in range(30)]
    texts += [(f"{some(ENGLISH, 90)} {passage} {some(ENGLISH, 90)}", "en") for _ in range(4)]
    texts += [(texts[0][0], "en"), (texts[0][0].replace(" ", "  ", 5), None), (texts[1][0] + " tail", "en")]
    texts += [(None, None), ("", "en"), ("12 34 ...", None), ("語彙文章漢字" * 30, None)]
    return [(i, text, lang, "made up", len(text or ""), "own words", -1) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # Two columns carry names that the stages use themselves.
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string, n_chars int, "
                                                 "kept_text string, n_words int").repartition(2)


def test_every_stage_passes_on_what_it_keeps(spark, docs):
    given, rows = docs, {r[0]: r for r in made_up_rows()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "stage")
        assert docs.schema.simpleString() == given.schema.simpleString()
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    known = set(kept["language"])
    assert known == set(range(67))
    assert known - set(kept["exact copies"]) in ({0, 64}, {0, 65}, {64, 65})
    near = set(kept["exact copies"]) - set(kept["near copies"])
    assert len(near) == 1 and near <= {1, 66}
    for i, row in kept["repeated passages"].items():
        assert (row["kept_text"], row["n_words"], row["n_chars"]) == ("own words", -1, len(row["text"]))
        whole = rows[i][1]
        assert len(row["text"].split()) == 180 if 60 <= i < 64 else row["text"] == whole
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {p["doc_id"] for p in pieces} == set(kept["repeated passages"])


def test_sequences_are_found_by_position(spark, docs):
    files = write_token_files(docs, run_folder(spark, "sequences"), tokenizer_file(), length=16)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    wanted = [i for row in made_up_rows() for i in [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]]
    for row in files.collect():
        sequences = SequenceFile(row["file"])
        for i in random.Random(1).sample(range(len(sequences)), 20):
            ids, mask = sequences[i]
            first = row["start"] + 16 * i
            own = wanted[first: min(first + 16, row["start"] + row["n_tokens"])]
            assert ids[: len(own)].tolist() == own and mask.to_pylist() == [k < len(own) for k in range(16)]
            assert not ids.flags.owndata
        with pytest.raises(IndexError):
            sequences[len(sequences)]
