"""Token ids of texts that are encoded part by part."""

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnkit.llm import tokens
from churnkit.llm.queries import tokenizer_file

# Made up for the test: odd white space, marks, scripts and added tokens.
TEXTS = ["The cat sat. The cat, the CAT!!", "", None, " a", "a ", "  two  spaces ", "tab\t space", "a\n\nb\n c", "thin  space",
         "été naïve œuvre, $$$ x%%%", "it's we'll 12 3,4", "中文 字", "cuqqcutter qqcut, cut", "end<|endoftext|>end <|endoftext|>", "\x1c \x85 \x0b x"]


def _same_as_library(path):
    ids, bounds = tokens.load_encoder(path).encode(pa.array(TEXTS, pa.string()))
    library = Tokenizer.from_file(path)
    for text, low, high in zip(TEXTS, bounds[:-1], bounds[1:]):
        assert ids[low:high].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_ids_are_the_librarys():
    _same_as_library(tokenizer_file())


def test_an_added_token_of_letters_lies_within_words(tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as file:
        spec = json.load(file)
    last = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    spec["added_tokens"].append({"id": last + 1, "content": "qqcut", "single_word": False, "lstrip": False, "rstrip": False,
                                 "normalized": False, "special": True})
    path = tmp_path / "letters.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    _same_as_library(str(path))


def test_only_different_parts_become_strings(monkeypatch):
    seen = []
    encoder = tokens.load_encoder(tokenizer_file())
    look_up = encoder.parts.positions
    monkeypatch.setattr(encoder.parts, "positions", lambda keys, text_of: seen.append(len(keys)) or look_up(keys, text_of))
    encoder.encode(pa.array(["one two three " * 1000] * 2))
    assert seen[0] < 10


def test_a_failed_look_up_leaves_no_part_without_ids():
    def fail(texts):
        raise ValueError("no ids")

    cache = tokens.PartCache(fail)
    for _ in range(2):
        with pytest.raises(ValueError):
            cache.positions(["a"])
