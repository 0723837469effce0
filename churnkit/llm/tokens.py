"""Token ids of whole texts by the ``tokenizers`` library, encoding each distinct stretch of text once.

A byte-level tokenizer never merges across a space that follows a visible character, so a
text can be cut there and the parts encoded apart.  Natural text repeats most such parts;
each task keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from churnkit.llm.arrow import release_memory

# The published split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Letters are one word, and any of these marks behind them another.
MARKS = ".,;:!?#*$%&"
CACHE_PARTS = 600_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
# The same for Arrow, whose \s is ASCII.
_ARROW_SPACE_AFTER_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
_CUTS = re.compile(r"(?<=\S)(?= )")


def text_parts(text: str) -> list[str]:
    """Cut a text before every space that follows a visible character, and name each part by a
    key: a part of one leading space and no other has the rest as its key, a part without a
    space has itself and one space, any other has two spaces and itself."""
    if _SPACE_AFTER_SPACE.search(text) is None:
        parts = text.split(" ")
        parts[0] += " "
        return parts
    return [p + " " if " " not in p else p[1:] if p.rfind(" ") == 0 else "  " + p for p in _CUTS.split(text)]


def part_of(key: str) -> str:
    """The text that a key of :func:`text_parts` names."""
    if key.startswith("  "):
        return key[2:]
    return key[:-1] if key.endswith(" ") else " " + key


def keys_of(texts: list[str | None]) -> tuple[list[str], list[int]]:
    """The keys of all parts, text after text, and the n + 1 offsets of each text's keys."""
    keys: list[str] = []
    edges = [0]
    for text in texts:
        if text:
            keys += text_parts(text)
        edges.append(len(keys))
    return keys, edges


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _put(values: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``values`` with ``new`` behind its first ``used`` entries; a full array grows by a quarter at least,
    so that many small additions copy little."""
    if used + len(new) > len(values):
        values = np.append(values[:used], np.zeros(max(used // 4, len(new)), values.dtype))
    values[used: used + len(new)] = new
    return values


class PartCache:
    """Ids of the parts met so far, in one flat array; forgotten when it would hold too many parts.

    The arrays ``ids``, ``starts``, ``lengths`` and ``chars`` (characters of each part) may be longer than
    what they hold.

    ``encode_parts`` takes a list of new texts and returns their ids, one after another, and
    how many each has.
    """

    def __init__(self, encode_parts, limit: int = CACHE_PARTS):
        self.encode_parts, self.limit = encode_parts, limit
        self._forget()

    def _forget(self) -> None:
        # A key that is looked up for the first time gets the next number.
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.parts = self.held = 0
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.lengths, self.chars = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def positions(self, keys: list[str], text_of=str) -> np.ndarray:
        """Where each key's entry is in ``starts`` and ``lengths``; ``text_of`` gives a new key's text."""
        try:
            at = np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))
            if len(self.index) > self.limit and self.parts:
                self._forget()
                at = np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))
            if len(self.index) > self.parts:
                self._add([text_of(k) for k in islice(reversed(self.index), len(self.index) - self.parts)][::-1])
        except BaseException:
            # Numbered keys without ids must not stay.
            self._forget()
            raise
        return at

    def _add(self, texts: list[str]) -> None:
        """Enter the ids of the newest keys' texts."""
        ids, lengths = self.encode_parts(texts)
        self.starts = _put(self.starts, self.parts, self.held + np.cumsum(lengths) - lengths)
        self.lengths = _put(self.lengths, self.parts, lengths)
        self.chars = _put(self.chars, self.parts, np.fromiter(map(len, texts), np.int64, len(texts)))
        self.ids = _put(self.ids, self.held, ids)
        self.parts += len(texts)
        self.held += len(ids)

    def look_up(self, keys: list[str], text_of=str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all keys, one after another, and the offsets of each key's ids."""
        at = self.positions(keys, text_of)
        lengths = self.lengths[at]
        return gather(self.ids, self.starts[at], lengths), np.append(0, np.cumsum(lengths))


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others for the letters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class TextEncoder:
    """Encodes whole texts with a byte-level vocabulary, given how to encode words by themselves.

    ``spec`` is the content of a tokenizer file; ``encode_words`` takes a list of words and returns
    their ids, one after another, and how many each has.
    """

    def __init__(self, spec: dict, encode_words):
        before = spec.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level tokenizers without normalizer or added space can encode parts")
        added = spec.get("added_tokens") or []
        if any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") for t in added):
            raise ValueError("an added token reaches over a space")
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        # An added token of letters and marks alone can lie within any word.
        self.plain_words = not any(all(c.isalpha() or c in MARKS for c in token) for token in self.special)
        self.max_id = max([*spec["model"]["vocab"].values(), *self.special.values()])
        self.encode_words = encode_words
        self.words, self.parts = PartCache(self._encode_words), PartCache(self._encode_parts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self.encode_words(["" if w in self.special else w for w in words])
        special = [i for i, w in enumerate(words) if w in self.special]
        if special:
            ids = np.insert(ids, np.cumsum(lengths)[special], [self.special[words[i]] for i in special])
            lengths[special] = 1
        return ids, lengths

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches of text: cut at special tokens, then into words."""
        words, edges = [], [0]
        for part in parts:
            word = part.rstrip(MARKS)
            if self.plain_words and word[word.startswith(" "):].isalpha():
                words.append(word)
                if len(word) < len(part):
                    words.append(part[len(word):])
            else:
                stretches = self.special_split.split(part) if self.special_split else [part]
                for i, stretch in enumerate(stretches):
                    words += [stretch] if i % 2 else WORDS.findall(stretch)
            edges.append(len(words))
        ids, bounds = self.words.look_up(words)
        return ids, np.diff(bounds[edges])

    def _places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the cache has the parts of all texts, text after text, and how many parts each text has.

        Arrow tells the parts apart, so that only the different ones become Python strings."""
        uneven = pc.match_substring_regex(texts, _ARROW_SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
        coded = split.flatten().dictionary_encode()
        keys, edges = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), split.offsets.to_numpy()
        order = coded.indices.to_numpy().astype(np.int64)
        # A text's first part has no space before it.
        first = edges[:-1]
        heads = [keys[i] + " " for i in order[first].tolist()]
        order[first] = len(keys) + np.arange(len(first))
        others, other_edges = keys_of(texts.filter(pa.array(uneven)).to_pylist())
        places = self.parts.positions(keys + heads + others, part_of)
        counts = np.zeros(len(texts), np.int64)
        counts[~uneven], counts[uneven] = np.diff(edges), np.diff(other_edges)
        if others:
            starts = np.zeros(len(texts), np.int64)
            starts[~uneven], starts[uneven] = first, len(order) + np.array(other_edges[:-1])
            order = gather(np.append(order, len(keys) + len(heads) + np.arange(len(others))), starts, counts)
        return places[order], counts

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, text after text, and the n + 1 offsets of each text's ids; null is empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        at, counts = self._places(texts.fill_null(""))
        lengths = self.parts.lengths[at]
        bounds = np.append(0, np.cumsum(lengths))
        return gather(self.parts.ids, self.parts.starts[at], lengths), bounds[np.append(0, np.cumsum(counts))]

    def shrink(self) -> None:
        """Forget caches that are more than half full, so that a worker process left idle after a task holds little."""
        for cache in (self.words, self.parts):
            if len(cache.index) > cache.limit // 2:
                cache._forget()
        release_memory()

    def count_parts(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens and how many characters each part has, given the keys of :func:`keys_of`."""
        at = self.parts.positions(keys, part_of)
        return self.parts.lengths[at], self.parts.chars[at]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per worker process; the library's model encodes the words."""
    from tokenizers import Tokenizer

    release_memory()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, letters = Tokenizer.from_file(path).model, dict(enumerate(byte_letters()))
    space = letters[ord(" ")]

    def spelled(word: str) -> str:
        """A word in the letters that stand for its bytes; visible ASCII stands for itself."""
        if word.isascii() and word.isprintable():
            return word.replace(" ", space)
        return word.encode().decode("latin-1").translate(letters)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        edges = [0]
        for word in words:
            if word:
                ids += [t.id for t in model.tokenize(spelled(word))]
            edges.append(len(ids))
        return np.array(ids, np.uint32), np.diff(edges)

    return TextEncoder(spec, encode_words)


def release_encoders() -> None:
    """Forget the encoders that earlier jobs left in this worker process."""
    load_encoder.cache_clear()
