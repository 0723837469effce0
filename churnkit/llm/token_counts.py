"""Token counts that follow edits without encoding whole texts again.

Each document carries a segment tree over its text: a leaf covers a run of pre-token parts
and holds its characters and tokens, an inner node the sums of its two children.  An edit
touches the leaves under it; only those are encoded again, with neighbours where the edit
left no safe boundary, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import slices
from churnkit.llm.tokens import TextEncoder, keys_of, load_encoder

LEAF_PARTS = 32
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,length:int,replacement:string>>"


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """A segment tree as a heap: the root at 1, the children of i at 2i and 2i + 1, leaves last.

    The number of leaves is padded with zeros to a power of two; index 0 is unused."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width: width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width: 2 * width] = tree[2 * width: 4 * width: 2] + tree[2 * width + 1: 4 * width: 2]
    return tree


def _find(chars: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds the character at ``place``, and where that leaf starts."""
    node, start = 1, 0
    width = len(chars) // 2
    while node < width:
        node *= 2
        if place >= start + chars[node]:
            start += chars[node]
            node += 1
    return node, start


def _set(tree: list[int], node: int, value: int) -> None:
    change = value - tree[node]
    while node and change:
        tree[node] += change
        node //= 2


def apply_edit(text: str, chars: list[int], tokens: list[int], edit: tuple[int, int, str], count) -> tuple[str, int]:
    """Replace ``length`` characters from ``start``, and update both trees in place.

    ``count`` gives the tokens of a stretch of text.  Returns the new text and how many
    characters were encoded again.  A start or length past the end of the text is cut to it.
    """
    start, length, new = edit
    start = min(max(start, 0), len(text))
    stop = min(start + max(length, 0), len(text))
    width = len(chars) // 2
    first, low = _find(chars, min(start, max(len(text) - 1, 0)))
    last, last_start = _find(chars, max(stop - 1, start) if stop < len(text) or stop > start else max(len(text) - 1, 0))
    high = last_start + chars[last]
    text, shift = text[:start] + new + text[stop:], len(new) - (stop - start)
    high += shift

    def safe(place: int) -> bool:
        return place <= 0 or place >= len(text) or (text[place] == " " and not text[place - 1].isspace())

    while first > width and not safe(low):
        first -= 1
        low -= chars[first]
    while last < 2 * width - 1 and not safe(high):
        last += 1
        high += chars[last]
    _set(chars, first, high - low)
    _set(tokens, first, count(text[low:high]))
    for node in range(first + 1, last + 1):
        _set(chars, node, 0)
        _set(tokens, node, 0)
    return text, high - low


def _count(encoder: TextEncoder, text: str) -> int:
    return int(encoder.count_parts(keys_of([text])[0])[0].sum())


def _trees(tokenizer: str, leaf_parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for part in slices(batches, "text"):
            keys, edges = keys_of(part.column("text").to_pylist())
            tokens, chars = (np.append(0, np.cumsum(sizes)) for sizes in encoder.count_parts(keys))
            trees = []
            for low, high in zip(edges[:-1], edges[1:]):
                cuts = np.append(np.arange(low, high, leaf_parts), high)
                trees.append({"chars": build_tree(np.diff(chars[cuts])), "tokens": build_tree(np.diff(tokens[cuts]))})
            tree = pa.array(trees, pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))
            yield pa.record_batch([part.column("id"), part.column("text"), part.column("edits"), tree,
                                   pa.array(np.diff(tokens[edges]))],
                                  names=["id", "text", "edits", "tree", "n_tokens"])
    return run


def _edited(tokenizer: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for part in slices(batches, "text"):
            texts, trees, encoded = [], [], []
            rows = zip(*(part.column(c).to_pylist() for c in ("text", "edits", "tree")))
            for text, edits, tree in rows:
                text, done = text or "", 0
                # From the end, so that the places of earlier edits stay valid.
                for edit in sorted((e for e in edits or () if e), key=lambda e: -(e["start"] or 0)):
                    change = (edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "")
                    text, size = apply_edit(text, tree["chars"], tree["tokens"], change, lambda t: _count(encoder, t))
                    done += size
                texts.append(text)
                trees.append(tree)
                encoded.append(done)
            yield pa.record_batch([part.column("id"), pa.array(texts, pa.string()),
                                   pa.array(trees, part.column("tree").type), part.column("n_tokens"),
                                   pa.array([t["tokens"][1] for t in trees], pa.int64()), pa.array(encoded, pa.int64())],
                                  names=["id", "text", "tree", "n_tokens_before", "n_tokens", "n_chars_encoded"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 edits_col: str | None = None, leaf_parts: int = LEAF_PARTS) -> DataFrame:
    """Count the tokens of every whole text and keep its segment tree.

    Returns the id, ``text``, ``edits`` (those of ``edits_col``, else null), ``tree`` and
    ``n_tokens``.  A null or empty text has no tokens; equal rows are counted alike; other
    columns are left out; an empty table gives no rows.
    """
    edits = F.col(edits_col) if edits_col else F.lit(None)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         edits.cast(EDITS).alias("edits"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(_trees(tokenizer, leaf_parts), f"id {id_type}, text string, edits {EDITS}, tree {TREE}, "
                              "n_tokens long").withColumnRenamed("id", id_col))


def recount_edited(counted: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """Apply each row's ``edits`` to its text and update its tree and count.

    ``counted`` is a result of :func:`count_tokens`, possibly saved earlier and joined with new
    edits.  An edit replaces ``length`` characters from ``start`` by ``replacement``; the edits of
    a row refer to its text before any of them and must not overlap.  Returns the id, the new
    ``text``, ``tree``, ``n_tokens_before``, ``n_tokens`` and ``n_chars_encoded``, the characters that
    had to be encoded again.  A row without edits stays as it is; nulls in an edit count as 0 or
    as an empty text.
    """
    source = counted.select(F.col(id_col).alias("id"), "text", "edits", "tree", "n_tokens")
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(_edited(tokenizer), f"id {id_type}, text string, tree {TREE}, n_tokens_before long, "
                              "n_tokens long, n_chars_encoded long").withColumnRenamed("id", id_col))
