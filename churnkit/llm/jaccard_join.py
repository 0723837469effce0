"""Similarity join of documents on the Jaccard coefficient of their word n-grams, with Bayesian pruning.

1. Documents with equal texts form one class; each class is sketched by the minima of many
   hash functions over its n-grams.  Classes that agree on a whole band of minima are
   candidates; chains of candidates form groups, within which every similar pair lies.
2. In a group, classes are compared on further minima a few at a time.  After each step a pair
   is dropped if, given its matches so far, the posterior probability that its similarity
   reaches the threshold is below a tolerance.  The rest are verified exactly.

Groups are dealt over blocks of bounded size, and each pair of blocks is one piece of work that
returns counts and local components, never pairs.  A large group costs many small tasks.
"""

from __future__ import annotations

from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import slices, text_buffers
from churnkit.llm.shared import block_pairs, connected_components, local_roots, saved, small
from churnkit.llm.word_hashes import hash_windows, hash_words, mix

WORDS = 5
THRESHOLD = 0.8
# The share of pairs at the threshold that may agree on no band: 24 bands of 4 minima at 0.8.
MISSED = 1 / 300_000
BAND_ROWS, MOST_BANDS = 4, 200
STEP, STEPS = 16, 4
TOLERANCE = 1e-6
BLOCK_WORDS, BLOCK_CLASSES = 400_000, 500
COLUMNS = 2048


def text_key(text: Column) -> Column:
    """The MD5 digest of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit(""))))


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and the n + 1 offsets of each text's.

    A text of fewer than ``size`` words has one n-gram: all its words.
    """
    words, edges = hash_words(data, bounds)
    hashes, starts = hash_windows(words, edges, size)
    owner = np.searchsorted(edges, starts, side="right") - 1
    counts = np.diff(edges)
    for fewer in range(1, size):
        short = np.flatnonzero(counts == fewer)
        if len(short):
            places = edges[short][:, None] + np.arange(fewer)
            whole, _ = hash_windows(words[places].reshape(-1), np.arange(len(short) + 1) * fewer, fewer)
            hashes, owner = np.append(hashes, whole), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def minima(hashes: np.ndarray, bounds: np.ndarray, functions: int, seed: int) -> np.ndarray:
    """For each text with n-grams, the least value of each of ``functions`` hash functions."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, (functions, 2), dtype=np.uint64)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), functions), np.uint32)
    scratch = np.empty_like(hashes)
    for i, (factor, shift) in enumerate(factors):
        np.multiply(hashes, factor | np.uint64(1), out=scratch)
        np.add(scratch, shift, out=scratch)
        out[:, i] = np.minimum.reduceat(scratch, starts) >> np.uint64(32)
    return out


def bands_for(threshold: float) -> tuple[int, int]:
    """How many bands of how many minima find all but ``MISSED`` of the pairs at ``threshold``.

    Long bands have fewer chance candidates; they are shortened where more than ``MOST_BANDS`` would be needed.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1, not {threshold}")
    for rows in range(BAND_ROWS, 0, -1):
        agree = threshold ** rows
        bands = ceil(log(MISSED) / log1p(-agree)) if agree < 1 else 1
        if bands <= MOST_BANDS:
            break
    return bands, rows


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` minima at which a pair may still reach ``threshold``.

    With a uniform prior, the posterior probability of reaching it after m matches of n is the
    chance of at most m successes in n + 1 draws of probability ``threshold``.
    """
    total, n = 0.0, compared + 1
    for matches in range(compared + 1):
        total += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return compared


def _sketch(size: int, bands: int, band_rows: int):
    def run(batches):
        for part in slices(batches, "text"):
            hashes, bounds = shingles(*text_buffers(part.column("text")), size)
            filled = np.diff(bounds) > 0
            cells = np.zeros((part.num_rows, bands), np.uint64)
            if filled.any():
                rows = minima(hashes, bounds, bands * band_rows, seed=11).reshape(-1, bands, band_rows).astype(np.uint64)
                cell = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
                for i in range(band_rows):
                    cell = mix(cell * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                cells[filled] = cell
            offsets = np.append(0, np.cumsum(filled)) * bands
            cells = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(cells[filled].reshape(-1).view(np.int64)))
            yield pa.record_batch([part.column("id"), part.column("key"), pa.array(np.diff(bounds)), cells],
                                  names=["id", "key", "size", "cells"])
    return run


def _intersections(hashes: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many n-grams each two of the texts ``rows`` share."""
    held = [hashes[bounds[r]: bounds[r + 1]] for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(h) for h in held])
    _, column, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        present = np.zeros((len(rows), COLUMNS), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    return common


def _compare(size: int, threshold: float, tolerance: float):
    limits = [fewest_matches(STEP * (i + 1), threshold, tolerance) for i in range(STEPS)]

    def run(table: pa.Table) -> pa.Table:
        keys, copies = table.column("key").to_pylist(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        hashes, bounds = shingles(*text_buffers(table.column("text")), size)
        sketch = minima(hashes, bounds, STEP * STEPS, seed=23)
        one, other = np.triu_indices(len(keys), 1)
        pair = table.column("pair")[0].as_py()
        if pair["low"] != pair["high"]:  # also if one of the two blocks is empty
            across = block[one] != block[other]
            one, other = one[across], other[across]
        matches = np.zeros(len(one), np.int32)
        for i, least in enumerate(limits):
            step = sketch[:, i * STEP: (i + 1) * STEP]
            for low in range(0, len(one), 1 << 16):
                part = slice(low, low + (1 << 16))
                matches[part] += (step[one[part]] == step[other[part]]).sum(axis=1, dtype=np.int32)
            alive = matches >= least
            one, other, matches = one[alive], other[alive], matches[alive]
        linked = np.zeros((len(keys), len(keys)), bool)
        if len(one):
            rows = np.unique(np.append(one, other))
            at = np.searchsorted(rows, one), np.searchsorted(rows, other)
            common = _intersections(hashes, bounds, rows)[at].astype(np.float64)
            sizes = np.diff(bounds)
            similar = common >= threshold * (sizes[one] + sizes[other] - common) - 1e-6
            linked[one[similar], other[similar]] = linked[other[similar], one[similar]] = True
        used = np.flatnonzero(linked.any(axis=1))
        roots = local_roots(linked[np.ix_(used, used)])
        return pa.table({"key": pa.array([keys[i] for i in used], pa.binary()),
                         "root": pa.array([keys[used[r]] for r in roots], pa.binary()),
                         "n_links": pa.array((linked[used] @ copies).astype(np.int64))})
    return run


def _classified(docs: DataFrame, threshold: float, words: int, tolerance: float, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``id``, ``key`` (the digest of its text), ``class_id``, ``n_links``, and ``kept``:
    whether it has the smallest id of its class and, if other texts there share that id, the smallest digest."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), text.alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    sketches = saved(keyed.mapInArrow(_sketch(words, *bands_for(threshold)), f"id {id_type}, key binary, size long, cells array<long>"), "sketches")
    classes = saved(sketches.where("size > 0").groupBy("key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("cells").alias("cells")), "classes")

    members = classes.select("key", F.explode("cells").alias("cell"))
    cells = members.groupBy("cell").agg(F.min("key").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = members.join(cells, "cell").select(F.col("key").alias("a"), F.col("low").alias("b")).distinct()
    groups = connected_components(candidates).select(F.col("node").alias("key"), F.col("component").alias("group"))

    sized = saved(groups.join(classes.drop("cells"), "key"), "sized")
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK_WORDS), F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES)).cast("int")
    # Saved apart, so that the join can split the rows of a large group.
    sized = sized.join(small(saved(sized.groupBy("group").agg(blocks.alias("blocks")), "blocks")), "group")
    placed = saved(sized.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
                   .select("key", F.col("first_id").alias("id"), "group", "copies", "block", "blocks"), "groups")
    # One text of each class: equal texts have other ids, and equal rows are thinned out below.
    found = keyed.alias("d").join(small(placed).alias("p"), (F.col("d.key") == F.col("p.key")) & F.col("d.id").eqNullSafe(F.col("p.id")))
    work = found.select("p.key", "text", "group", "copies", "block", F.explode(block_pairs(F.col("blocks"), F.col("block"))).alias("pair"))
    links = saved(work.groupBy("group", "pair").applyInArrow(_distinct(_compare(words, threshold, tolerance)),
                                                            "key binary, root binary, n_links long"), "links")

    parts = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    named = (classes.join(parts.withColumnRenamed("node", "key"), "key", "left").join(totals, "key", "left")
             .select("key", "first_id", "copies", F.coalesce("component", "key").alias("component"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    named = saved(named, "named")
    first = F.min_by("key", F.struct(F.col("first_id").isNull(), "first_id", "key"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("class_id"), first.alias("first_key"))
    named = named.join(lowest, "component").select("key", "class_id", "first_key", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    kept = F.col("first_key").isNull() | (F.col("id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("first_key")))
    return (sketches.select("id", "key").join(named, "key", "left")
            .select("id", "key", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), kept.alias("kept")))


def jaccard_join(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS, tolerance: float = TOLERANCE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word n-grams have a Jaccard coefficient of ``threshold`` or more.

    Returns one row per document: the id, ``class_id`` (the smallest id reachable by links, itself
    included) and ``n_links`` (documents linked directly, copies included).  Words are separated
    by space and characters 9 to 13.  A text of fewer words than an n-gram has one n-gram, all its
    words; a null or empty text links with nothing; equal rows link with each other; other columns
    are left out; an empty table gives no rows.  Of the pairs at the threshold, about one in 300,000
    may be missed by the bands, and one in a million by the pruning; of more similar ones, fewer.
    The lower the threshold, the more bands and comparisons it takes; it must be above 0.
    """
    found = _classified(docs, threshold, words, tolerance, id_col, text_col)
    return found.select(F.col("id").alias(id_col), "class_id", "n_links")


def _distinct(compare):
    """Compare each class once, though equal rows bring its text several times."""
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_pylist()
        first = {key: i for i, key in reversed(list(enumerate(keys)))}
        return compare(table if len(first) == len(keys) else table.take(sorted(first.values())))
    return run


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of :func:`jaccard_join`, the one with the smallest id, with all its columns.

    Rows that share both id and text are taken for one document, and all of them stay or go; different
    texts that share an id are judged apart.  A document without an id stays only if none of its class has one.
    """
    found = _classified(docs, THRESHOLD, WORDS, TOLERANCE, id_col, text_col)
    dropped = saved(found.where(~F.col("kept")).select(F.col("id").alias("__id"), F.col("key").alias("__key")).distinct(), "dropped")
    same = docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key"))
    return docs.join(small(dropped), same, "left_anti")
