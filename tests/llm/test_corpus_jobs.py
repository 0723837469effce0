"""The corpus jobs against brute force on small tables that the tests build; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnkit.llm import (bpe, embedding_dedup, exact_dedup, jaccard_join, language_id, packing, repeats, sharding,
                          token_counts, token_files)
from churnkit.llm.queries import tokenizer_file
from churnkit.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs():
    """Texts with shared passages, exact and near copies, odd white space, nulls and one long text."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefghé日", k=rnd.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(rnd.choices(words, k=n))
    passage, base = some(60), some(200)
    texts = [some(rnd.randint(0, 150)) for _ in range(30)] + [some(20) + " " + passage + " " + some(9) for _ in range(6)]
    texts += [base] * 5 + [base.replace(" ", "\n", 3), base + " one", "two  " + base, passage + " " + passage, some(30_000)]
    texts += [None, "", "  \n", "a", "a", "a b c", "<|endoftext|> a", "don't  stop \n\n x "]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns carry names that the jobs use themselves.
    return spark.createDataFrame([(i, t, "k", 1.5, None) for i, t in rows],
                                 "doc_id long, text string, key string, score double, kept_text string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file())


def test_repeated_passages(docs, rows):
    words = {i: WORD.findall(t or "") for i, t in rows}
    runs = Counter(tuple(w[k: k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in repeats.remove_repeated_passages(docs).collect():
        w = words[row["doc_id"]]
        gone = {j for k in range(len(w) - 34) if runs[tuple(w[k: k + 35])] > 1 for j in range(k, k + 35)}
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert row["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_exact_duplicates_and_a_second_batch(spark, docs, rows):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append((-len(t or ""), i))
    index = exact_dedup.new_index(spark)
    for row in exact_dedup.add_to_index(docs, index).collect():
        group = groups[plain(dict(rows)[row["doc_id"]])]
        assert (row["keep_id"], row["group_size"]) == (min(group)[1], len(group))
    later = spark.createDataFrame([(900, "a"), (901, "quite new")], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in exact_dedup.add_to_index(later, index).collect()} == {900: False, 901: True}
    assert spark.table(index).count() == len(groups) + 1


def test_similar_documents(docs, rows):
    sets = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = {r["doc_id"]: r for r in jaccard_join.jaccard_join(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(v) for i, v in links.items()}
    assert all(found[i]["class_id"] == found[j]["class_id"] <= i for i in links for j in links[i])


def test_links_count_once_if_a_block_is_empty(spark, monkeypatch):
    """Each group has two members and two blocks or more, so that some blocks stay empty."""
    monkeypatch.setattr(jaccard_join, "BLOCK_WORDS", 250)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 1)
    texts = [" ".join(f"w{k}x{i}" for i in range(200)) + end for k in range(12) for end in ("", " end")]
    found = jaccard_join.jaccard_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (i - i % 2, 1) for i in range(24)}
    base = np.random.default_rng(8).normal(size=(12, 64))
    vectors = np.stack([base, base * 1.5 + 0.001], axis=1).reshape(24, 64)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(rows).collect()} == dict.fromkeys(range(24), 1)


def test_similar_documents_at_a_low_threshold(spark):
    """Pairs that share 96 of 184 five-word runs."""
    assert jaccard_join.bands_for(0.8) == (24, 4)
    text = lambda k, end: " ".join([f"s{k}x{i}" for i in range(100)] + [f"{end}{k}x{i}" for i in range(44)])
    rows = [(2 * k + j, text(k, "ab"[j])) for k in range(80) for j in (0, 1)]
    found = jaccard_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.5).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == dict.fromkeys(range(160), 1)


def test_near_copies_go_by_id_and_text(spark):
    long = lambda name, end="": " ".join(f"{name}{i}" for i in range(100)) + end
    rows = [(1, long("a")), (2, long("a", " x")), (2, long("b")), (None, long("a", " y")), (None, long("c")),
            (None, long("d")), (None, long("d", " x")), (3, long("e")), (3, long("e", " x")), (4, long("f")), (4, long("f")),
            (5, None), (None, ""), (6, "")]
    left = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [tuple(r) for r in left]
    assert all(left.count(r) == rows.count(r) for r in [rows[0], rows[2], rows[4], *rows[9:]])
    # Of two texts with the same id, or with none, one stays.
    assert sum(r in left for r in rows[5:7]) == sum(r in left for r in rows[7:9]) == 1 and len(left) == 10


def test_packing_and_token_files(spark, docs, rows, tokenizer):
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    pieces = packing.pack_documents(docs, tokenizer_file(), length=128).toPandas()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(v) + 1 for i, v in ids.items()}
    ordered = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert ordered.length.sum().max() <= 128
    assert (ordered.length.cumsum() - pieces.length == pieces.offset).all()
    checksum = lambda values: zlib.crc32(np.array(values, "<u4").tobytes())
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == checksum([*ids[piece.doc_id], 2][piece.start: piece.start + piece.length])
    files = token_files.write_token_files(docs, run_folder(spark, "test-tokens"), tokenizer_file(), length=64)
    read = token_files.read_token_files(files).toPandas().sort_values("doc_id")
    assert read.n_tokens.tolist() == [len(ids[i]) + 1 for i in read.doc_id]
    assert (read.n_tokens.cumsum() - read.n_tokens).tolist() == read.start.tolist()
    assert read.ids_crc32.tolist() == [checksum([*ids[i], 0]) for i in read.doc_id]


def test_pair_index_encoding(docs, rows, tokenizer):
    encoded = bpe.encode_documents(docs, tokenizer_file())
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == expected
    assert {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded, tokenizer_file()).collect()} == \
        {i: t or "" for i, t in rows}


def test_counts_follow_edits(spark, tokenizer):
    rnd, made = random.Random(2), []
    bits = [" ", "  ", "\n", "a b", "word", "", "don't", " x"]
    for i in range(150):
        text = "".join(rnd.choices(bits, k=rnd.randint(0, 80)))
        start = rnd.randint(0, len(text) + 2)
        made.append((i, text, [(start, rnd.randint(0, 9), rnd.choice(bits))]))
    table = spark.createDataFrame(made, f"doc_id long, text string, edits {token_counts.EDITS}")
    counted = token_counts.count_tokens(table, tokenizer_file(), edits_col="edits", leaf_parts=2)
    for row in token_counts.recount_edited(counted, tokenizer_file()).collect():
        _, text, [(start, length, new)] = made[row["doc_id"]]
        text = text[:start] + new + text[start + length:]
        assert row["text"] == text and row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    profiles = language_id.fit_profiles(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), profiles)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r)[1:] for r in language_id.identify_languages(odd, profiles).collect()} == {("und", 0.0)}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 64))
    vectors = np.concatenate([base, *(base[:10] + rng.normal(size=(10, 64)) * s for s in (0.05, 0.3, 0.45))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 64), (903, [float("nan")] * 64), (904, [None] + [1.0] * 63)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {r["vec_id"]: r["n_links"] for r in found.collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(expected)) and sum(found.values()) >= 0.95 * expected.sum()
    assert all(found[i] == 0 for i, _ in odd)


def test_near_vectors_of_other_lengths_and_thresholds(spark):
    """Pairs just above the threshold, against brute force."""
    rng = np.random.default_rng(6)
    for width, threshold in ((16, 0.9), (256, 0.9), (64, 0.8)):
        one, other = (embedding_dedup.unit(rng.normal(size=(300, width))) for _ in range(2))
        other = embedding_dedup.unit(other - (one * other).sum(axis=1, keepdims=True) * one)
        cosine = threshold + 0.001
        vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * other])
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = embedding_dedup.near_duplicate_vectors(table, threshold).agg({"n_links": "sum"}).first()[0]
        expected = (vectors @ vectors.T >= threshold).sum() - len(vectors)
        assert 0.99 * expected <= found <= expected


def test_shards_move_only_into_the_new_one(docs, rows):
    found = sharding.assign_shards(docs, 5).toPandas()
    assert len(found) == len(rows) and set(found.grown_shard[found.shard != found.grown_shard]) <= {5}
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found.set_index("doc_id")["size"].to_dict() == {i: len((t or "").encode()) + 1 for i, t in rows}


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert repeats.remove_repeated_passages(none).count() == 0
    assert jaccard_join.jaccard_join(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file()).count() == 0
    assert exact_dedup.add_to_index(none, exact_dedup.new_index(spark)).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, run_folder(spark, "none"), tokenizer_file())).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert language_id.fit_profiles(none.selectExpr("doc_id", "text", "key AS lang")) == {}
