"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order.  A text is compared with each
profile by the out-of-place distance: for each of the text's own most frequent n-grams, how far
its rank is from its rank in the profile, or the length of the profile if it is missing there.
N-grams lie inside words, whose ends count as a letter of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.arrow import field, slices
from churnkit.llm.tokens import PartCache, release_encoders

LETTERS = regex.compile(r"\p{L}+")
LONGEST = 3
PROFILE_GRAMS = 400
TEXT_GRAMS = 300
SAMPLE_DOCS = 3000
UNKNOWN = "und"


class GramCounter:
    """Numbers the n-grams of words; remembers those of each word met.

    ``order`` holds a number for each n-gram that sorts as its characters do.
    """

    def __init__(self):
        self.number: dict[str, int] = {}
        self.grams: list[str] = []
        self.order = np.zeros(0, np.int64)
        self.words = PartCache(self._grams_of)

    def _grams_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        number = self.number
        for word in words:
            before = len(ids)
            for run in LETTERS.findall(word.lower()):
                padded = f"_{run}_"
                for size in range(1, LONGEST + 1):
                    for at in range(size == 1, len(padded) - size + (size > 1)):
                        gram = padded[at: at + size]
                        if gram not in number:
                            number[gram] = len(self.grams)
                            self.grams.append(gram)
                        ids.append(number[gram])
            lengths.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def count(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The occurrences of each n-gram number in each text."""
        words, edges = [], [0]
        for text in texts:
            words += (text or "").split()
            edges.append(len(words))
        at = self.words.positions(words)
        new = [sum(ord(c) << 42 - 21 * i for i, c in enumerate(g)) for g in self.grams[len(self.order):]]
        self.order = np.append(self.order, np.array(new, np.int64))
        starts, lengths, ids = self.words.starts, self.words.lengths, self.words.ids
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > 1:
                found, times = np.unique(at[low:high], return_counts=True)
            else:
                found, times = at[low:high], np.ones(high - low, np.int64)
            size = lengths[found]
            ends = np.cumsum(size)
            grams = ids[np.repeat(starts[found] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            yield np.bincount(grams, np.repeat(times, size), len(self.grams)).astype(np.int64)


def _sum_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_encoders()
    counter, sums = GramCounter(), {}
    for part in slices(batches, "text"):
        for lang, counts in zip(part.column("lang").to_pylist(), counter.count(part.column("text").to_pylist())):
            total = np.pad(sums.get(lang, np.zeros(0, np.int64)), (0, len(counter.grams)))[: len(counter.grams)]
            total[: len(counts)] += counts
            sums[lang] = total
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array([counter.grams[i] for i in used], pa.string()),
                               pa.array(total[used])], names=["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 sample_docs: int = SAMPLE_DOCS) -> dict[str, list[str]]:
    """Learn each language's profile from about ``sample_docs`` of its documents.

    The sample takes each document by a hash of its id, with a chance that gives ``sample_docs``
    documents a language (all, where there are fewer).  Rows without language or text are left out.
    Returns at most 400 n-grams a language, most frequent first, equal counts in alphabetical order.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chance = F.lit(float(sample_docs)) / F.count(F.lit(1))
    chances = F.broadcast(rows.groupBy("lang").agg(chance.alias("chance")))
    drawn = F.pmod(F.xxhash64("id", F.lit("profile sample")), F.lit(1 << 30)) / F.lit(float(1 << 30)) < F.col("chance")
    sample = rows.join(chances, "lang").where(drawn).select("lang", "text")
    grams = sample.mapInArrow(_sum_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.select("lang", "gram", order.alias("place")).where(F.col("place") <= PROFILE_GRAMS)
    profiles: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _identify(profiles: dict[str, list[str]], text: str):
    langs = sorted(profiles)
    places = [{gram: i for i, gram in enumerate(profiles[lang])} for lang in langs]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        counter = GramCounter()
        ranks, known = np.zeros((len(langs), 0), np.int64), 0
        for part in slices(batches, text):
            names, scores = [], []
            for counts in counter.count(field(part, text).to_pylist()):
                if known < len(counter.grams):
                    new = counter.grams[known:]
                    ranks = np.append(ranks, np.array([[p.get(g, -1) for g in new] for p in places]).reshape(len(langs), -1), axis=1)
                    known = len(counter.grams)
                used = np.flatnonzero(counts)
                if not len(used) or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(used) > TEXT_GRAMS:
                    least = np.partition(counts[used], len(used) - TEXT_GRAMS)[len(used) - TEXT_GRAMS]
                    used = used[counts[used] >= least]
                top = used[np.lexsort((counter.order[used], -counts[used]))[:TEXT_GRAMS]]
                found = ranks[:, top]
                away = np.minimum(np.abs(found - np.arange(len(top))), PROFILE_GRAMS)
                distance = np.where(found < 0, PROFILE_GRAMS, away).sum(axis=1)
                best = int(np.argmin(distance))
                names.append(langs[best])
                scores.append(1 - float(distance[best]) / (PROFILE_GRAMS * len(top)))
            yield pa.record_batch([part.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["row", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, profiles: dict[str, list[str]], text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns the columns ``keep`` (all by default) with ``lang_pred`` and ``score``, the share of the
    greatest possible distance that the text stays below: 1 for a text that ranks its n-grams as
    the profile does.  A text that is null or has no letter is ``und`` with score 0; languages at
    equal distance go by name; ``text_col`` may be a field of a struct; input columns of the two names are replaced.
    """
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(F.struct(*kept).alias("row"))
    path = f"row.{text_col}"
    if text_col.partition(".")[0] not in kept:
        source, path = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text")), "text"
    row_type = source.schema["row"].dataType.simpleString()
    return (source.mapInArrow(_identify(profiles, path), f"row {row_type}, lang_pred string, score double")
            .select("row.*", "lang_pred", "score"))
