"""Repair of chat transcripts: the cheapest edits that give every conversation a well-formed turn order.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted or inserted.  The edits are found by
Knuth's lightest-derivation search: an item says that the first ``i`` turns are read and in which
state the repaired conversation stands; each edit derives an item from another one and the next turn;
items leave an agenda in order of (cost, edits so far), so an item's first value is its final one.

Rows are dealt over range partitions by conversation and turn, so a long conversation is spread over
tasks.  It is searched in blocks, once from each state in which a block can begin, and the blocks'
results, one short row each, are then chained in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import saved

BLOCK_ROWS = 1000
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after each turn, by the state before it and the initial of its role.
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WELL_FORMED = (NOTHING, ASSISTANT)
ORDERLY = {"su", "ua", "au"}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
EDGES = "first_turn long, last_turn long, first_role string, last_role string"
ROUTES = "array<struct<start:int,end:int,cost:long,audit:string>>"
TURNS = "array<struct<role:string,text:string,copies:long>>"
REPAIRED = "array<struct<role:string,text:string>>"

_LONG, _INT, _TEXT = pa.int64(), pa.int32(), pa.string()
PAIRS = pa.list_(pa.struct([("role", _TEXT), ("text", _TEXT)]))
# Fields of the rows that tasks return; an id keeps the type of its values.
SEARCHED = [("id", None), ("task", _INT), ("number", _LONG), *((name, _LONG) for name in COUNTS), ("cost", _LONG), ("audit", _TEXT),
            ("first_turn", _LONG), ("last_turn", _LONG), ("first_role", _TEXT), ("last_role", _TEXT),
            ("routes", pa.list_(pa.struct([("start", _INT), ("end", _INT), ("cost", _LONG), ("audit", _TEXT)]))),
            ("turns", pa.list_(pa.struct([("role", _TEXT), ("text", _TEXT), ("copies", _LONG)]))), ("repaired", PAIRS)]
CHOSEN = [("task", _INT), ("number", _LONG), ("part", _LONG), ("parts", _LONG), ("start", _INT), ("audit", _TEXT), ("cost", _LONG),
          ("more_gaps", _LONG), ("more_illegal", _LONG)]
DIGESTS = [("id", None), ("repaired_sha256", _TEXT)]


def lightest_edits(rows: list[tuple[str, str, int]], start: int, closing: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of some rows: for each state they can end in, the cost and the edits' initials.

    A row is its role's initial, its fault (``b``lank, ``d``uplicate, ``t``runcated or a space) and its
    number of adjacent copies, all but the first of which are deleted.  Turns are inserted before a row,
    or after the last one if ``closing``; then the cheapest well-formed end alone is given.  Of equally
    cheap edits the alphabetically least are given.

    An edit adds letters and never lowers the cost; and no edits are the beginning of others that are as
    cheap and reach the same item.  So every edit keeps the order of values, as the search requires.
    """
    agenda, final, ends = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        derive = lambda price, letters, step, after: heappush(agenda, (cost + price, audit + letters, at + step, after))
        follow = [(role, NEXT[state, role]) for role in "ua" if (state, role) in NEXT]
        if at < len(rows) or closing:
            for _, after in follow:
                derive(INSERT, "I", 0, after)
        if at == len(rows):
            if not closing:
                ends[state] = cost, audit
            elif state in WELL_FORMED:
                return {state: (cost, audit)}
            continue
        role, fault, copies = rows[at]
        again, price = "D" * (copies - 1), DELETE * (copies - 1)
        derive(price + DELETE, "D" + again, 1, state)
        if fault not in "bd":
            price += TRUNCATED if fault == "t" else 0
            for _, after in follow:
                derive(price + RELABEL, "R" + again, 1, after)
            if (state, role) in NEXT:
                derive(price, "K" + again, 1, NEXT[state, role])
    return ends


def apply_edits(turns: Iterable[tuple[str, str, int]], audit: str, state: int) -> list[tuple[str, str]]:
    """The repaired turns, given turns as (role, text, copies), the edits' initials and the state before them."""
    rows = chain.from_iterable(repeat((role, text), copies) for role, text, copies in turns)
    repaired = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state = NEXT[state, role[0]]
        repaired.append((role, text))
    return repaired


def _facts(rows: list[tuple]) -> tuple[list[int], list]:
    """Counts over consecutive rows of one conversation, and what is needed to go on counting after them."""
    numbers = sorted({row[2] for row in rows} - {None})
    first, last = (numbers[0], numbers[-1]) if numbers else (None, None)
    initials = [row[3][:1] or " " for row in rows]
    copies = [row[6] for row in rows]
    faults = {f: sum(c for row, c in zip(rows, copies) if row[5] == f) for f in "bdt"}
    # All copies of a sound row but the first are duplicates; so are those of a truncated one.
    again = sum(c - 1 for row, c in zip(rows, copies) if row[5] in "t ")
    cut = sum(row[5] == "t" for row in rows)
    illegal = sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:])) + sum(copies) - len(rows)
    gaps = last - first + 1 - len(numbers) if numbers else 0
    return [gaps, faults["b"], faults["d"] + again, cut, illegal], [first, last, initials[0], initials[-1]]


def _blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Cut a task's sorted rows into blocks of one conversation each, and mark those known to be whole
    conversations.  A task's first and last conversation may go on in another task."""
    held, started = None, False
    for _, conversation in groupby(rows, key=itemgetter(0)):
        fresh = True
        while block := list(islice(conversation, BLOCK_ROWS)):
            if held:
                yield held, started and fresh
            held, started, fresh = block, fresh and held is not None, False
    if held:
        yield held, False


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair whole conversations; for other blocks keep the cheapest edits between any two states."""
    def searched(number: int, block: list[tuple], whole: bool) -> tuple:
        key, task = block[0][:2]
        turns = [(row[3], row[4], row[6]) for row in block]
        rows = [(row[3][:1] or " ", row[5], row[6]) for row in block]
        counts, edges = _facts(block)
        if whole:
            [(cost, audit)] = lightest_edits(rows, NOTHING, closing=True).values()
            return (key, task, number, *counts, cost, audit, *edges, None, None, apply_edits(turns, audit, NOTHING))
        routes = [(start, end, *best) for start in range(4) for end, best in lightest_edits(rows, start, closing=False).items()]
        return (key, task, number, *counts, None, None, *edges, routes, turns, None)

    yield from _batches((searched(n, *block) for n, block in enumerate(_blocks(_rows(batches)))), SEARCHED)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterable[tuple], fields: list[tuple[str, pa.DataType | None]]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows; a field without a type takes that of its values."""
    rows = iter(rows)
    while some := list(islice(rows, 200)):
        yield pa.record_batch([pa.array(values, kind) for values, (_, kind) in zip(zip(*some), fields)],
                              names=[name for name, _ in fields])


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the cheapest edits of conversations searched in several blocks.

    Up to each block, the edits so far are known by their cost and their rank among those that end in
    other states.  As no block but the last ends in an insertion, none of them is the beginning of another.
    """
    def chained(blocks: list[tuple]) -> Iterator[tuple]:
        so_far, steps = {NOTHING: (0, 0)}, []
        for block in blocks:
            best: dict[int, tuple] = {}
            for route in block[-1]:
                if route["start"] in so_far:
                    cost, rank = so_far[route["start"]]
                    option = (cost + route["cost"], rank, route["audit"], route["start"])
                    best[route["end"]] = min(option, best.get(route["end"], option))
            steps.append(best)
            order = sorted(best, key=lambda end: best[end][1:3])
            so_far = {end: (best[end][0], order.index(end)) for end in best}
        closings = {end: next(iter(lightest_edits([], end, closing=True).values())) for end in so_far}
        cost, _, closing, state = min((so_far[end][0] + more, so_far[end][1], letters, end)
                                      for end, (more, letters) in closings.items())
        chosen = []
        for best in reversed(steps):
            chosen.append((best[state][2], best[state][3]))
            state = best[state][3]
        chosen.reverse()
        turn = role = None
        for i, (block, (audit, start)) in enumerate(zip(blocks, chosen)):
            _, task, number, first_turn, last_turn, first_role, last_role, _ = block
            gap = max(first_turn - turn - 1, 0) if None not in (turn, first_turn) else 0
            illegal = int(role is not None and role + first_role not in ORDERLY)
            last = i == len(blocks) - 1
            yield task, number, i, len(blocks), start, audit + closing * last, cost * last, gap, illegal
            turn, role = turn if last_turn is None else last_turn, last_role

    groups = groupby(_rows(batches), key=itemgetter(0))
    yield from _batches(chain.from_iterable(chained(list(blocks)) for _, blocks in groups), CHOSEN)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("turns", "audit", "start")]
        repaired = [apply_edits([tuple(t.values()) for t in turns], audit, start) for turns, audit, start in zip(*columns)]
        kept = batch.drop_columns(["turns", "start"])
        yield kept.append_column("repaired", pa.array(repaired, PAIRS))


def _fault(text: str, repeated: str) -> Column:
    """The first fault of a row, as one letter; a space for none."""
    return (F.when(~F.col(text).rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col(repeated), "d")
            .when(~F.col(text).rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(" "))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Give every conversation a well-formed order of turns by the cheapest edits.

    Rows are taken by turn, nulls first, then role and text.  A row is ``blank`` (nothing visible),
    ``duplicate`` (role and text seen earlier in the conversation) or ``truncated`` (no full stop, exclamation
    or question mark at its end); the first of these counts.  Blank and duplicate rows are deleted (4);
    others are kept (0), given another role (3) or deleted, and keeping a truncated text costs 3 more.
    A user or assistant turn with an empty text can be inserted anywhere (3).

    Returns ``part`` (from 0; only a conversation of many rows, or one that lies across two tasks, has more than
    one), ``parts``, the counts of missing turn numbers (``gaps``), faults and ``illegal`` neighbours, ``cost``,
    ``audit`` (K, R, D or I for each edit, in order) and ``repaired`` turns.  Counts and costs add up over parts.
    A null role or text counts as empty, a null conversation id is one conversation, equal rows are
    duplicates, other columns are ignored, and an empty table gives no rows.
    """
    plain = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    # Copies are counted before anything is shuffled by conversation.
    distinct = (turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                             plain(role_col).alias("role"), plain(text_col).alias("text"))
                .groupBy("id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("said", F.md5(F.concat_ws("\0", "role", "text"))))
    repeated = (distinct.groupBy(F.col("id").alias("r_id"), F.col("said").alias("r_said"))
                .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    again = F.coalesce(F.struct("turn") != F.col("first"), F.lit(False))
    found = (distinct.join(repeated, F.col("id").eqNullSafe(F.col("r_id")) & (F.col("said") == F.col("r_said")), "left")
             .withColumn("again", again).withColumn("fault", _fault("text", "again")))
    order = ["id", F.col("turn").asc_nulls_first(), "role", "text"]
    dealt = (found.select("id", "turn", "role", "text", "fault", "copies").repartitionByRange(*order)
             .sortWithinPartitions(*order)
             .select("id", F.spark_partition_id().alias("task"), "turn", "role", "text", "fault", "copies"))
    kind = turns.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    blocks = saved(dealt.mapInArrow(_search, f"id {kind}, task int, number long, {counts}, cost long, audit string, "
                                             f"{EDGES}, routes {ROUTES}, turns {TURNS}, repaired {REPAIRED}"), "searched-turns")

    whole = blocks.where("routes is null").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("part"),
                                                  F.lit(1).cast("long").alias("parts"), *COUNTS, "cost", "audit", "repaired")
    pieces = blocks.where("routes is not null")
    chosen = (pieces.select("id", "task", "number", *(e.split()[0] for e in EDGES.split(", ")), "routes")
              .repartition("id").sortWithinPartitions("id", "task", "number")
              .mapInArrow(_chain, "task int, number long, part long, parts long, start int, audit string, cost long, "
                                  "more_gaps long, more_illegal long"))
    joined = (pieces.drop("audit", "cost").join(chosen, ["task", "number"])
              .select(F.col("id").alias(id_col), "part", "parts", F.expr("gaps + more_gaps").alias("gaps"), "blank", "duplicate",
                      "truncated", F.expr("illegal + more_illegal").alias("illegal"), "cost", "audit", "start", "turns"))
    return whole.union(joined.mapInArrow(_apply, f"{id_col} {kind}, part long, parts long, {counts}, cost long, "
                                                 f"audit string, repaired {REPAIRED}"))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the texts of each conversation's parts, which arrive in order."""
    def digest(parts: Iterable[tuple]) -> str:
        running, between = sha256(), b""
        for _, _, text in parts:
            if text is not None:
                running.update(between + text.encode())
                between = b"\n"
        return running.hexdigest()

    yield from _batches(((key, digest(parts)) for key, parts in groupby(_rows(batches), key=itemgetter(0))), DIGESTS)


def summarize_repairs(repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: its counts, ``cost``, whole ``audit`` and the SHA-256 digest of its turns,
    written as ``role:text`` and joined by line breaks."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    texts = repairs.withColumn("__text", F.when(F.size("repaired") > 0, F.array_join(lines, "\n")))
    single = texts.where("parts = 1").select(id_col, *COUNTS, "cost", "audit",
                                             F.sha2(F.coalesce("__text", F.lit("")), 256).alias("repaired_sha256"))
    several = texts.where("parts > 1")
    ordered = F.array_sort(F.collect_list(F.struct("part", "audit")))
    sums = several.groupBy(F.col(id_col).alias("__id")).agg(*[F.sum(c).alias(c) for c in [*COUNTS, "cost"]], F.array_join(
        F.transform(ordered, lambda p: p["audit"]), "").alias("audit"))
    kind = repairs.schema[id_col].dataType.simpleString()
    digests = (several.select(id_col, "part", "__text").repartition(id_col).sortWithinPartitions(id_col, "part")
               .mapInArrow(_digests, f"{id_col} {kind}, repaired_sha256 string"))
    return single.union(sums.join(digests, F.col("__id").eqNullSafe(F.col(id_col)))
                        .select(id_col, *COUNTS, "cost", "audit", "repaired_sha256"))
