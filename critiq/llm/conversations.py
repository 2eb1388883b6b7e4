"""Repairing the order of speakers in conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in pairs. The
cheapest way to make one is a lightest derivation: an item says that the turns up to a place can be
read so that the last speaker is a given one. It follows from an earlier item and the next turn, by
keeping, reassigning or deleting that turn, or from an item alone by inserting a turn. Items wait in an
agenda and leave it in order of (cost, audit), where the audit spells the edits. Each deduction can
only add to both, so an item's first way out is its best, and the search ends at the first complete one.
"""

from __future__ import annotations

import heapq
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REASSIGN, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs, and what a truncated turn costs on top where it stays. Insertions must cost something.
COSTS = {KEEP: 0, REASSIGN: 1, DELETE: 2, INSERT: 5, "truncated": 5}

#: Who may speak after a speaker, by the first letters of their roles; "" stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: The part of an audit that belongs to one turn: what is inserted before it, its own edit, and what follows the last.
EDITS_OF_A_TURN = re.compile("I*[KRD](?:I+$)?")

TURNS_A_SEARCH = 64


def _next(speaker: str) -> str:
    """The user or the assistant, whoever may follow."""
    return FOLLOWS[speaker][-1]


def _search(turns: list[tuple[str, str | None]], starts: dict[str, tuple[int, str]], last: bool, costs: dict[str, int]):
    """The best (cost, audit) for each speaker after ``turns``, or only for the best complete end if ``last``."""
    agenda = [(cost, audit, 0, speaker) for speaker, (cost, audit) in starts.items()]
    heapq.heapify(agenda)
    settled, ends = set(), {}
    while agenda:
        cost, audit, at, speaker = heapq.heappop(agenda)
        if (at, speaker) in settled:
            continue
        settled.add((at, speaker))
        if at == len(turns):
            if last and speaker in COMPLETE:
                return {speaker: (cost, audit)}
            ends[speaker] = cost, audit
            if not last:
                continue
        following = [(INSERT, 0, at, _next(speaker))]
        if at < len(turns):
            initial, fault = turns[at]
            following.append((DELETE, 0, at + 1, speaker))
            if fault not in ("blank", "duplicate"):
                more = costs["truncated"] if fault == "truncated" else 0
                following.append((REASSIGN, more, at + 1, _next(speaker)))
                if initial and initial in FOLLOWS[speaker]:
                    following.append((KEEP, more, at + 1, initial))
        for edit, more, place, spoken in following:
            heapq.heappush(agenda, (cost + costs[edit] + more, audit + edit, place, spoken))
    return ends


def cheapest_edits(
    turns: list[tuple[str, str | None]], costs: dict[str, int] = COSTS, at_once: int = TURNS_A_SEARCH
) -> str:
    """The audit of the cheapest repair, the alphabetically first of several.

    ``turns`` holds each turn's first letter of the role and its fault. Long conversations are searched
    part by part: what was best for each speaker at the end of a part starts the next one, marked with its
    rank among them, so that time and memory grow with the number of turns.
    """
    starts, path = {"": (0, chr(0))}, {"": None}
    for first in range(0, len(turns) + 1, at_once):
        part = turns[first : first + at_once]
        ends = _search(part, starts, len(part) < at_once, costs)
        origin = sorted(starts, key=lambda speaker: starts[speaker][1])
        path = {speaker: (path[origin[ord(audit[0])]], audit[1:]) for speaker, (_, audit) in ends.items()}
        ranked = sorted(ends, key=lambda speaker: ends[speaker][1])
        starts = {speaker: (ends[speaker][0], chr(rank)) for rank, speaker in enumerate(ranked)}
    (link,), parts = path.values(), []
    while link:
        link, audit = link
        parts.append(audit)
    return "".join(reversed(parts))


def _edits(batches, costs):
    """Batches of turns with the edits that apply to them: row numbers, edits, new roles and places.

    Each conversation arrives as its turns without texts and then once more with them, so that edits are
    known before the first text comes, and no more than a batch of texts is held. An inserted turn goes
    with the row after it, or before it at the end.
    """
    turns, by_turn, place, speaker = [], iter(()), 0, ""
    for batch in batches:
        made = []
        columns = (batch.column(name).to_pylist() for name in ("_texts", "_place", "_initial", "fault"))
        for row, (texts, position, initial, fault) in enumerate(zip(*columns)):
            if not texts:
                turns.append((initial, fault))
                continue
            if position == 1:
                by_turn = iter(EDITS_OF_A_TURN.findall(cheapest_edits(turns, costs)))
                turns, place, speaker = [], 0, ""
            for edit in next(by_turn):
                given = _next(speaker) if edit in (INSERT, REASSIGN) else None
                if edit != DELETE:
                    speaker = given or initial
                made.append((row, edit, ROLES.get(given), place))
                place += 1
        if made:
            yield batch, *zip(*made)


def repair_conversations(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: dict[str, int] = COSTS,
) -> DataFrame:
    """Every turn of each conversation with its fault and its edit, and the turns to insert.

    Turns count in order of ``turn`` (NULL first), then role and text. The result has the four named columns and

    * ``place``: the row's place in its conversation, from 0;
    * ``fault``: ``blank`` (no text but white space, or NULL), ``duplicate`` (role and text of an earlier
      turn), ``truncated`` (does not end in ``.``, ``!`` or ``?``) or NULL;
    * ``missing``: how many turn numbers are skipped just before it;
    * ``out_of_order``: whether its speaker may not follow the one before;
    * ``edit``: K (keep), R (reassign to the user or assistant; ``role`` is the new one), D (delete) or I
      (insert; a row with an empty text and no ``turn``);
    * ``cost``: what the edit costs by ``costs``, with the price of a truncated turn that stays.

    Rows without D are the repaired conversation. A NULL conversation is one like any other; further
    columns are left out. One shuffle brings each conversation together; its texts stream by in order.
    """
    order = Window.partitionBy("_c").orderBy(F.col("_t").asc_nulls_first(), "_r", "_x")
    same = Window.partitionBy("_c", "_r", "_x").orderBy("_place")
    trimmed = F.expr(r"trim(TRAILING ' \t\n\u000b\f\r' FROM _x)")
    numbered = (
        rows.select(*[F.col(f"`{name}`").alias(short) for name, short in
                      ((conversation, "_c"), (turn, "_t"), (role, "_r"), (text, "_x"))])
        .withColumn("_place", F.row_number().over(order))
        .withColumn("_skipped", F.greatest(F.col("_t") - F.lag("_t").over(order) - 1, F.lit(0)).cast("bigint"))
        .withColumn("_initial", F.coalesce(F.substring("_r", 1, 1), F.lit("")))
        .withColumn("_before", F.lag("_initial").over(order))
        .withColumn("_copy", F.row_number().over(same) > 1)
    )
    fault = (
        F.when(F.coalesce(trimmed, F.lit("")) == "", "blank")
        .when(F.col("_copy"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    pair = F.concat("_before", "_initial")
    twice = numbered.select(
        "_c", "_t", "_r", "_x", "_place", "_initial", fault.alias("fault"),
        F.coalesce("_skipped", F.lit(0)).alias("missing"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("out_of_order"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_texts"),
    ).withColumn("_x", F.when(F.col("_texts"), F.col("_x"))).sortWithinPartitions("_c", "_texts", "_place")
    kinds = {field.name: field.dataType for field in twice.schema.fields}
    results = [("_c", kinds["_c"]), ("_t", kinds["_t"]), ("_r", T.StringType()), ("_x", T.StringType()),
               ("place", T.LongType()), ("fault", T.StringType()), ("missing", T.LongType()),
               ("out_of_order", T.BooleanType()), ("edit", T.StringType()), ("cost", T.LongType())]

    def run(batches):
        for batch, rows, edits, new_roles, places in _edits(batches, costs):
            old = {name: batch.column(name).take(pa.array(rows)) for name in batch.schema.names}
            inserted = pa.array([edit == INSERT for edit in edits])
            without = lambda name, value=None: pc.if_else(inserted, pa.scalar(value, old[name].type), old[name])
            cost = [
                costs[edit] + (costs["truncated"] if fault == "truncated" and edit in (KEEP, REASSIGN) else 0)
                for edit, fault in zip(edits, old["fault"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([
                old["_c"], without("_t"), pc.coalesce(pa.array(new_roles, pa.string()), old["_r"]), without("_x", ""),
                pa.array(places, pa.int64()), without("fault"), without("missing", 0), without("out_of_order", False),
                pa.array(edits), pa.array(cost, pa.int64()),
            ], [name for name, _ in results])

    repaired = twice.mapInArrow(run, T.StructType([T.StructField(*result) for result in results]))
    return repaired.withColumnsRenamed({"_c": conversation, "_t": turn, "_r": role, "_x": text})
