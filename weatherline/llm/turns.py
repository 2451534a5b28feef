"""Repair the structure of damaged conversations.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each conversation is aligned to every such sequence that could
be near it, by the least cost of keeping, deleting, inserting and re-labelling
turns. All of these sequences end alike, so one table of costs from the end
serves them all; the cost of a plain first repair bounds how far from its
diagonal the table has to reach. Among the cheapest repairs the one whose list
of edits comes first counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RELABEL, CUT_OFF = 3, 2, 2, 1  # costs; the last is for each truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
FLUSH_BYTES = 4 << 20

_AUDIT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("edit", pa.string())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'STRING' if field.type == pa.string() else 'BIGINT'}" for field in schema)


def first_repair(turns: str, faults: str) -> int:
    """What it costs to add a missing partner wherever two turns don't follow each other."""
    cost, wanted = 0, "u"
    for i, (role, fault) in enumerate(zip(turns, faults)):
        if fault in "bd":
            cost += DELETE
            continue
        cost += CUT_OFF * (fault == "t")
        if role not in ROLES:
            cost += RELABEL
        elif role != wanted:
            cost += INSERT
            continue  # the partner and this turn make a pair
        wanted = "a" if wanted == "u" else "u"
    return cost + INSERT * (wanted == "a")


def align(turns: str, faults: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, given the initial of each turn's role and its fault.

    Faults are ``b`` (blank) and ``d`` (duplicate), which have to go, ``t``
    (truncated) and ``-``. Edits are K(eep), R(elabel), D(elete) and I(nsert).
    """
    count = len(turns)
    stays = [fault not in "bd" for fault in faults]
    extra = [CUT_OFF * (fault == "t") for fault in faults]
    # Every repair pays for turns that have to go or are truncated; the rest of
    # the first repair's cost buys at most so many steps off the diagonal.
    reach = (first_repair(turns, faults) - DELETE * (count - sum(stays)) - sum(extra)) // min(INSERT, DELETE - CUT_OFF)
    never = DELETE * count + INSERT * (count + reach + 2) + 1
    # costs[i][r - starts[i]]: of turns i and later against the last r turns of user, assistant, user, assistant ...
    left = 0
    starts, costs = [0] * (count + 1), [[]] * (count + 1)
    costs[count] = [INSERT * r for r in range(reach + 1)]

    def at(i: int, r: int) -> int:
        place = r - starts[i]
        return costs[i][place] if 0 <= place < len(costs[i]) else never

    for i in range(count - 1, -1, -1):
        left += stays[i]
        starts[i] = max(0, left - reach)
        row, before = [], never
        for r in range(starts[i], left + reach + 1):
            best = min(DELETE + at(i + 1, r), INSERT + before if r else never)
            if r and stays[i]:
                best = min(best, at(i + 1, r - 1) + extra[i] + (0 if turns[i] == "ua"[r % 2] else RELABEL))
            row.append(best)
            before = best
        costs[i] = row

    def edits(i: int, r: int) -> str:
        """The first list of edits, in the order of letters, that costs no more than the table says."""
        done = []
        while i < count or r:
            cost = at(i, r)
            if i < count and cost == DELETE + at(i + 1, r):
                done.append("D")
                i += 1
            elif r and cost == INSERT + at(i, r - 1):
                done.append("I")
                r -= 1
            else:
                done.append("K" if turns[i] == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(done)

    # Each length without a system turn, and with one that follows deleted turns only.
    ends = [(at(0, r), 0, r, "") for r in range(0, left + reach + 1, 2)]
    deleted = 0
    for i in range(count):
        if deleted > reach:
            break
        if turns[i] == "s" and stays[i]:
            ends += [(DELETE * i + extra[i] + at(i + 1, r), i + 1, r, "D" * i + "K")
                     for r in range(2, starts[i + 1] + len(costs[i + 1]), 2)]
        deleted += stays[i]
    cheapest = min(ends)[0]
    return cheapest, min(start + edits(i, r) for cost, i, r, start in ends if cost == cheapest)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded size in memory."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size > FLUSH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audits() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            roles, faults, seen, numbers = [], [], set(), []
            for _, turn, role, digest, blank, truncated in rows:
                faults.append("b" if blank else "d" if (role, digest) in seen else "t" if truncated else "-")
                seen.add((role, digest))
                roles.append(role[:1] or " ")
                if turn is not None and numbers[-1:] != [turn]:
                    numbers.append(turn)
            turns = "".join(roles)
            illegal = sum(turns[i:i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1))
            gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
            yield conv_id, gaps, *map(faults.count, "bdt"), illegal, *align(turns, "".join(faults))

    return _batches(audits(), _AUDIT)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text, which orders those of the same number and role."""
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
                        ).withColumn("digest", F.md5("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``turns``: conv_id, turn, role, text; other columns are ignored. Returns
    one row a conversation: gaps (missing turn numbers), blank, duplicate and
    truncated turns (the first fault of each counts), illegal neighbours, cost
    and audit, the initials of the edits Keep, Relabel, Delete and Insert in
    order. Null roles and texts are a space, so such texts are blank. Turns
    without a number come first; those of the same number in the order of role
    and content, so repeated rows are duplicates. Turns without a conv_id form
    one conversation. An empty table has no conversations.

    Texts stay where they are: a task gets the role, digest and marks of each turn.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (_ordered(turns).select("conv_id", "turn", "role", "digest", (last == "").alias("blank"),
                                   (~last.isin(".", "!", "?")).alias("truncated"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
            .mapInArrow(_audits, _ddl(_AUDIT)))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            place, wanted = 0, "u"
            for edit in next(rows)[1]:
                role, text = (None, "") if edit == "I" else next(rows)[2:4]
                if edit == "D":
                    continue
                if edit != "K":
                    role = ROLES[wanted]
                yield conv_id, place, role, text, edit
                place += 1
                wanted = "u" if role[:1] in ("a", "s") else "a"

    return _batches(turns(), _TURN)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of ``audit_conversations`` leave, in order within each conversation.

    Returns conv_id, place (from 0), role, text and edit. Inserted turns are
    empty. Conversations of which nothing stays have no rows. A task streams
    its turns and holds one of them at a time.
    """
    edits = audits.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("role", "string"), ("text", "string"), ("turn", "bigint"), ("digest", "string"))))
    rows = _ordered(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", "turn", "digest")
    return (edits.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text").mapInArrow(_repairs, _ddl(_TURN)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(rows):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), _DIGEST)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of the lines ``role:text`` of what ``repair_conversations`` returns."""
    return repaired.select("conv_id", "role", "text").mapInArrow(_digests, _ddl(_DIGEST))
