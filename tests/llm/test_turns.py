"""Repair of conversations, next to a search through all edits."""

import hashlib
import random
import re

from weatherline.llm import turns


def cheapest(roles, faults):
    """The least (cost, edits) among all that give a sound conversation."""
    found, limit = [], [3 * len(roles)]

    def further(i, given, edits, cost):
        if cost > limit[0]:
            return
        if len(given) <= len(roles) + 1:
            for role in "ua":
                further(i, given + role, edits + "I", cost + 2)
        if i == len(roles):
            if re.fullmatch("(s?(ua)+)?", given):
                found.append((cost, edits))
                limit[0] = min(limit[0], cost)
            return
        further(i + 1, given, edits + "D", cost + 3)
        if faults[i] not in "bd":
            cost += faults[i] == "t"
            further(i + 1, given + roles[i], edits + "K", cost)
            for role in "ua":
                further(i + 1, given + role, edits + "R", cost + 2)

    further(0, "", "", 0)
    return min(found)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(1)
    for size in range(6):
        for _ in range(120):
            roles, faults = "".join(rng.choices("uuaasx", k=size)), "".join(rng.choices("---tbd", k=size))
            assert turns.align(roles, faults) == cheapest(roles, faults)
    assert turns.align("ua" * 3000, "-" * 6000) == (0, "K" * 6000)


def test_conversations_are_audited_and_repaired(spark):
    # Invented turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 5, "assistant", "late"), (2, 0, "user", "a."), (2, 0, "user", "a."), (2, 3, "user", " \n"),
            (3, None, None, None), (4, None, "user", "b!"), (4, 1, "tool", "c."), (None, 1, "user", "d."),
            (5, 0, "user", "long " * 500_000 + "."), (5, 1, "assistant", "e.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit STRING")
    audits = turns.audit_conversations(table).cache()
    assert {tuple(r) for r in audits.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 3, 1, 1, 1, 2, 7, "KDDK"), (3, 0, 1, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 1, 2, "KR"),
        (None, 0, 0, 0, 0, 0, 2, "KI"), (5, 0, 0, 0, 0, 0, 0, "KK")}
    repaired = turns.repair_conversations(table, audits)
    left = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left[2] == ["user:a.", "assistant:late"] and left[4] == ["user:b!", "assistant:c."] and left[None] == ["user:d.", "assistant:"]
    assert 3 not in left and len(left[5]) == 2
    digests = {r.conv_id: r.repaired_sha256 for r in turns.repaired_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in left.items()}
    nothing = turns.audit_conversations(table.limit(0))
    assert nothing.count() == 0 == turns.repair_conversations(table.limit(0), nothing).count()
