"""Repair of conversations against a search through all edits.  The chat turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from trackmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        fault = None
        if not text.strip(SPACES):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(SPACES)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(rows):
    """(cost, audit, turns) by trying every edit of every turn, with up to two insertions between."""
    inserts = [()] + [(r,) for r in ("user", "assistant")] + list(product(("user", "assistant"), repeat=2))
    found = [(0, "", ())]
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        extra, options = fault == "truncated", [(3, "D", ())]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", ((role, text),))] + [(2 + extra, "R", ((r, text),)) for r in ("user", "assistant")]
        found = [(c + 2 * len(i) + oc, a + "I" * len(i) + oa, t + tuple((r, "") for r in i) + ot)
                 for c, a, t in found for i in inserts for oc, oa, ot in options]
        found = [x for x in found if re.match("(s?(ua)*u?)?$", "".join(r[:1] for r, _ in x[2]))]
    found = [(c + 2 * len(i), a + "I" * len(i), t + tuple((r, "") for r in i)) for c, a, t in found for i in inserts]
    return min(x for x in found if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in x[2])))


def expected(rows):
    cost, audit, turns = cheapest(rows)
    faults, known = faults_of(rows), [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def random_conversations(n):
    r = random.Random(3)
    for conv in range(n):
        turn = 0
        for _ in range(r.randint(1, 4)):
            turn += r.choice([0, 1, 1, 1, 3])
            role = r.choice(["user", "assistant", "system", "user", "assistant", "tool"])
            yield conv, r.choice([turn] * 9 + [None]), role, r.choice(["Yes.", "Yes.", "No!  ", "and then", " \n", "é?", "why ."])


def grouped(rows):
    """Turns by conversation, in order: nulls first, ties by role and text."""
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn, role, text))
    return {c: sorted(v, key=lambda x: (x[0] is not None, x)) for c, v in convs.items()}


def test_report_equals_trying_all_edits(spark):
    rows = list(random_conversations(150))
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.report(turns).collect()}
    assert found == {c: expected(v) for c, v in grouped(rows).items()}


def test_repaired_turns_are_those_of_the_report(spark):
    turns = spark.createDataFrame([(*r, "x") for r in random_conversations(60)], SCHEMA)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.report(turns).collect()}
    repaired = defaultdict(list)
    for r in sorted(conversations.repair(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(repaired[c]).encode()).hexdigest() for c in digests} == digests


def test_nulls_large_ids_and_no_rows(spark):
    big = (1 << 60) + 1
    rows = [(big, None, None, "Hi."), (big, big, "user", None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = {r.conv_id: r for r in conversations.report(turns).collect()}
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert (found[big].blank, found[big].cost, found[big].audit, found[big].gaps) == (1, 6, "DD", 0)
    assert conversations.report(turns.limit(0)).count() == conversations.repair(turns.limit(0)).count() == 0


def test_a_conversation_of_many_batches(spark):
    n = 25_000
    turns = spark.range(2 * n).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text", "'x' audit")
    found = conversations.report(turns.where(f"turn != {n}")).first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 2)
    assert found.audit == "K" * n + "I" + "K" * (n - 1)
    assert conversations.repair(turns).count() == 2 * n


def test_a_very_long_text(spark):
    turns = spark.createDataFrame([(1, 1, "user", "word " * 1_000_000 + "." + " " * 1_000_000, None), (1, 2, "assistant", "Yes.", None)], SCHEMA)
    assert conversations.report(turns).first().audit == "KK"
