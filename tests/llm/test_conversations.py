"""Repair of conversations against exhaustive search.  All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from flowtier.llm import conversations, turn_grammar

ROLE = {"s": "system", "u": "user", "a": "assistant"}


def every_repair(messages):
    """Cheapest (cost, edits, repaired lines), by trying every edit of (role, text, fault) messages."""
    options = []
    for role, text, fault in messages:
        extra = 5 * (fault == "truncated")
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", [(role[:1], f"{role}:{text}")])]
            own += [(extra + 1, "R", [(r, f"{ROLE[r]}:{text}")]) for r in "ua"]
        options.append(own)
    inserts = [(5 * n, "I" * n, [(r, f"{ROLE[r]}:") for r in rs]) for n in range(3) for rs in itertools.product("ua", repeat=n)]
    steps = [x for own in options for x in (inserts, own)] + [inserts]
    best = None
    for choice in itertools.product(*steps):
        out = [x for c in choice for x in c[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r for r, _ in out)):
            found = sum(c[0] for c in choice), "".join(c[1] for c in choice), "\n".join(t for _, t in out)
            best = min(best or found, found)
    return best


def test_patterns_equal_exhaustive_search():
    kinds = [(r, f) for r in ("system", "user", "assistant", "tool") for f in (None, "truncated", "blank")]
    some = [p for n in (1, 2) for p in itertools.product(range(12), repeat=n)]
    some += random.Random(3).sample(list(itertools.product(range(12), repeat=3)), 12)
    solved = turn_grammar.solve(["".join(chr(97 + i) for i in p) for p in some])
    for pattern, matrix in zip(some, solved, strict=True):
        cost, edits = turn_grammar.whole(matrix)
        assert (cost, edits.translate(str.maketrans("JS", "IR"))) == every_repair(
            [(kinds[i][0], "", kinds[i][1]) for i in pattern])[:2]


def test_rules_give_what_single_messages_give():
    rng = random.Random(4)
    patterns = ["".join(rng.choice("dgdgdgabcl") for _ in range(rng.randint(1, 60))) for _ in range(200)] + ["d" * 999]
    for pattern, matrix in zip(patterns, turn_grammar.solve(patterns), strict=True):
        steps = [turn_grammar._message(x) for x in pattern]
        plain = steps[0]
        for step in steps[1:]:
            plain = turn_grammar.product(plain, step)
        assert turn_grammar.whole(matrix) == turn_grammar.whole(plain)


CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "One."), (0, "user", "One."), (0, "user", "One."), (3, "assistant", "Two")],
    3: [(None, None, None), (5, "user", "cut"), (9, "tool", "x.")],
    4: [(1, "assistant", "First!"), (2, "user", "Second? \n"), (4, "user", "First!")],
    5: [(1, "", ""), (1, "user", "\t\n")],
    None: [(1, "user", "No id."), (2, "assistant", "None.")],
    7: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)] + [(300, "user", "Turn 0.")],
}


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(k, *m, "extra", 1) for k, ms in CHATS.items() for m in ms]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int")


@pytest.fixture(params=["8", "40"])
def partitions(request, spark):
    """Few or many partitions; with many, long conversations span several."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_reports_equal_exhaustive_search(spark, chats, partitions):
    listed = spark.createDataFrame([(k,) for k in [*CHATS, 8]], "conv_id long")
    report = {r["conv_id"]: r for r in conversations.structure_report(chats, listed).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(report[8])[1:] == (0, 0, 0, 0, 0, 0, "", nothing) and len(report) == len(CHATS) + 1
    faults = {1: [None] * 3, 2: [None, "duplicate", "duplicate", "truncated"], 3: ["blank", "truncated", None],
              4: [None, None, None], 5: ["blank", "blank"], None: [None, None]}
    known = {1: (0, 0), 2: (2, 2), 3: (3, 2), 4: (1, 1), 5: (0, 1), None: (0, 0)}  # gaps and neighbours out of order
    for k, found in faults.items():
        messages = [(" " if r is None else r, " " if t is None else t, f) for (_, r, t), f in zip(CHATS[k], found)]
        cost, audit, text = every_repair(messages)
        gaps, illegal = known[k]
        assert tuple(report[k])[1:] == (gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                                        hashlib.sha256(text.encode()).hexdigest())
    assert tuple(report[7])[1:8] == (0, 0, 1, 0, 0, 2, "K" * 300 + "D")


def test_repaired_messages(chats, partitions):
    rows = conversations.repair(chats).orderBy("conv_id", "place", "step").collect()
    kept = {}
    for r in rows:
        if r["edit"] != "D":
            kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert kept[1] == [m[1:] for m in CHATS[1]] and kept[7] == [m[1:] for m in CHATS[7][:300]]
    assert sum(r["edit"] != "I" for r in rows) == sum(map(len, CHATS.values()))
    for messages in kept.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in messages))


def test_empty_table(chats):
    assert conversations.structure_report(chats.limit(0)).count() == 0
