"""Cheapest repairs against a search of all edits.  All turns are made up."""

import heapq
import random
import re

from listing_lake.llm import turn_repair

ORDER = re.compile(r"(s?(ua)+)?\Z")


def _search(turns):
    """Dijkstra over (turns read, roles written since the last change): edits
    of lowest cost, of those the first in ASCII order."""
    seen, kinds = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else ""
        kinds.append((role[:1], fault))
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        state = (at, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        if state in done:
            continue
        done.add(state)
        if at == len(kinds) and ORDER.match(roles):
            return cost, audit
        steps = [(3, "I", at, "u"), (3, "I", at, "a")]
        if at < len(kinds):
            role, fault = kinds[at]
            steps.append((4, "D", at + 1, ""))
            if fault != "gone":
                more = 3 if fault == "cut" else 0
                steps += [(more, "K", at + 1, role or "?"), (3 + more, "R", at + 1, "u"), (3 + more, "R", at + 1, "a")]
        for price, edit, then, written in steps:
            if re.match(r"(s?(ua)*u?)\Z", roles + written):
                heapq.heappush(queue, (cost + price, audit + edit, then, roles + written))


def _conversation(draw):
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "end. ", "a longer answer.", "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(9))]


def test_equals_a_search_of_all_edits(spark):
    draw = random.Random(11)
    given = {i: _conversation(draw) for i in range(300)}
    rows = [(i, n, role, text, "x") for i, turns in given.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in given], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repaired_conversations(turns, ids).collect()}
    assert found.keys() == given.keys()
    for i, turns in given.items():
        assert (found[i].cost, found[i].audit) == _search(turns), turns
        assert ORDER.match("".join(t.role[:1] for t in found[i].turns))


def test_rules_do_not_change_repairs():
    draw = random.Random(3)
    names = [chr(turn_repair.FIRST_RULE + n) for n in range(3)]
    plain, rules = turn_repair.Grammar(()), ("ua", names[0] * 2, "UA", "bd", names[1] + "s")
    packed = turn_repair.Grammar(rules)
    for size in [*range(12)] * 20 + [400]:
        word = "".join(draw.choices("uauauasoSUAObd", k=size))
        assert packed.cheapest(word) == plain.cheapest(word)


def test_faults_and_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 5, None, None), (1, 5, "assistant", "So"), (1, 6, "user", "Bye."),
        (2, None, "tool", "x."), (None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in turn_repair.repaired_conversations(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 3)
    assert (one.cost, one.audit) == (14, "KDDKKI")
    assert [(t.role, t.text) for t in one.turns] == [("user", "Hi."), ("assistant", "So"), ("user", "Bye."), ("assistant", "")]
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 4, "D")
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert turn_repair.repaired_conversations(turns.limit(0)).count() == 0


def test_frequent_pairs_become_rules(spark):
    words = spark.createDataFrame([("uauauaua", 90), ("suaua", 10), ("", 5)], "word string, n long")
    rules = turn_repair.learned_rules(words)
    assert rules[0] == "ua" and chr(turn_repair.FIRST_RULE) * 2 in rules


def test_long_conversation_takes_shared_ropes():
    word = "ua" * 200_000
    rules = ["ua"] + [chr(turn_repair.FIRST_RULE + n) * 2 for n in range(16)]
    cost, audit = turn_repair.Grammar(tuple(rules)).cheapest(word)
    assert cost == 0 and audit == "K" * 400_000
