"""Repair of damaged conversations at the lowest cost.

A turn may be blank, repeat an earlier one or break off, and turns may be
missing or have the wrong role.  The repair keeps, re-roles, deletes or inserts
turns so that users and assistants alternate, after one system turn at most.

1. A conversation becomes a word with one letter per turn, which tells the
   turn's fault or role.
2. Re-Pair compresses the words of all conversations with one grammar: the most
   frequent pair of neighbouring symbols becomes a symbol of its own, again and
   again.  Pairs are counted by Spark over distinct words; only the rules, of
   bounded number, reach the driver.
3. A symbol has a matrix: between every two states of the turn order the lowest
   cost of passing its turns, and the edits that do it.  A rule's matrix is the
   product of its two symbols' matrices, where costs add and the smallest wins.
   So it is worked out once for all conversations, however long its expansion.
   Edits are ropes, which share their parts.
4. A conversation multiplies the few matrices of its compressed word.

Repaired conversations are rows, as are chat examples.  Turns come in order of
``turn`` (null first), then role and text.  A null role or text is one space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.session import work_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE = "b", "d"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
OTHER = "o"
# States of the turn order and where a role leads: start, after a system turn,
# after a user's, after an assistant's.
STATES = 4
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FINAL = (0, 3)
# Rules are named from here on.  A rule must replace one in so many symbols; what
# no rule covers is worked out symbol by symbol.
FIRST_RULE = 0xE000
RULES = 1000
WORTH = 100

SPACE = " \t\n\v\f\r"


class Rope:
    """A text as a tree of shared parts, with a hash that tells texts apart."""

    __slots__ = ("left", "right", "text", "length", "mark")
    PRIME, BASE = (1 << 61) - 1, 911382323

    def __init__(self, text: str = "", left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.length, self.mark = len(text), ord(text) if text else 0
        else:
            self.length = left.length + right.length
            self.mark = (left.mark * pow(self.BASE, right.length, self.PRIME) + right.mark) % self.PRIME

    def __add__(self, other: Rope) -> Rope:
        if not self.length or not other.length:
            return self if self.length else other
        return Rope(left=self, right=other)

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if (a.length, a.mark) == (b.length, b.mark):
                continue
            if a.length <= 1 and b.length <= 1:
                return a.text < b.text
            if a.length >= b.length:
                mine += [a.right, a.left]
                others.append(b)
            else:
                mine.append(a)
                others += [b.right, b.left]
        return bool(others)

    def __str__(self) -> str:
        parts, rest = [], [self]
        while rest:
            part = rest.pop()
            if part.left is None:
                parts.append(part.text)
            else:
                rest += [part.right, part.left]
        return "".join(parts)


# From state to state the cost and edits of a way, as far as there is one.
Ways = dict[int, dict[int, tuple[int, Rope]]]


def product(first: Ways, second: Ways) -> Ways:
    """The best ways through both, of equal costs the one first in ASCII order."""
    out: Ways = {}
    for start, ways in first.items():
        best: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in ways.items():
            for end, (more, then) in second.get(middle, {}).items():
                way = (cost + more, edits + then)
                if end not in best or way < best[end]:
                    best[end] = way
        out[start] = best
    return out


def _inserts() -> Ways:
    """Up to two inserted turns; more never pay."""
    one: Ways = {state: {state: (0, Rope())} for state in range(STATES)}
    for role in "ua":
        for start, end in NEXT[role].items():
            one[start][end] = (INSERT_COST, Rope(INSERT))
    return product(one, one)


INSERTS = _inserts()


def letter_ways(letter: str) -> Ways:
    """Ways past one turn, with inserts before it."""
    ways: Ways = {state: {state: (DELETE_COST, Rope(DELETE))} for state in range(STATES)}
    if letter not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if letter.isupper() else 0
        for role in "ua":
            for start, end in NEXT[role].items():
                ways[start][end] = (REROLE_COST + extra, Rope(REROLE))
        for start, end in NEXT.get(letter.lower(), {}).items():
            ways[start][end] = (extra, Rope(KEEP))
    return product(INSERTS, ways)


class Grammar:
    """Matrices of all symbols of a list of rules, each a pair of symbols."""

    def __init__(self, rules: tuple[str, ...]):
        self.rules = rules
        self.ways = {letter: letter_ways(letter) for letter in BLANK + DUPLICATE + "suaoSUAO"}
        for place, (first, second) in enumerate(rules):
            self.ways[chr(FIRST_RULE + place)] = product(self.ways[first], self.ways[second])
        self.repair = lru_cache(1 << 14)(self.cheapest)

    def compressed(self, word: str) -> str:
        for place, pair in enumerate(self.rules):
            word = word.replace(pair, chr(FIRST_RULE + place))
        return word

    def cheapest(self, word: str) -> tuple[int, str]:
        """Cost and edits of a word's cheapest repair."""
        at: Ways = {0: {0: (0, Rope())}}
        for symbol in self.compressed(word):
            at = product(at, self.ways[symbol])
        ends = product(at, INSERTS)[0]
        cost, edits = min(ends[state] for state in FINAL if state in ends)
        return cost, str(edits)


@lru_cache(4)
def grammar(rules: tuple[str, ...]) -> Grammar:
    return Grammar(rules)


def letters(turns: list[dict]) -> str:
    """The word of a conversation."""
    seen, word = set(), []
    for turn in turns:
        role, text = turn["role"], turn["text"]
        bare = text.rstrip(SPACE)
        if not bare:
            word.append(BLANK)
        elif (role, text) in seen:
            word.append(DUPLICATE)
        else:
            kind = role[:1] if role[:1] in ROLES else OTHER
            word.append(kind if bare[-1] in ".!?" else kind.upper())
        seen.add((role, text))
    return "".join(word)


def edited(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits.  What an edit leaves open follows from the
    turn order: after a user's turn comes an assistant's."""
    out, rest = [], iter(turns)
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == INSERT else next(rest)
        if edit in (REROLE, INSERT):
            turn = {"role": ROLES["a" if out and out[-1]["role"][:1] == "u" else "u"], "text": turn["text"]}
        if edit != DELETE:
            out.append({"role": turn["role"], "text": turn["text"]})
    return out


@F.arrow_udf(StringType())
def _word(turns: pa.Array) -> pa.Array:
    return pa.array([letters(t) for t in turns.to_pylist()], pa.string())


def _repair(rules: tuple[str, ...]):
    kind = "struct<cost: bigint, audit: string, turns: array<struct<role: string, text: string>>>"
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    arrow = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))])

    @F.arrow_udf(kind)
    def repair(turns: pa.Array, words: pa.Array) -> pa.Array:
        known, out = grammar(rules), []
        for given, word in zip(turns.to_pylist(), words.to_pylist()):
            cost, audit = known.repair(word)
            out.append({"cost": cost, "audit": audit, "turns": edited(given, audit)})
        return pa.array(out, arrow)

    return repair


def _pair_counts(rules: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = grammar(rules), Counter()
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                word = known.compressed(word)
                times[""] += n * len(word)
                for pair in {word[i:i + 2] for i in range(len(word) - 1)}:
                    times[pair] += n * word.count(pair)
        yield pa.RecordBatch.from_arrays([pa.array(times.keys(), pa.string()), pa.array(times.values(), pa.int64())], ["pair", "times"])

    return count


def learned_rules(words: DataFrame, limit: int = RULES) -> tuple[str, ...]:
    """Re-Pair over the column ``word``, which occurs ``n`` times per row.

    A round takes the most frequent pairs that share no symbol, since
    replacing one leaves the others' counts as they are.
    """
    rules: tuple[str, ...] = ()
    while len(rules) < limit:
        times = words.mapInArrow(_pair_counts(rules), "pair string, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        # The empty pair counts all symbols and comes first.
        symbols, *pairs = times.orderBy(F.length("pair") > 0, F.desc("times"), "pair").limit(limit).collect() or [{"times": 0}]
        taken: set[str] = set()
        for row in pairs:
            if row["times"] >= max(2, symbols["times"] / WORTH) and not taken & set(row["pair"]):
                taken |= set(row["pair"])
                rules += (row["pair"],)
        if not taken:
            break
    return rules[:limit]


def _counted(word: str, letter: str) -> Column:
    return (F.length(word) - F.length(F.replace(F.col(word), F.lit(letter), F.lit("")))).cast("long")


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per ``conv_id`` its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    ``conversations`` may name further ``conv_id`` without any turn.  ``gaps``
    counts turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal``
    the neighbours whose roles must not follow each other.  ``audit`` has one
    letter per edit.  A conversation without turns needs no repair.
    """
    spark = turns.sparkSession
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), filled("role"), filled("text")).alias("_turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    folder = work_dir(spark, "turn-repair")
    rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns")).withColumn(
        "word", _word("turns")
    ).write.parquet(f"{folder}/words")
    found = spark.read.parquet(f"{folder}/words")
    found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/distinct")
    rules = learned_rules(spark.read.parquet(f"{folder}/distinct"))

    numbers = F.array_compact(F.transform("turns", lambda t: t["turn"]))
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    follows = F.zip_with(initials, F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    illegal = F.filter(follows, lambda pair: pair.isNotNull() & ~pair.isin("su", "ua", "au"))
    truncated = F.length("word") - F.length(F.translate("word", "SUAO", ""))
    return found.withColumn("repair", _repair(rules)("turns", "word")).select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
        .cast("long").alias("gaps"),
        _counted("word", BLANK).alias("blank"), _counted("word", DUPLICATE).alias("duplicate"),
        truncated.cast("long").alias("truncated"), F.size(illegal).cast("long").alias("illegal"),
        "repair.cost", "repair.audit", "repair.turns",
    )


def repair_digest(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and edits per conversation, with a digest of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
