"""Chat conversations as training text with a loss mask.

A template declares, as data, which role may follow which, the marks around a
turn and the roles whose text is learned.  Conversations are checked by the
state machine that the declaration describes and emitted as segments of text,
each with a flag that says whether loss is taken on it.

Control strings inside roles and texts are escaped by a backslash after their
first character, and one more where backslashes already follow it, so that no
text can forge a mark and reading back restores every text exactly.

Everything is a DataFrame expression.  A conversation is one training example
and one row.  Turns come in order of ``turn`` (null first), then role and text.
A null text is empty, a null role is an empty role.  Every conversation is
formatted; ``first_error`` is the place of the first turn out of order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that may come next, by the state the last turn led to.
TURN_ORDER = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class Template:
    """``reserved`` are further strings that tokenizers read as control tokens.

    All control strings must begin with a character that none of them holds
    again, which keeps escapes apart.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    between: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: TURN_ORDER)
    final: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def controls(self) -> list[str]:
        controls = [self.turn_start, self.turn_end, *self.reserved]
        first = {c[0] for c in controls}
        if "\\" in first or any(first & set(c[1:]) for c in controls):
            raise ValueError("a control string repeats a first character of control strings")
        return controls

    def _after_first(self) -> list[tuple[str, str]]:
        """First characters with a pattern for what makes them a control string."""
        controls = self.controls()
        return [
            (re.escape(first), r"(?=\\*(?:%s))" % "|".join(re.escape(c[1:]) for c in controls if c[0] == first))
            for first in sorted({c[0] for c in controls})
        ]

    def escape(self, text: Column) -> Column:
        pattern = "|".join(f"{first}{rest}" for first, rest in self._after_first())
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(rf"(?<={first})\\{rest}" for first, rest in self._after_first())
        return F.regexp_replace(text, pattern, "")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``first_error`` (from 0; the
    number of turns if the conversation stops too early, null if it is in
    order) and ``segments`` of ``text`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    text_of = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text")))).alias("turns")
    )
    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.order.items() for role in roles])
    walked = F.aggregate(
        "turns",
        F.struct(F.lit("start").alias("state"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("error")),
        lambda at, turn: F.struct(
            turn["role"].alias("state"), (at["place"] + 1).alias("place"),
            F.coalesce(at["error"], F.when(
                ~F.array_contains(allowed, F.concat(at["state"], F.lit("\n"), turn["role"])), at["place"])).alias("error"),
        ),
        lambda at: F.coalesce(at["error"], F.when(~at["state"].isin(*template.final), at["place"])),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(template.turn_start), _escape_role(template.escape(turn["role"])), F.lit(template.role_end)), F.lit(False)),
        segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
        segment(F.lit(template.turn_end + template.between), F.lit(False)),
    )))
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), walked.alias("first_error"), segments.alias("segments"))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.split(formatted, re.escape(template.turn_start))
    tail = len(template.turn_end + template.between)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.role_end, 1)
        start = F.length(role) + len(template.role_end) + 1
        text = F.substr(part, start, F.length(part) - start + 1 - tail)
        return F.struct(template.unescape(_unescape_role(role)).alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def formatting_digest(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what the formatted conversations hold when read back."""
    written = format_conversations(turns, template).withColumn("formatted", whole_text(F.col("segments")))
    back = F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = learned_text(F.col("segments"), template)
    return written.select(
        "conv_id", F.size(back).cast("long").alias("n_turns"), F.sha2(F.array_join(back, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_error",
    )
