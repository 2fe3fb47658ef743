"""Chat formatting: conversations become one training string each, with a loss mask.

A `ChatTemplate` declares the marks around each turn, the roles whose text is learned, and the
turn order as a finite-state machine: after each role, which roles may follow. Formatting emits
segments, each with its loss flag; joined, they are the training string. Marks that occur inside
a text are escaped with backslashes, so the string can be read back without loss.

Only built-in Spark expressions are used. A conversation's turns are gathered in one row, since
its training string is one value.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `open` role `middle` text `close`."""

    open: str = "[INST]"
    middle: str = "[/INST]"
    close: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = (self.open, self.middle, self.close)
        heads = {mark[:1] for mark in marks}
        if any(len(mark) < 2 or "\\" in mark or mark[-1] in heads for mark in marks) or len(set(marks)) < 3:
            raise ValueError("marks must differ, have two characters or more, hold no backslash "
                             "and not end with a character that starts a mark")

    def _mark_pattern(self, slashes: str) -> str:
        marks = (self.open, self.middle, self.close)
        heads = "|".join(sorted({re.escape(mark[0]) for mark in marks}))
        tails = "|".join(sorted({re.escape(mark[1:]) for mark in marks}, key=len, reverse=True))
        return f"({heads}){slashes}({tails})"

    def escape(self, text: Column) -> Column:
        """One more backslash after the first character of anything that looks like a mark."""
        return F.regexp_replace(text, self._mark_pattern(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._mark_pattern(r"\\(\\*)"), "$1$2$3")

    def turn_order_holds(self, roles: Column) -> Column:
        """Runs the state machine over an array of roles."""
        moves = [
            part
            for state, allowed in self.next_roles.items()
            for role in allowed
            for part in (F.lit(f"{state}>{role}"), F.lit(role))
        ]
        table = F.create_map(*moves)
        last = F.aggregate(
            roles, F.lit(START), lambda state, role: F.coalesce(F.try_element_at(table, F.concat(state, F.lit(">"), role)), F.lit("")))
        return last.isin(*self.last_roles)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, valid (the turn order fits the template and ends with a
    role that may come last), segments (text and loss flag, in order) and formatted (the segments
    joined).

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, NULL first, ties by role and text. A NULL role or text counts as empty; repeated rows
    are repeated turns; conversations in a wrong order are formatted all the same. An empty table
    gives an empty result."""
    template = template or ChatTemplate()
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.middle)), F.lit(False)),
                segment(template.escape(t["text"]), t["role"].isin(*template.learned_roles)),
                segment(F.lit(template.close), F.lit(False)),
            ),
        )
    )
    valid = template.turn_order_holds(F.transform("turns", lambda t: t["role"]))
    shaped = gathered.select("conv_id", valid.alias("valid"), segments.alias("segments"))
    return shaped.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted string holds, in order."""
    template = template or ChatTemplate()
    written = F.split(formatted, re.escape(template.close))

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(template.open) + 1, 2**31 - 1), re.escape(template.middle))
        return F.struct(
            template.unescape(F.get(halves, F.lit(0))).alias("role"),
            template.unescape(F.get(halves, F.lit(1))).alias("text"),
        )

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, unescaped and joined."""
    template = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formats the conversations, reads them back from the output, and returns digests of what
    was read, to compare with the source: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid and formatted."""
    out = format_conversations(turns, template).select(
        "*", read_turns(F.col("formatted"), template).alias("read"), learned_text(F.col("segments"), template).alias("learned")
    )
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "formatted",
    )
