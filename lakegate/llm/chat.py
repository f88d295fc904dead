"""Chat conversations as training text, from a declarative template.

A finite-state machine over roles checks the order of turns. Every turn becomes three segments
(its header, its text, its end), each with a flag that says whether it counts in the loss. The
whole path is Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A control string starts with "<|". In a text, "<|" gets a backslash between its two characters,
# and one more where there are some already, so that escaping can be undone exactly.
ESCAPE = (r"<(\\*)\|", r"<$1\\|")
UNESCAPE = (r"<(\\*)\\\|", r"<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles whose texts are learnt, and the allowed order of roles.

    ``order`` maps a state (the last role, or "start") to the roles that may follow it.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self):
        if not (self.start.startswith("<|") and self.end.startswith("<|") and self.start not in self.end and self.end not in self.start):
            raise ValueError('control strings start with "<|" and do not hold one another')


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPE[0]), F.lit(ESCAPE[1]))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(UNESCAPE[0]), F.lit(UNESCAPE[1]))


def _first_fault(turns: Column, order: dict[str, tuple[str, ...]]) -> Column:
    """Position of the first turn (from 1) whose role may not follow the state before it, or null."""
    steps = F.array(*(F.lit(f"{state}\n{role}") for state, roles in order.items() for role in roles))
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("fault"))

    def step(state: Column, turn: Column) -> Column:
        allowed = F.array_contains(steps, F.concat(state["state"], F.lit("\n"), turn["role"]))
        seen = state["seen"] + 1
        return F.struct(turn["role"].alias("state"), seen.alias("seen"), F.coalesce(state["fault"], F.when(~allowed, seen)).alias("fault"))

    return F.aggregate(turns, start, step, lambda state: state["fault"])


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments (text, loss), valid, first_fault.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are ordered by ``turn``
    (null first), then role and text; repeated rows stay. Null roles and texts count as empty. A
    conversation whose roles break the template's order is formatted all the same and marked:
    ``valid`` is false and ``first_fault`` is the position of the first wrong turn. A null conv_id
    is a conversation of its own. An empty table gives no rows. A conversation is one text, so it
    is built in one task.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(filled)).alias("turns"))

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        # Roles are written URL-encoded, which leaves plain names as they are and holds no mark.
        header = F.concat(F.lit(template.start), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            part(header, F.lit(False)), part(escape(turn["text"]), turn["role"].isin(*template.learnt)), part(F.lit(f"{template.end}\n"), F.lit(False))
        )

    built = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), _first_fault(F.col("turns"), template.order).alias("first_fault"))
    text = F.array_join(F.transform("segments", lambda segment: segment["text"]), "")
    return built.select("conv_id", text.alias("formatted"), "segments", F.col("first_fault").isNull().alias("valid"), "first_fault")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation holds, unescaped."""
    ends = F.split(formatted, "".join(f"\\{c}" if not c.isalnum() and c != "_" else c for c in template.end) + "\n", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(F.url_decode(F.substring(role, F.lit(len(template.start) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss flags, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and digest what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars,
    loss_sha256, formatted_chars and valid.
    """
    chats = format_chats(turns, template)
    back = chats.select("conv_id", "formatted", "valid", read_turns(F.col("formatted"), template).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
