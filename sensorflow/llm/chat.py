r"""Format conversations as training text with a loss mask, and read them back.

A declarative template gives each role its opening marker, whether its text counts
for the loss, and which roles may follow which.  A finite-state machine runs over
the roles to check the turn order while turns become segments, each with a loss
flag.  Control strings inside texts get a backslash, and backslashes are doubled,
so no text can open or close a turn, and removing the escapes gives it back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.  ``follows`` maps a state (the last role, or ``start``) to the roles allowed next."""

    markers: dict[str, str] = field(
        default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
    )
    other_open: str = "### Role "
    other_close: str = ": "
    turn_end: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
        }
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        """Strings that may not stand unescaped in a text."""
        return [self.turn_end, self.other_open.split(" ")[0] + " ", self.other_close]


def escaped(text: Column, template: Template) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls():
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``segments`` (text and loss flag), ``formatted``, ``valid_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows go by turn, a
    null turn last, and equal turns by role and text.  Null texts and roles count as empty.
    Conversations in a forbidden order are written too, with ``valid_order`` false.
    Rows without a conversation id form one conversation.
    """
    row = F.struct(
        F.col("turn").isNull().alias("no_turn"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    allowed = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]

    def step(state: Column, turn: Column) -> Column:
        move = F.concat(state, F.lit(">"), turn["role"])
        return F.when(move.isin(allowed), turn["role"]).otherwise(F.lit("refused"))

    def segments(turn: Column) -> Column:
        marker = F.concat(F.lit(template.other_open), escaped(turn["role"], template), F.lit(template.other_close))
        for role, text in template.markers.items():
            marker = F.when(turn["role"] == role, F.lit(text)).otherwise(marker)
        parts = (
            (marker, F.lit(False)),
            (escaped(turn["text"], template), turn["role"].isin(*template.loss_roles)),
            (F.lit(template.turn_end), F.lit(False)),
        )
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    last = F.aggregate("turns", F.lit("start"), step)
    out = talks.select(
        "conv_id", last.isin(*template.final_roles).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) written in a formatted conversation."""
    pieces = F.split(formatted, r"\Q" + template.turn_end + r"\E")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end marker

    def turn(piece: Column) -> Column:
        rest = F.substring(piece, F.lit(len(template.other_open) + 1), F.length(piece))
        cut = F.instr(rest, template.other_close)
        role = unescaped(F.substring(rest, F.lit(1), cut - 1))
        text = F.substring(rest, cut + len(template.other_close), F.length(rest))
        for name, marker in template.markers.items():
            known = piece.startswith(marker)
            role = F.when(known, F.lit(name)).otherwise(role)
            text = F.when(known, F.substring(piece, F.lit(len(marker) + 1), F.length(piece))).otherwise(text)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format every conversation, read the output back and digest what it holds.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256``,
    ``formatted_chars`` and ``valid_order``.
    """
    out = format_conversations(turns, template).withColumn("back", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    out = out.withColumn("loss", loss_text(F.col("segments")))
    return out.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order",
    )
