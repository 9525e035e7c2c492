"""Chat formatting from a declarative template, in DataFrame expressions only.

A finite-state machine over roles checks the order of turns. Every turn becomes text segments
with a loss flag; a conversation's training text is its segments one after another. Control
strings that occur inside messages are escaped, so the training text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which order of roles is valid.

    ``marks`` gives the strings around a role's messages; any other role is written with
    ``other``, where ``{role}`` stands for its name. Every mark starts with ``<`` or ``[`` and
    holds neither of them again. ``trained`` names the roles whose messages carry loss.
    ``moves`` maps ``(state, role)`` to the next state; a missing entry makes the conversation
    invalid, and one may end only in a state of ``ends``.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str]
    role_end: str
    trained: frozenset[str]
    start: str
    moves: dict[tuple[str, str], str]
    ends: frozenset[str]
    controls: tuple[str, ...] = field(default=())


INSTRUCTIONS = ChatTemplate(
    marks={"system": ("<SYS>", "</SYS>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("<ROLE>", "</TURN>"),
    role_end="</ROLE>",
    trained=frozenset({"assistant"}),
    start="opening",
    moves={("opening", "system"): "briefed", ("opening", "user"): "asked", ("briefed", "user"): "asked",
           ("asked", "assistant"): "answered", ("answered", "user"): "asked"},
    ends=frozenset({"answered"}),
)


def control_strings(template: ChatTemplate) -> list[str]:
    """Every string that has a meaning in the formatted text."""
    pairs = [*template.marks.values(), template.other]
    return sorted({mark for pair in pairs for mark in pair} | {template.role_end, *template.controls})


def _tails(template: ChatTemplate) -> str:
    """A pattern for control strings without their first character."""
    return "|".join(f"\\Q{mark[1:]}\\E" for mark in control_strings(template))


def escape_controls(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash after the first character of each control string in ``text``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_tails(template)})", r"$1\\$2")


def unescape_controls(text: Column, template: ChatTemplate) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_tails(template)})", "$1$2")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("loss"))


def turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """One turn as ``array<struct<text, loss>>``: its opening mark, its message and its closing mark."""
    no, message = F.lit(False), escape_controls(text, template)
    opening = F.concat(F.lit(template.other[0]), escape_controls(role, template), F.lit(template.role_end))
    closing, loss = F.lit(template.other[1]), F.lit(False)
    for name, (before, after) in template.marks.items():
        opening = F.when(role == name, before).otherwise(opening)
        closing = F.when(role == name, after).otherwise(closing)
    for name in template.trained:
        loss = loss | (role == name)
    return F.array(_segment(opening, no), _segment(message, loss), _segment(closing, no))


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine of ``template`` accepts the array ``roles``."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items()
                           for x in (f"{state}\n{role}", after)])
    state = F.aggregate(roles, F.lit(template.start),
                        lambda at, role: F.coalesce(F.element_at(moves, F.concat_ws("\n", at, role)), F.lit("invalid")))
    return state.isin(*template.ends)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, valid, segments, formatted``.

    ``segments`` is an array of ``(text, loss)`` whose texts make up ``formatted``. Turns are
    taken in order of ``turn_col``; equal numbers go by role, then text, and repeated rows are
    kept. A null text or role counts as empty, and null turn numbers come first. A conversation
    in an invalid order is formatted all the same, with ``valid`` false. Rows with a null
    conversation id form one conversation. An empty table gives no rows, and other columns are
    ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = (turns.select(F.col(conv_col).alias("conv_id"), turn.alias("turn"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: turn_segments(t["role"], t["text"], template)))
    return (ordered.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                           valid_order(F.col("turns.role"), template).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_chats(formatted: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``."""
    # Each turn is first ended by a character that marks where to split; one that a message holds
    # itself is doubled with a following letter beforehand, so that it can be told apart.
    cut, kept = "\x1e", "\x1eq"
    ends = "|".join(f"\\Q{after}\\E" for _, after in [*template.marks.values(), template.other])
    marked = F.regexp_replace(F.regexp_replace(formatted, cut, kept), f"({ends})", f"$1{cut}.")
    pieces = F.filter(F.split(marked, rf"{cut}\."), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        named = F.substring_index(piece, template.role_end, 1)
        role = F.substring(named, F.lit(len(template.other[0]) + 1), F.length(named))
        before = F.length(named) + len(template.role_end)
        after = F.lit(len(template.other[1]))
        for name, marks in template.marks.items():
            here = F.startswith(piece, F.lit(marks[0]))
            role = F.when(here, name).otherwise(role)
            before = F.when(here, len(marks[0])).otherwise(before)
            after = F.when(here, len(marks[1])).otherwise(after)
        text = F.substring(piece, before + 1, F.length(piece) - before - after)
        role, text = (unescape_controls(F.regexp_replace(part, kept, cut), template) for part in (role, text))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(pieces, turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """What a conversation's formatted text holds, read back from it, as counts and digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and
    ``loss_sha256`` all text under the loss mask without its escapes.
    """
    chats = format_chats(turns, template)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape_controls(s["text"], template)), "")
    read = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "valid", "formatted", trained.alias("trained"),
                         read_chats(F.col("formatted"), template).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(read, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
