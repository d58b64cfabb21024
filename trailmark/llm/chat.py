"""Conversations of any known layout, written out with one template and a mask of what to train on.

A table's layout is known by a hash over its nested field paths.  The hash selects a mapping, which is
data: where the turns lie and what their fields are called.  All work is done by Spark's own functions.

The template writes each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A control string inside
a role or text gets a backslash after its first character (and one more for each it has there already),
so no text can open or close a turn, and removing one backslash restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings without their first character: those of the template and of common tokenizers.
CONTROL_TAILS = (r"\|im_start\|>", r"\|im_sep\|>", r"\|im_end\|>", r"\|endoftext\|>", r"/?s>", r"/?INST\]", r"</?SYS>>")
_TO_ESCAPE = r"([<\[]\\*)(?=" + "|".join(CONTROL_TAILS) + ")"
_ESCAPED = r"([<\[]\\*)\\(?=" + "|".join(CONTROL_TAILS) + ")"


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns.

    ``fields`` are the nested field paths that identify it.  ``turns`` is an SQL expression for an array
    of (role, text) structs; without it, each row is one turn, in the order of the column ``turn``.
    ``roles`` renames roles.
    """

    fields: tuple[str, ...]
    turns: str | None = None
    roles: tuple[tuple[str, str], ...] = ()


def _pair(question: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {answer}))"


LAYOUTS = (
    Layout(("turn", "role", "text")),
    Layout(("messages[].role", "messages[].content"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> named_struct('role', m.`from`, 'text', m.value))",
           (("human", "user"), ("gpt", "assistant"))),
    Layout(("instruction", "input", "output"),
           _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("prompt", "completion"), _pair("prompt", "completion")),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("question", "answer"), _pair("question", "answer")),
)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all leaves of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))]
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted({p.lower() for p in paths})).encode()).hexdigest()


def layout_of(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The first layout whose fingerprint the schema yields when its other fields are left out."""
    paths = {p.lower() for p in field_paths(schema)}
    for layout in layouts:
        if fingerprint(paths & set(layout.fields)) == fingerprint(layout.fields):
            return layout
    raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")


def canonical_turns(table: DataFrame, id_column: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, turns``: one row per conversation with its turns as an array of (role, text).

    Null roles and texts become empty.  Rows that are turns are ordered by turn number (nulls first),
    then role and text; repeated rows stay repeated turns; rows with a null id form one conversation.
    A null array gives no turns.  Columns that the layout doesn't name are ignored.
    """
    layout = layout_of(table.schema, layouts)
    if layout.turns is None:
        turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        rows = table.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    else:
        rows = table.select(F.col(id_column).alias("conv_id"), F.coalesce(F.expr(layout.turns), F.array()).alias("turns"))

    def clean(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        for old, new in layout.roles:
            role = F.when(role == old, new).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))

    return rows.select("conv_id", F.transform("turns", clean).alias("turns"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\")


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_mask`` of conversations as :func:`canonical_turns` gives them.

    ``loss_mask`` has one entry per turn, ending at its ``<|im_end|>``: how many characters to skip from
    the turn's start, and how many to train on after them.  A conversation without turns is empty text.
    """
    escaped = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        _escaped(t["role"]).alias("role"), _escaped(t["text"]).alias("text"),
        (t["role"] == trained_role).alias("trained"))).alias("turns"))
    return escaped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            (F.length(t["role"]) + len(START) + len(MIDDLE)).alias("skip"),
            F.when(t["trained"], F.length(t["text"])).otherwise(0).alias("train"))).alias("loss_mask"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, trained_text, formatted``, read back from what :func:`format_turns` wrote.

    ``trained_text`` is all text under the loss mask with its control strings restored.
    """
    pieces = formatted.select("conv_id", "formatted", "loss_mask", F.split("formatted", END.replace("|", r"\|")).alias("pieces"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, MIDDLE, 1)
        return F.struct(_restored(F.substring(role, len(START) + 1, 1 << 30)).alias("role"),
                        _restored(piece.substr(F.length(role) + len(MIDDLE) + 1, F.length(piece))).alias("text"))

    return pieces.select(
        "conv_id", "formatted",
        F.transform(F.slice("pieces", F.lit(1), F.size("pieces") - 1), turn).alias("turns"),
        F.array_join(F.zip_with("pieces", "loss_mask", lambda piece, mask: F.when(
            mask["train"] > 0, _restored(piece.substr(mask["skip"] + 1, mask["train"])))), "").alias("trained_text"))


def formatted_digests(table: DataFrame) -> DataFrame:
    """Formats all conversations of a table and returns, from the formatted text alone, digests of each.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` the trained text.
    """
    turns = read_turns(format_turns(canonical_turns(table)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
