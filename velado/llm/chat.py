"""Chat formatting of records in many layouts, with Spark functions only.

The nested paths of the fields that a record fills are hashed to a fingerprint.
It selects a declarative mapping that turns the record into canonical turns,
each with a role and a text. The template then marks turns and escapes control
characters inside texts, so that formatted text can always be read back.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class Layout(NamedTuple):
    """Where a layout keeps its turns.

    Either ``turns`` names the array of turns, with the fields for role and text
    in it, or ``fields`` lists each field with the role that speaks in it.
    Fields in ``optional`` may be missing; their text is left out then.
    """

    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> list[str]:
        return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else [f for f, _ in self.fields]


LAYOUTS = (
    Layout(turns="turns", role="role", text="text"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("input",)),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_OPEN, _CLOSE = "<turn ", "</turn>\n"


def _fingerprint(paths: list[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def _paths_of(schema: StructType) -> dict[str, str]:
    """Nested paths that some layout knows, with the top-level column of each."""
    found = {}
    for field in schema:
        nested = field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
        inner = [f"{field.name}[].{x.name}" for x in nested] if isinstance(nested, StructType) else []
        found |= dict.fromkeys(inner or [field.name], field.name)
    known = {p for layout in LAYOUTS for p in layout.paths()}
    return {p: c for p, c in found.items() if p in known}


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    role = F.coalesce(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[role], role)
    return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _read_array(layout: Layout) -> Column:
    return F.transform(F.col(f"`{layout.turns}`"), lambda turn: _turn(turn[layout.role], turn[layout.text]))


def canonical_turns(records: DataFrame) -> Column:
    """Column of ``records`` with the turns of each record: ``array<struct<role,text>>``.

    The layout is chosen for each record by the known fields that are not null
    in it; other columns do not matter. A record that fits no layout gets null.
    Null roles and texts inside turns become empty.
    """
    paths = _paths_of(records.schema)
    filled = [F.when(F.col(f"`{c}`").isNotNull(), F.lit(p)) for p, c in sorted(paths.items())]
    own = F.xxhash64(F.concat_ws("\n", *filled)) if filled else F.lit(None)
    chosen = F.when(F.lit(False), F.lit(None))
    for layout in LAYOUTS:
        if layout.turns and set(layout.paths()) <= paths.keys():
            chosen = chosen.when(own == _fingerprint(layout.paths()), _read_array(layout))
        for count in range(len(layout.optional) + 1) if layout.fields else ():
            for missing in combinations(layout.optional, count):
                fields = [(f, r) for f, r in layout.fields if f not in missing]
                if {f for f, _ in fields} <= paths.keys():
                    turns = F.array(*(_turn(F.lit(r), F.col(f"`{f}`")) for f, r in fields))
                    chosen = chosen.when(own == _fingerprint([f for f, _ in fields]), turns)
    return chosen


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``, in order of turn.

    Rows that share a turn go by role and text; none is dropped.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def escape(text: Column) -> Column:
    """Text without ``<`` and ``>``, the characters that mark turns."""
    for plain, code in (("\\", "\\s"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\s")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_turns(turns: Column) -> Column:
    """Pieces of the formatted conversation, with the loss mask: ``array<struct<text,loss>>``.

    Joined, the pieces are the text to train on. ``loss`` marks those that the
    model learns to write: the texts of the assistant. No turns give no pieces.
    """

    def pieces(turn: Column) -> Column:
        opening = F.concat(F.lit(_OPEN), escape(turn["role"]), F.lit(">"))
        marks = [F.struct(x.alias("text"), F.lit(False).alias("loss")) for x in (opening, F.lit(_CLOSE))]
        said = F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss"))
        return F.array(marks[0], said, marks[1])

    return F.flatten(F.transform(turns, pieces))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: ``array<struct<role,text>>``."""

    def read(part: Column) -> Column:
        opening = F.substring_index(part, ">", 1)
        role = F.substr(opening, F.lit(len(_OPEN) + 1))
        text = F.substr(part, F.length(opening) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, _CLOSE), lambda part: part != ""), read)
