"""Chat records of different layouts as one marked-up text with a loss mask.

A record's layout is told by a hash of the nested field paths it fills. The
hash selects a mapping that says where its turns are; all records then take the
same form. Built-in functions do all of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a line break in a role; escaped texts can't hold it.
BREAK = "<|n|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, fields) in order; filled fields of one turn are
    joined by an empty line. Or ``each`` names an array column with the fields
    for role and text of its elements.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: tuple[str, str, str] | None = None

    @property
    def paths(self) -> list[str]:
        if self.each:
            column, role, text = self.each
            return sorted([f"{column}[].{role}", f"{column}[].{text}"])
        return sorted(field for _, fields in self.turns for field in fields)


LAYOUTS = (
    Layout(each=("messages", "role", "content")),
    Layout(each=("conversations", "from", "value")),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(name: str, kind: DataType) -> list[str]:
    if isinstance(kind, ArrayType):
        return _paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in _paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the field paths that a record fills, of those that any layout uses."""
    known = {p for layout in layouts for p in layout.paths}
    used = {f.name: [p for p in _paths(f.name, f.dataType) if p in known] for f in records.schema.fields}
    filled = [F.when(F.col(name).isNotNull(), F.lit("\n".join(sorted(paths)))) for name, paths in sorted(used.items()) if paths]
    return F.xxhash64(F.concat_ws("\n", *filled))


def _turn(role: Column, text: Column) -> Column:
    named = F.coalesce(role.cast("string"), F.lit(""))
    for name, canonical in ROLES.items():
        named = F.when(F.lower(named) == name, canonical).otherwise(named)
    return F.struct(named.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _turns(layout: Layout) -> Column:
    if layout.each:
        column, role, text = layout.each
        return F.transform(column, lambda m: _turn(m[role], m[text])).cast(TURNS)
    return F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *fields)) for role, fields in layout.turns]).cast(TURNS)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns`` (role, text) to records of any known layout.

    Null for a record whose filled fields fit no layout; columns that no
    layout uses don't matter. A null role or text is empty. An existing
    ``turns`` is replaced.
    """
    top = lambda layout: {p.split("[")[0] for p in layout.paths}
    usable = [x for x in layouts if top(x) <= set(records.columns)]
    turns = F.lit(None).cast(TURNS)
    for layout in usable:
        same = fingerprint(records, layouts) == F.xxhash64(F.lit("\n".join(layout.paths)))
        turns = F.when(same, _turns(layout)).otherwise(turns)
    return records.withColumn("turns", turns)


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more into those that have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, learned: str = "assistant") -> DataFrame:
    """Add the marked-up text of every record, and which parts of it count for the loss.

    Adds ``segments`` (text, loss) in order, the texts of role ``learned``
    being those with ``loss``, and ``formatted``, all segments in one string.
    Control strings inside a text are escaped, so :func:`read_turns` gets every
    turn back. Both are null where the layout is unknown; a record without
    turns is an empty string. Columns of these names are replaced.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda t: F.array(
        segment(F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"] == learned),
        segment(F.lit(END + "\n"), F.lit(False)),
    )
    return (
        canonical_turns(records, layouts)
        .withColumn("segments", F.flatten(F.transform("turns", marked)))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .drop("turns")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a marked-up text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.substr(head, F.lit(len(START) + 1))
        text = F.substr(part, F.char_length(head) + 2)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def gather_messages(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Records (id, messages) from a table with one row per turn.

    Rows follow ``turn_col``; nulls come first, and ties follow role and text.
    Repeated rows are repeated turns.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    return turns.groupBy(id_col).agg(
        F.transform(F.sort_array(F.collect_list(row)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")
    )
