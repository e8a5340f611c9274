"""Formatting conversations of any layout as training text with a loss mask.

A record's schema is fingerprinted: the paths of its fields, without their scalar
types, are hashed.  The fingerprint selects a declarative mapping that says where
the turns of such a record are.  All layouts thus become the same canonical turns,
which one template writes out.  Everything is SQL functions on variant values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Canonical turns.
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``example`` is a schema as ``schema_of_variant`` writes it.  A layout has either a
    list of messages, at ``messages`` with the fields ``role`` and ``text``, or fixed
    ``fields``: pairs of a role and the paths whose texts make up its turn.  ``names`` are
    the layout's own words for roles, with the canonical ones.
    """

    example: str
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    names: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content: STRING, role: STRING>>>", messages="messages"),
    Layout("OBJECT<messages: ARRAY<OBJECT<role: STRING, text: STRING>>>", messages="messages", text="text"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from: STRING, value: STRING>>>", messages="conversations",
           role="from", text="value", names=(("human", "user"), ("gpt", "assistant"))),
    Layout("OBJECT<completion: STRING, prompt: STRING>",
           fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("OBJECT<prompt: STRING, response: STRING>",
           fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("OBJECT<instruction: STRING, output: STRING>",
           fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("OBJECT<input: STRING, instruction: STRING, output: STRING>",
           fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("OBJECT<input: STRING, instruction: STRING, output: STRING, system: STRING>",
           fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def fingerprint(schema: Column) -> Column:
    """Hash of the nested field paths in a variant's schema; a null scalar counts as a string does."""
    paths = F.regexp_replace(schema, r"\b(STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\([0-9,]+\))(?=[,>]|$)", "x")
    return F.xxhash64(paths)


def _mapped(record: Column, layout: Layout) -> Column:
    if layout.messages:
        messages = F.try_variant_get(record, f"$.{layout.messages}",
                                     f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")

        def role(said: Column) -> Column:
            return reduce(lambda other, name: F.when(said == name[0], name[1]).otherwise(other), layout.names, said)

        return F.transform(messages, lambda m: F.struct(
            role(F.coalesce(m[layout.role], F.lit(""))).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))

    def text(path: str) -> Column:
        return F.nullif(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))

    turns = F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *map(text, paths)).alias("text"))
                      for role, paths in layout.fields))
    return F.filter(turns, lambda t: t["text"] != "")


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a variant record as an array of ``role`` and ``text``.

    Null if no layout has the record's fingerprint.  Null roles and texts become empty;
    of a layout with fixed fields, those that are null or empty add no turn.
    """
    found = fingerprint(F.schema_of_variant(record))
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        turns = F.when(found == fingerprint(F.lit(layout.example)), _mapped(record, layout)).otherwise(turns)
    return turns


# The template writes a turn as "<turn:ROLE>TEXT</turn>" and a line end.  In a text, a backslash is written
# twice, and one is put after each "<" that would start a mark.
TURN_START, TURN_END = "<turn:", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn)", r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\|(?=/?turn))", "$1")


def _written_role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))


def _read_role(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&")))


def format_records(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with a variant record.

    ``formatted`` is the training text.  ``loss_spans`` has the ``start`` and ``length``, in
    code points, of each text of the assistant: what a model learns to write.  Both are
    null for a record of no known layout, which callers can so count or route.
    """
    parts = F.transform(canonical_turns(F.col(record), layouts), lambda t: F.struct(
        F.concat(F.lit(TURN_START), _written_role(t["role"]), F.lit(">")).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("learned")))
    spans = F.aggregate(
        "chat_parts",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(TURN_END)).alias("at"),
            F.when(t["learned"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(acc["spans"]).alias("spans")))["spans"]
    return records.withColumn("chat_parts", parts).withColumns({
        "formatted": F.array_join(F.transform(
            "chat_parts", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), ""),
        "loss_spans": spans}).drop("chat_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")

    def turn(part: Column) -> Column:
        end = F.locate(">", part)
        return F.struct(_read_role(F.substring(part, F.lit(len(TURN_START) + 1), end - len(TURN_START) - 1)).alias("role"),
                        unescaped(F.substring(part, end + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing between its spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def turn_records(turns: DataFrame) -> DataFrame:
    """One record per conversation from a table with a row per turn: ``conv_id``, ``record``.

    Turns are ordered by ``turn``, ties by role and text; a null number comes first, and
    repeated rows stay.  Null roles and texts are empty.  Rows with a null ``conv_id`` form
    one conversation.  A record holds its whole conversation, as its training text must.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    messages = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    return (turns.groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.to_variant_object(F.struct("messages")).alias("record")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted texts give back, per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` cover all turns, each as role, line end, text, line end;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    formatted = format_records(turn_records(turns)).select("conv_id", "formatted", "loss_spans")
    read = formatted.select("conv_id", F.length("formatted").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
