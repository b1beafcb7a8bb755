"""Format chat records of different layouts with one template, and read them back.

A record is JSON of any layout.  A hash of its nested field paths selects a
declarative mapping, which turns it into canonical turns of role and text.  The
template marks turns and escapes its own control strings inside texts, so the output
can be read back exactly.  All of it is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and how its fields map to turns.

    ``turns`` is the list field with its role and text fields; ``single`` maps single
    fields to roles in order instead.
    """

    paths: str
    turns: tuple[str, str, str] | None = None
    single: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("messages[].content,messages[].role", turns=("messages", "role", "content")),
    Layout("conversations[].from,conversations[].value", turns=("conversations", "from", "value")),
    Layout("completion,prompt", single=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction,output", single=(("instruction", "user"), ("output", "assistant"))),
    Layout(
        "instruction,output,system",
        single=(("system", "system"), ("instruction", "user"), ("output", "assistant")),
    ),
)
#: Role names of other layouts.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def field_paths(record: Column) -> Column:
    """Sorted nested field paths of a JSON record, such as ``messages[].role``."""
    top = F.sort_array(F.json_object_keys(record))

    def nested(key: Column) -> Column:
        value = F.call_function("get_json_object", record, F.concat(F.lit("$."), key))
        first = F.json_object_keys(F.call_function("get_json_object", record, F.concat(F.lit("$."), key, F.lit("[0]"))))
        inner = F.transform(F.sort_array(first), lambda k: F.concat(key, F.lit("[]."), k))
        return F.when(value.startswith("[") & first.isNotNull(), inner).otherwise(F.array(key))

    return F.array_join(F.flatten(F.transform(top, nested)), ",")


def _turns(record: Column, layout: Layout) -> Column:
    if layout.turns:
        field, role, text = layout.turns
        listed = F.from_json(record, f"`{field}` array<struct<`{role}`:string,`{text}`:string>>")[field]
        return F.transform(
            listed,
            lambda t: F.struct(_role(t[role]).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")),
        )
    fields = F.from_json(record, ", ".join(f"`{f}` string" for f, _ in layout.single))
    return F.array(
        *[F.struct(F.lit(role).alias("role"), F.coalesce(fields[f], F.lit("")).alias("text")) for f, role in layout.single]
    )


def _role(role: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for other, name in ROLE_NAMES.items():
        named = F.when(role == other, name).otherwise(named)
    return named


def canonical_turns(record: Column, fingerprint: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a record by the mapping its fingerprint selects; null for an unknown layout."""
    chosen = F.lit(None).cast(TURNS)
    for layout in layouts:
        chosen = F.when(fingerprint == F.xxhash64(F.lit(layout.paths)), _turns(record, layout)).otherwise(chosen)
    return chosen


def escaped(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def in_one_line(role: Column) -> Column:
    """A role without line feeds: each becomes a backslash and ``n``, and a backslash two."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def out_of_one_line(role: Column) -> Column:
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` (fingerprint), ``formatted`` and ``loss_mask`` to ``records`` (``record`` as JSON).

    The mask lists start and end, in code points of ``formatted``, of every assistant
    text.  A null text or role is empty.  Line feeds in a role are escaped.  A
    record that is null, no JSON object or of an unknown layout has a null ``formatted``.
    """
    rows = records.withColumn("layout", F.xxhash64(field_paths(F.col("record"))))
    rows = rows.withColumn("_turns", canonical_turns(F.col("record"), F.col("layout"), layouts))
    parts = F.transform(
        "_turns",
        lambda t: F.struct(
            F.concat(F.lit(START), in_one_line(escaped(t["role"])), F.lit("\n")).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )
    rows = rows.withColumn("_parts", parts)

    def mask(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END) + 1).alias("at"),
            F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (
        rows.withColumn("loss_mask", F.aggregate("_parts", first, mask)["spans"])
        .withColumn(
            "formatted",
            F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), ""),
        )
        .drop("_turns", "_parts")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted record, unescaped."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1_000_000_000)

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        body = F.substring(piece, cut + 1, F.length(piece) - cut - len(END) - 1)
        return F.struct(
            unescaped(out_of_one_line(F.substring(piece, F.lit(1), cut - 1))).alias("role"), unescaped(body).alias("text")
        )

    return F.transform(pieces, turn)


def loss_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(mask, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def formatted_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of each conversation, read back from its formatted text."""
    back = formatted.select(
        key, "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
