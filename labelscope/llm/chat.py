"""Chat formatting: records of different layouts become canonical turns, then one marked-up text with a loss mask."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

# Strings that a tokenizer or chat template may read as control marks.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Speaker names of exported chats and the roles they stand for.
SPEAKERS = {"human": "user", "gpt": "assistant"}


def _said(**columns: str) -> Column:
    return F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).alias("text")) for role, c in columns.items()))


def _listed(column: str, role: str, *texts: str) -> Column:
    names = F.create_map(*(F.lit(x) for pair in SPEAKERS.items() for x in pair))
    speaker = lambda t: F.coalesce(names[t[role]], t[role]) if role == "from" else t[role]
    return F.transform(column, lambda t: F.struct(speaker(t).alias("role"), F.coalesce(*(t[text] for text in texts)).alias("text")))


# Each known layout: the field paths that a record fills, and the turns they make.
LAYOUTS = {
    ("prompt", "completion"): lambda: _said(user="prompt", assistant="completion"),
    ("prompt", "response"): lambda: _said(user="prompt", assistant="response"),
    ("system", "prompt", "response"): lambda: _said(system="system", user="prompt", assistant="response"),
    ("instruction", "output"): lambda: _said(user="instruction", assistant="output"),
    ("instruction", "input", "output"): lambda: F.array(
        F.struct(F.lit("user").alias("role"), F.concat_ws("\n\n", "instruction", "input").alias("text")),
        F.struct(F.lit("assistant").alias("role"), F.col("output").alias("text")),
    ),
    ("messages.role", "messages.content"): lambda: _listed("messages", "role", "content"),
    ("messages.role", "messages.text"): lambda: _listed("messages", "role", "text"),
    ("messages.role", "messages.content", "messages.text"): lambda: _listed("messages", "role", "content", "text"),
    ("conversations.from", "conversations.value"): lambda: _listed("conversations", "from", "value"),
}
KNOWN_PATHS = frozenset(path for layout in LAYOUTS for path in layout)


def field_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Every nested field of a schema as a dotted path; list elements add no step."""
    paths = []
    for field in schema.fields:
        kind = field.dataType
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        path = prefix + field.name
        paths += field_paths(kind, f"{path}.") if isinstance(kind, T.StructType) else [path]
    return paths


def fingerprint(paths) -> str:
    """SHA-256 of the sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_fingerprint(df: DataFrame) -> Column:
    """The fingerprint of the known field paths that each row fills; other columns do not count.

    A list of turns that is not empty wins over all other columns, an empty one only counts if they are null.
    Where the schema has two fields for the text of a turn, a row fills those that some turn of its list fills.
    """
    known = sorted(p for p in field_paths(df.schema) if p in KNOWN_PATHS)
    lists = [c for c in ("messages", "conversations") if any(p[0].startswith(f"{c}.") and set(p) <= set(known) for p in LAYOUTS)]
    plain = [p for p in known if p.split(".")[0] not in lists]
    source = F.coalesce(
        *(F.when(F.size(c) > 0, F.lit(c)) for c in lists),
        *(F.when(F.col(p.split(".")[0]).isNotNull(), F.lit("")) for p in plain),
        *(F.when(F.col(c).isNotNull(), F.lit(c)) for c in lists), F.lit(""),
    )

    def fills(path: str) -> Column:
        column, _, field = path.partition(".")
        if column not in lists:
            return (source == "") & F.col(column).isNotNull()
        texts = [p.partition(".")[2] for p in known if p in ("messages.content", "messages.text")]
        if column != "messages" or field not in texts or len(texts) == 1:
            return source == column
        has = lambda name: F.exists(column, lambda t: t[name].isNotNull())
        return (source == column) & (has(field) if field != texts[0] else has(field) | ~F.coalesce(has(texts[1]), F.lit(False)))

    return F.sha2(F.concat_ws("\n", *(F.when(fills(p), F.lit(p)) for p in known)), 256)


def canonical_turns(df: DataFrame) -> Column:
    """The turns (role, text) of every record, by the mapping that its layout's fingerprint selects.

    Rows may differ in layout, as they do after reading mixed JSON files into one schema.  A row whose
    layout is unknown, or fits none because a part is null, gets null.
    """
    present, code = set(field_paths(df.schema)), layout_fingerprint(df)
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        if present.issuperset(layout):
            turns = F.when(code == fingerprint(layout), mapping().cast(TURNS)).otherwise(turns)
    return F.transform(
        turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    )


def _control(slashes: str) -> str:
    rest = "|".join("".join(f"\\{c}" if not c.isalnum() and c != "_" else c for c in s[1:]) for s in CONTROL_STRINGS)
    return rf"([<\[]){slashes}(?={rest})"


def escaped(text: Column) -> Column:
    """One more backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, _control(r"(\\*+)"), r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _control(r"\\(\\*+)"), "$1$2")


def format_chats(df: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """All columns of ``df``, ``formatted`` text, and its ``loss_mask``.

    Each turn reads ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end.  Roles are
    URL-encoded, and control strings inside texts are escaped; :func:`read_turns` restores both.  The mask has
    one entry per turn, in characters: ``skip`` before the part to learn from, ``learn``, and ``rest``.  Only
    texts of the role ``learn_from`` are learned.  A null text counts as empty; records without turns give an
    empty text, records of an unknown layout null.  Columns named like the new ones are replaced.
    """
    header = lambda t: F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"))
    parts = F.transform(
        canonical_turns(df),
        lambda t: F.struct(header(t).alias("header"), escaped(t["text"]).alias("text"), (t["role"] == learn_from).alias("learned")),
    )
    whole = lambda p: F.concat(p["header"], p["text"], F.lit(TURN_END))
    mask = lambda p: F.struct(
        (F.length(p["header"]) + F.when(p["learned"], 0).otherwise(F.length(p["text"]))).alias("skip"),
        F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("learn"),
        F.lit(len(TURN_END)).alias("rest"),
    )
    turns = F.transform(parts, lambda p: F.struct(whole(p).alias("text"), mask(p).alias("mask")))
    return df.withColumn("formatted", turns).withColumns(
        {"loss_mask": F.col("formatted.mask"), "formatted": F.array_join("formatted.text", "")}
    )


def turn_blocks(formatted: Column) -> Column:
    """The formatted text cut before every turn mark."""
    return F.filter(F.split(formatted, r"(?=<\|im_start\|>)", -1), lambda b: b != "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    return F.transform(
        turn_blocks(formatted),
        lambda b: F.struct(
            F.url_decode(F.substring(b, F.lit(len(TURN_START) + 1), F.instr(b, "\n") - len(TURN_START) - 1)).alias("role"),
            unescaped(F.substring(b, F.instr(b, "\n") + 1, F.length(b) - F.instr(b, "\n") - len(TURN_END))).alias("text"),
        ),
    )


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped, one for each turn that has any."""
    blocks = F.arrays_zip(turn_blocks(formatted).alias("block"), loss_mask.alias("mask"))
    return F.transform(
        F.filter(blocks, lambda b: b["mask"]["learn"] > 0),
        lambda b: unescaped(F.substring(b["block"], b["mask"]["skip"] + 1, b["mask"]["learn"])),
    )


def gather_messages(turns: DataFrame) -> DataFrame:
    """One record (conv_id, messages) for each conversation from rows (conv_id, turn, role, text).

    Turns are ordered by number, null first, and by role and text where the number repeats; every row is kept.
    """
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and describe what reading the result back yields.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn, each ended by a line end),
    ``loss_chars, loss_sha256`` (the text under the loss mask) and ``formatted_chars``.
    """
    chats = format_chats(gather_messages(turns))
    read = chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_mask")), "").alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
