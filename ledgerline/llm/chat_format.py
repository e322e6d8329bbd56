"""Chat records of many layouts as one training format.

Chat data comes as prompt and completion, as instructions, or as lists of
messages with differing field names. The nested field paths that a record
fills are hashed, and the hash selects a declared mapping to canonical turns
(role, text). The turns are then written in one template with a loss mask over
the assistant's texts. Everything is built from DataFrame functions.

Texts are escaped so that no text can imitate the template: every control
string holds a vertical bar, and an escaped text holds none. NULL texts and
roles count as empty. Records of an unknown layout get no turns. An empty
table gives an empty result. Columns that no mapping names are ignored or
carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "<|end|>"

#: Filled nested paths -> expression for array<struct<role, text>>.
LAYOUTS = {
    ("turns.role", "turns.text"): "transform(turns, t -> struct(t.role AS role, t.text AS text))",
    ("messages.content", "messages.role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations.from", "conversations.value"):
        "transform(conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.`from` END AS role, m.value AS text))",
    ("completion", "prompt"):
        "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ("instruction", "output"):
        "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))",
    ("input", "instruction", "output"):
        "array(struct('user' AS role, concat(instruction, '\\n\\n', input) AS text), "
        "struct('assistant' AS role, output AS text))",
    # An answer that is NULL is an empty one.
    ("prompt",): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, '' AS text))",
    ("instruction",): "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, '' AS text))",
    ("input", "instruction"):
        "array(struct('user' AS role, concat(instruction, '\\n\\n', input) AS text), struct('assistant' AS role, '' AS text))",
}

#: One schema for JSON records of every layout; absent fields read as NULL.
RECORD_SCHEMA = ("messages array<struct<role string, content string>>, "
                 "conversations array<struct<`from` string, value string>>, "
                 "turns array<struct<role string, text string>>, "
                 "prompt string, completion string, instruction string, input string, output string")


def field_paths(kind: T.DataType, prefix: str) -> list[str]:
    """Paths of the leaves below a field; arrays add no level."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return [prefix]
    return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}"))


def layout_fingerprint(records: DataFrame) -> Column:
    """Hash of the nested paths that a record fills, over the columns that layouts use. Empty arrays fill none."""
    used = {path.split(".")[0] for paths in LAYOUTS for path in paths}
    columns = sorted((f for f in records.schema.fields if f.name in used), key=lambda f: f.name)
    filled = [F.when(F.size(f.name) > 0 if isinstance(f.dataType, T.ArrayType) else F.col(f.name).isNotNull(),
                     F.lit("\n".join(field_paths(f.dataType, f.name)))) for f in columns]
    return F.xxhash64(F.concat_ws("\n", *filled))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``chat``: the record's turns as array<struct<role, text>>, empty for an unknown layout."""
    chosen = F.lit(None).cast("array<struct<role string, text string>>")
    for paths, mapping in LAYOUTS.items():
        if all(path.split(".")[0] in records.columns for path in paths):
            chosen = F.when(F.col("_layout") == F.xxhash64(F.lit("\n".join(paths))), F.expr(mapping)).otherwise(chosen)
    clean = F.transform(F.coalesce(chosen, F.array().cast("array<struct<role string, text string>>")),
                        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                           F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("_layout", layout_fingerprint(records)).withColumn("chat", clean).drop("_layout")


def turn_records(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn, in turn order; equal turn numbers are ordered by role and text."""
    return (rows.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def format_chat(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_mask`` to records that have ``chat``.

    A turn is written ``<|role|>``, a line break, its text and ``<|end|>``. The
    mask holds one span (start, length) per turn, counted from the start of
    that turn; the length is 0 where nothing is learned.
    """
    written = F.transform("chat", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n"), escape(t["text"]),
                                                     F.lit(END)))
    mask = F.transform("chat", lambda t: F.struct(
        (F.length(escape(t["role"])) + 5).alias("start"),
        F.when(t["role"] == "assistant", F.length(escape(t["text"]))).otherwise(0).alias("length")))
    return records.withColumn("formatted", F.array_join(written, "")).withColumn("loss_mask", mask)


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``read_turns`` (role, text, learned) parsed from ``formatted`` and ``loss_mask`` alone."""
    blocks = F.slice(F.split("formatted", r"<\|end\|>"), F.lit(1), F.size("loss_mask"))
    turns = F.zip_with("_blocks", "loss_mask", lambda block, span: F.struct(
        unescape(F.split(block, r"\|")[1]).alias("role"),
        unescape(F.substring(F.split(block, r"\|")[2], 3, 2147483647)).alias("text"),
        unescape(F.substr(block, span["start"] + 1, span["length"])).alias("learned")))
    return formatted.withColumn("_blocks", blocks).withColumn("read_turns", turns).drop("_blocks")


def chat_digests(turn_rows: DataFrame) -> DataFrame:
    """Format conversations given as turn rows and describe each as read back from its formatted text.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    chats = read_back(format_chat(canonical_turns(turn_records(turn_rows))))
    said = F.array_join(F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("read_turns", lambda t: t["learned"]), "")
    return chats.select("conv_id", F.size("read_turns").cast("long").alias("n_turns"),
                        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
