"""Conversations as training text that can be read back exactly.

Each turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. The result is parsed again; where the recovered turns differ
from the source, because a text holds such marks itself, the texts are escaped.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Role names stay on one line and free of marks; undone in reverse order.
ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def escape(text: Column) -> Column:
    """One more backslash inside every ``<|``, so that no text holds a mark; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(role: Column) -> Column:
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role_back(role: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _render(turns: Column, text) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), _role(t["role"]), F.lit("\n"), text(t["text"]), F.lit(END))), "")


def _segments(formatted: Column) -> Column:
    """The turns as they stand, each without its end mark."""
    parts = F.split(formatted, r"<\|im_end\|>\n?")
    return F.slice(parts, 1, F.size(parts) - 1)


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``.

    A mark always ends what stands before it, as it does for a model.
    """

    def turn(segment: Column) -> Column:
        line = F.instr(segment, "\n")
        role = F.substring(segment, F.lit(len(START) + 1), line - len(START) - 1)
        text = F.substring_index(F.substring(segment, line + 1, F.length(segment)), START, 1)
        return F.struct(_role_back(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_segments(formatted), turn)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts of one role stand: an array of ``start`` (from 1) and ``length`` in code points."""

    def add(state: Column, segment: Column) -> Column:
        line = F.instr(segment, "\n")
        size = F.length(segment).cast("long")
        span = F.struct((state["at"] + line + 1).alias("start"), (size - line).alias("length"))
        own = F.startswith(segment, F.lit(f"{START}{role}\n"))
        return F.struct((state["at"] + size + len(END)).alias("at"), F.when(own, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans"))
    return F.aggregate(_segments(formatted), nothing, add, lambda state: state["spans"])


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``escaped``.

    Turns are ordered by ``turn``, then role and text; rows without a turn number
    come first. A null role or text counts as empty, and rows without a
    conversation id form one conversation. Repeated rows are repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    source = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    whole = whole.select("conv_id", source.alias("source")).withColumn("plain", _render(F.col("source"), lambda text: text))
    escaped = ~(parse(F.col("plain")) == F.col("source"))
    whole = whole.withColumn("escaped", escaped)
    whole = whole.withColumn("formatted", F.when(F.col("escaped"), _render(F.col("source"), escape)).otherwise(F.col("plain")))
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation can't be read back")))
    return whole.select("conv_id", checked.alias("formatted"), "escaped").select("conv_id", "formatted", loss_spans(F.col("formatted")).alias("loss_spans"), "escaped")


def digest(conversations: DataFrame) -> DataFrame:
    """What the formatted text holds when read back: turns and assistant texts, as counts and SHA-256 digests."""
    turns = parse(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int")))), "")
    return conversations.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
