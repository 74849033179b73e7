"""Build training examples from chat turns: one per assistant reply, with prior turns as context.

Each turn is serialized as `<turn>role<turn-text>text</turn>` plus a line feed. If a role or text
contains `<turn` or `</turn`, with any number of backslashes after the bracket, it is escaped by
inserting one more backslash there. This prevents content from being parsed as a delimiter and
leaves all other text unchanged. Removing one backslash restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from cabstand.llm.text import or_empty

OPEN = "<turn>"
TEXT = "<turn-text>"
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+/?turn)", "<$1")


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one example per reply.

    Each example has `conv_id`, `n_turns`, the formatted `text`, a loss mask given as the code point
    range [`loss_start`, `loss_end`), and `is_whole`, which is true if it covers the entire
    conversation. With `keep_unanswered`, a conversation that does not end in a reply produces an
    extra example with an empty mask, so no turn is dropped.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, null roles and texts are treated as empty, and rows with a null `conv_id` form
    one conversation. Empty input returns an empty result. The last example contains its whole
    conversation, which must therefore fit in one row. Examples from long conversations are
    distributed across tasks.
    """
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    def build_cutoff(turn: Column, index: Column) -> Column:
        reply_chars = when(turn["role"] == trained_role, length(escape(turn["text"])))
        return struct((index + 1).alias("n_turns"), reply_chars.alias("reply_chars"))

    def is_example(cutoff: Column) -> Column:
        is_last = cutoff["n_turns"] == size("turns")
        return cutoff["reply_chars"].isNotNull() | (is_last & lit(keep_unanswered))

    formatted = ordered.select(
        "conv_id",
        (size("turns") > 2 * examples_per_task).alias("is_long"),
        transform("turns", _format_turn).alias("written"),
        F.filter(transform("turns", build_cutoff), is_example).alias("cuts"),
    )
    starts = sequence(lit(1), greatest(size("cuts"), lit(1)), lit(examples_per_task))
    chunks = (
        formatted.filter("is_long")
        .withColumn("first", explode(starts))
        .withColumn("cuts", F.slice("cuts", col("first"), examples_per_task))
        .repartition("conv_id", "first")
        .drop("first")
    )
    examples = (
        formatted.filter("NOT is_long")
        .union(chunks)
        .select("conv_id", "written", inline("cuts"))
        .withColumn("text", array_join(F.slice("written", 1, col("n_turns")), ""))
    )
    loss_end = length("text").cast("long") - len(CLOSE)
    return examples.select(
        "conv_id",
        col("n_turns").cast("long"),
        "text",
        (loss_end - coalesce("reply_chars", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == size("written")).alias("is_whole"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT, 1), OPEN, -1)
        text = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def compute_audit_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests for auditing examples against their source.

    `n_turns` and `turns_sha256` cover the turns parsed from the full-conversation example, each
    serialized as role, line feed, text, line feed. `loss_chars` and `loss_sha256` cover all text in
    the loss masks, unescaped and in order. `formatted_chars` is the total length of all
    `n_examples` examples.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return concat(lit(OPEN), role, lit(TEXT), text, lit(CLOSE))
