"""Tests for chat training examples. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col, element_at, lit

from cabstand.llm.__main__ import main
from cabstand.llm.chat import parse_turns, build_prefix_examples, compute_audit_digests
from tests.comparison import partition_sizes, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import stored_rows


def turns_frame(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["turns", "written", "cuts", "n_turns"], lit("extra"))
    )


def expected_digests(rows) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = set()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé 😀"),
        ("user", "</turn>"),
        ("assistant", "a < b"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "Bye")])
    ]
    first, second = collect_sorted_rows(
        build_prefix_examples(turns_frame(spark, rows[::-1]))
    )
    prefix = "<turn>user<turn-text>Hi</turn>\n<turn>assistant<turn-text>Hé 😀</turn>\n"
    suffix = "<turn>user<turn-text><\\/turn></turn>\n<turn>assistant<turn-text>a < b</turn>\n"
    assert (first[:3], second[:3]) == ((1, 2, prefix), (1, 4, prefix + suffix))
    assert [text[start:end] for _, _, text, start, end, _ in (first, second)] == [
        "Hé 😀",
        "a < b",
    ]


def test_edge_case_and_adversarial_conversations_round_trip(spark, library):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        ">",
        "-text",
        "\n",
        "</turn>\n",
        "<turn>",
        "$1",
        "😀",
        " ",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = stored_rows(library, "conversations", "conv_id", "turn", "role", "text")
    rows += [
        (
            -n // 4,
            n,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(100, 900)
    ]
    rows += [
        (None, 0, "user", None),
        (None, None, "assistant", None),
        (None, 7, None, "no role"),
    ]
    rows += [(-1, 0, "assistant", "twice")] * 2 + [(-1, 0, "assistant", "a tie")]
    rows += [
        (-2, 0, "user", "unanswered"),
        (-3, 0, "assistant", "<" + "\\" * 1_000_000),
    ]
    audit_df = compute_audit_digests(
        build_prefix_examples(turns_frame(spark, rows), keep_unanswered=True)
    )
    assert {row[:5] for row in audit_df.collect()} == expected_digests(rows)


def test_long_conversation_examples_are_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, turn, "assistant", str(turn)) for turn in range(200)]
    examples = build_prefix_examples(turns_frame(spark, rows), examples_per_task=4)
    assert max(partition_sizes(examples)) < 70
    last_text = element_at(parse_turns(col("text")), -1)["text"]
    assert collect_sorted_rows(examples.select("n_turns", last_text)) == [
        (n + 1, str(n)) for n in range(200)
    ]


def test_empty_input_returns_no_examples_and_plan_has_no_python_udfs(spark):
    audit_df = compute_audit_digests(build_prefix_examples(turns_frame(spark, [])))
    assert audit_df.collect() == [] and "EvalPython" not in get_physical_plan(audit_df)


def test_cli_writes_one_example_per_reply(spark, library, tmp_path):
    main(["chat_examples", library, str(tmp_path / "examples")])
    num_replies = stored_rows(library, "conversations", "role").count(("assistant",))
    assert spark.read.parquet(str(tmp_path / "examples")).count() == num_replies
