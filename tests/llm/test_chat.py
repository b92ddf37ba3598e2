"""All conversations in this file are synthetic test data."""

import random
from collections import defaultdict

from drawhouse.llm import queries
from drawhouse.llm.chat import ChatTemplate, format_conversations
from drawhouse.session import temporary_settings
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    read_sample_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_render(rows: list[tuple], part_turns: int = 1024) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    rendered = []
    for conv_id, turns in conversations.items():
        prefix_matches = [
            other_id
            for other_id in conversations
            if conversations[other_id][: len(turns)] == turns
        ]
        if conv_id != min(prefix_matches) or any(
            len(conversations[other_id]) > len(turns) for other_id in prefix_matches
        ):
            continue
        for offset in range(0, len(turns), part_turns):
            transcript, spans = "", []
            for role, text in turns[offset : offset + part_turns]:
                start = len(transcript := f"{transcript}<|im_start|>{role}\n")
                transcript += f"{text}<|im_end|>\n"
                spans += [{"start": start, "end": len(transcript)}] * (
                    role == "assistant"
                )
            rendered.append(
                (
                    conv_id,
                    offset // part_turns,
                    len(turns),
                    len(prefix_matches),
                    transcript,
                    spans,
                )
            )
    return rendered


def test_chat_transcripts_match_brute_force(spark, sample_dir, capsys):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    result = queries.chat_transcripts(spark, sample_dir)
    assert_rows(result, brute_force_render(rows))
    assert_no_python_udfs(result, capsys)


def test_deduplicates_prefixes_and_keeps_branches_across_blocks(spark):
    rng = random.Random(8)
    conversations = [
        rng.choices(["yes", "né😀"], k=rng.randint(1, 6)) for _ in range(120)
    ]
    long_conv = [str(n % 7) for n in range(700)]
    conversations += [
        long_conv[:300],
        long_conv[:301],
        long_conv[:500],
        long_conv,
        long_conv[:499] + ["other"],
    ]
    rows = [
        (conv_id, conv_id + 2 * position, ("user", "assistant")[position % 2], text)
        for conv_id, turns in enumerate(conversations)
        for position, text in enumerate(turns)
    ]
    rng.shuffle(rows)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = format_conversations(
            create_df(spark, rows, TURNS_SCHEMA), part_turns=300
        )
        assert_rows(result, brute_force_render(rows, 300))


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = "x" * 500_000
    rows = [
        (1, None, "bot", "last"),
        (1, 5, None, None),
        (1, 5, "bot", "tie"),
        (1, 5, "bot", "tie"),
        (None, 0, "me", "lost"),
        (2, 0, "me", long_text),
        (3, 0, "me", long_text + "!"),
        (4, 0, "me", "tie"),
    ]
    turns = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "content", "place", "part"
    )
    result = format_conversations(turns, ChatTemplate("", ":", ";", trained_role="bot"))
    spans = [{"start": 4, "end": 8}, {"start": 21, "end": 26}]
    assert_rows(
        result.select("conv_id", "text", "trained_spans"),
        [
            (1, "bot:tie;unknown:;bot:last;", spans),
            (2, f"me:{long_text};", []),
            (3, f"me:{long_text}!;", []),
            (4, "me:tie;", []),
        ],
    )


def test_duplicate_rows_do_not_inflate_conversation_length(spark):
    rows = [(1, 0, "user", "hello")] * 50 + [
        (2, 0, "user", "hello"),
        (3, 0, "user", "bye"),
    ]
    result = format_conversations(create_df(spark, rows, TURNS_SCHEMA), part_turns=4)
    assert_rows(result, brute_force_render(list(set(rows))))


def test_empty_input(spark):
    assert_rows(format_conversations(create_df(spark, [], TURNS_SCHEMA)), [])
