"""Tests for deduplicating and rendering chat logs. All turns here are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from imagetune.llm import chats, queries
from imagetune.session import create_local_df
from tests.llm.helpers import get_executed_plan, read_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def deduplicate_conversations(rows):
    """Drop duplicate and prefix conversations, and return (turn count, copy count, text) for each remaining ID."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id].append((role, text))
    deduplicated = {}
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other_id for other_id, other in conversations.items() if other == turns
        ]
        is_prefix = any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            deduplicated[conv_id] = len(turns), len(duplicate_ids), render_chat(turns)
    return deduplicated


def collect_conversations(df):
    conversations = {}
    for row in df.orderBy("conv_id", "part").collect():
        conversations[row.conv_id] = (
            row.n_turns,
            row.n_copies,
            conversations.get(row.conv_id, [""])[-1] + row.text,
        )
    return conversations


def test_snapshot_deduplication_matches_brute_force(spark):
    rng, rows = random.Random(1), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-20, 50), rng.randint(1, 8)))
        rows += [
            (conv_id, turn, ("user", "assistant")[n % 2], rng.choice("aab"))
            for n, turn in enumerate(turn_numbers)
        ]
    rows += [
        (900 + copy, turn, "user", f"long {turn}")
        for copy in range(3)
        for turn in range(300 + copy // 2)
    ]
    rows += rng.choices(rows, k=200)
    result = chats.format_chats(
        create_local_df(spark, rows, SCHEMA).repartition(5), turns_per_row=4
    )
    assert collect_conversations(result) == deduplicate_conversations(rows)


def test_handles_edge_case_rows(spark):
    long_text = "é😀 " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 7, "assistant", long_text),
        (2, 5, "unknown", ""),
        (3, 0, "user", "tied"),
        (3, 0, "user", "too"),
        (4, 0, "user:", "x"),
        (5, 0, "user", ":x"),
        (None, 0, "user", "nobody's"),
    ]
    name_collision_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {name: lit(9) for name in ("part", "place", "position")}
    )
    result = {
        row.conv_id: row for row in chats.format_chats(name_collision_df).collect()
    }
    assert sorted(result) == [1, 3, 4, 5]
    assert result[1].text == render_chat(
        [("unknown", ""), ("assistant", long_text), ("assistant", "last")]
    )
    span_texts = [
        result[1].text[span.start : span.end] for span in result[1].trained_spans
    ]
    assert span_texts == [f"{long_text}<|im_end|>\n", "last<|im_end|>\n"]
    assert (result[3].n_turns, result[3].trained_spans) == (2, [])


def test_empty_log_returns_no_rows(spark):
    assert chats.format_chats(create_local_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, tables):
    rows = [tuple(row.values()) for row in read_rows(tables, "conversations")]
    assert collect_conversations(
        queries.format_chats(spark, tables)
    ) == deduplicate_conversations(rows)


def test_deduplicates_short_conversations_with_many_duplicate_rows(spark):
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in (1, 2)
        for turn in range(3)
    ]
    rows += rows[:1] * 50 + [(3, 0, "user", "turn 0")] * 50
    assert collect_conversations(
        chats.format_chats(create_local_df(spark, rows, SCHEMA), turns_per_row=4)
    ) == deduplicate_conversations(rows)


def test_hashing_and_rendering_reuse_shuffle_exchange(spark, tables):
    result = queries.format_chats(spark, tables)
    result.collect()
    final_plan = get_executed_plan(result).split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"partial_collect_set", final_plan)) == 1
        and "ReusedExchange" in final_plan
    )
