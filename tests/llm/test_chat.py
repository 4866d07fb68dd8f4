"""Tests for chat formatting. All chat turns in this file are synthetic."""

import random
from collections import defaultdict

from tests.llm.support import generate_text, read_sample_rows, sha256
from tests.support import to_multiset, frame, get_physical_plan
from warmjoin.llm.chat import CONTROL_STRINGS, END, MORE, ROLE, TEXT, format_chats
from warmjoin.llm.reports import chat_round_trip
from warmjoin.llm.tables import SCHEMAS, read_table


def create_turns_df(spark, rows):
    extra_columns = "part STRING, blocks STRING, entry STRING, formatted STRING"
    return frame(
        spark,
        [(*row, *"wxyz") for row in rows],
        f"{SCHEMAS['conversations']}, {extra_columns}",
    )


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, entries in conversations.items():
        sorted_turns = [entry[2:] for entry in sorted(entries)]
        assistant_text = "".join(
            text for role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        yield conv_id, len(sorted_turns), sha256(transcript), len(
            assistant_text
        ), sha256(assistant_text)


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "c😀"),
        (1, 1, "user", "</s>"),
        (1, 2, "assistant", "b"),
        (1, 0, "user", "a"),
    ]
    chats_df = format_chats(create_turns_df(spark, rows))
    chat = chats_df.first()
    assert chat.formatted == (
        "<|role|>user<|text|>a<|more|><\\/s><|end|>\n<|role|>assistant<|text|>b<|more|>c😀<|end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["b", "c😀"]
    assert chat.n_blocks == 2
    assert "Python" not in get_physical_plan(chats_df)


def test_round_trips_arbitrary_turns(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, ROLE, TEXT, MORE, END, "$1", *"\\<|>[\n😀\ufeffa"]
    roles = ["user", "assistant", "assistant", None, TEXT]
    texts = [None, "", *("".join(rng.choices(fragments, k=n % 8)) for n in range(200))]
    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(6)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(600)
    ]
    rows += rows[:20] + [(98, 0, "assistant", generate_text(1, 20_000))]
    rows += [(99, n, roles[n % 3], "ok") for n in range(5000)]
    assert to_multiset(
        row[:5] for row in chat_round_trip(create_turns_df(spark, rows)).collect()
    ) == to_multiset(compute_expected_digests(rows))


def test_splits_long_conversations_into_parts(spark):
    chats_df = format_chats(
        create_turns_df(spark, [(1, n, "user", str(n)) for n in range(5)]),
        turns_per_part=3,
    )
    assert [
        row.formatted.count(MORE) + 1 for row in chats_df.orderBy("part").collect()
    ] == [3, 2]


def test_empty_input(spark):
    assert chat_round_trip(create_turns_df(spark, [])).isEmpty()


def test_round_trips_sample_data(spark, sample_tables):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_tables, "conversations")
    ]
    actual = chat_round_trip(
        read_table(spark, sample_tables, "conversations")
    ).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        compute_expected_digests(rows)
    )
