"""Tests for benchmark decontamination. All benchmark questions in this file are synthetic."""

import re

import pytest

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
)
from tests.support import frame
from warmjoin.llm.decontamination import find_contamination
from warmjoin.llm.reports import contamination
from warmjoin.llm.tables import SCHEMAS

WALK_TEMPLATE = "{} walks {} {} to the old market every morning and carries {} baskets of ripe pears back home again."
GIFT_TEMPLATE = (
    "{} gives a red marble to {} and later {} takes the marble back without asking."
)
SHORT_ITEM = "which planet has the longest night of all"
BENCHMARK_ITEMS = [
    (1, WALK_TEMPLATE.format("Maria", 3, "miles", 12)),
    (2, GIFT_TEMPLATE.format("Anna", "Ben", "Anna")),
    (3, SHORT_ITEM),
    (4, "too short to tell"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (6, None),
    (7, SHORT_ITEM),
    (None, generate_text(77, 40)),
]
CASES = [
    (WALK_TEMPLATE.format("Maria", 3, "miles", 12), [1]),
    (WALK_TEMPLATE.format("Édouard", "1,250.5", "km", "seven"), [1]),
    (WALK_TEMPLATE.format("Maria", 3, "miles", 12).upper().replace(" ", "!!\n"), [1]),
    (GIFT_TEMPLATE.format("Anna", "Ben", "Anna").lower(), [2]),
    (GIFT_TEMPLATE.format("Kim", "Lou", "Kim"), [2]),
    (GIFT_TEMPLATE.format("Kim", "Lou", "Max"), []),
    (
        WALK_TEMPLATE.format("Maria", 3, "miles", 12)
        .replace("market", "harbour")
        .replace("ripe", "dry"),
        [],
    ),
    (f"{SHORT_ITEM} {generate_text(5, 40)} {SHORT_ITEM}", [3, 3]),
    ("too short to tell", []),
    ("15 14 13 12 11 10 9 8 7 6 5 4 3 2 1", []),
    (generate_text(77, 13), [None]),
    (generate_text(77, 12), []),
]


@pytest.mark.parametrize("windows_per_pass", [1_000_000, 30])
def test_flags_reworded_items_without_false_positives(
    spark, large_input_plans, windows_per_pass
):
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(n + 100, 30)}")
        for n, (text, _) in enumerate(CASES)
    ]
    docs = create_documents_df(spark, rows + rows[:1] + make_edge_case_docs())
    benchmark_df = frame(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    actual = collect_and_check(
        find_contamination(docs, benchmark_df, windows_per_pass=windows_per_pass)
    )
    assert len(actual) == docs.count()
    item_ids_by_doc = {
        row.doc_id: [passage.item_id for passage in row.passages]
        for row in actual
        if row.contaminated
    }
    assert item_ids_by_doc == {
        n: expected for n, (_, expected) in enumerate(CASES) if expected
    }
    assert [tuple(row.passages[0]) for row in actual if row.doc_id == 0] == [
        (30, 50, 20, 1)
    ] * 2


def test_long_fully_contaminated_document_yields_one_passage(spark):
    docs = create_documents_df(
        spark, [(1, f"{GIFT_TEMPLATE.format('Kim', 'Lou', 'Kim')} " * 10_000)]
    )
    (row,) = collect_and_check(
        find_contamination(docs, frame(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]))
    )
    assert list(map(tuple, row.passages)) == [(0, 160_000, 160_000, 2)]


def test_empty_tables(spark):
    benchmark_df = frame(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    empty_benchmark_df = frame(spark, [], SCHEMAS["benchmark"])
    assert find_contamination(create_documents_df(spark, []), benchmark_df).isEmpty()
    (row,) = collect_and_check(
        find_contamination(
            create_documents_df(spark, BENCHMARK_ITEMS[:1]), empty_benchmark_df
        )
    )
    assert (row.contaminated, row.passages) == (False, [])


def test_report_on_sample_data(spark, sample_tables):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].upper()))

    items = list(map(normalize_text, read_sample_rows(sample_tables, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_tables, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in contamination(spark, sample_tables).collect()
    } == expected
