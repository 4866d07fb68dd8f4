"""Tests for secret scanning and redaction. All credentials in this file are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    read_sample_rows,
    sha256,
)
from tests.support import to_multiset
from warmjoin.llm.reports import secret_spans
from warmjoin.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_candidates,
    redact_secrets,
    scan_secrets,
    build_trigram_index,
)
from warmjoin.llm.trigram_query import MATCH_ALL, build_trigram_query

PATTERNS = st.recursive(
    st.sampled_from(["a", "bA", "abc", "[ab]", "[^a]", "[a-c]", ".", r"\b", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])
        ),
    ),
    max_leaves=6,
)


def find_expected_secrets(text, rules=RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


@pytest.mark.parametrize(
    "pattern, alternatives",
    [
        ("AKIA[A-Z0-9]+", [{"aki", "kia"}]),
        ("(foo|bar)+.*baz", [{"foo", "baz"}, {"bar", "baz"}]),
        ("ab[cd]", [{"abc"}, {"abd"}]),
        ("[0-9a-f]{24,}", [set()]),
        ("foo|ab", [set()]),
        ("(foo)?", [set()]),
        (r"foo\p{L}", [set()]),
        ("[a[b]]foo", [set()]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, alternatives):
    assert build_trigram_query(pattern) == frozenset(map(frozenset, alternatives))


@settings(max_examples=150, deadline=None, database=None)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    for text in (
        "".join(rng.choices(["a", "bA", "abc", "b", "c", " ", "é"], k=5))
        for _ in range(200)
    ):
        if re.search(pattern, text):
            assert any(
                all(trigram in text.lower() for trigram in required_trigrams)
                for required_trigrams in query
            )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_candidates_contain_all_required_trigrams(spark):
    docs = create_documents_df(
        spark, [(1, "AKIA"), (2, "aki"), (2, "aki"), (3, "kia aki"), (4, "kia")]
    )
    candidates_df = find_candidates(
        build_trigram_index(docs, {"aki", "kia"}), {0: build_trigram_query("AKIA")}
    )
    assert sorted(row.key.split(":")[0] for row in candidates_df.collect()) == [
        "1",
        "3",
    ]


def test_matches_brute_force(spark, large_input_plans):
    rng = random.Random(0)
    fragments = [
        "token",
        "ToKeN=",
        "api_key",
        "passwd",
        '"',
        " = ",
        ":",
        "abc",
        " ",
        "\n",
        "😀",
        "İ ",
    ]
    fragments += ["AKIA", "Q7" * 4, "0af" * 4]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(400)]
    rows += [
        (500, "token=token: abcdefg"),
        (501, "f" * 23),
        (502, "f" * 24),
        (503, "secret=abcdef " * 3000),
    ]
    rows += [
        (504, f"x://user:made-up@host ghp_{'Z' * 36} eyJ{'Z' * 10}.eyJ{'Z' * 10}.Z")
    ]
    rows += [(505, "-----BEGIN PRIVATE KEY-----\nZZ")]
    rows += make_edge_case_docs()
    scanned_rows = collect_and_check(scan_secrets(create_documents_df(spark, rows)))
    assert {secret.kind for row in scanned_rows for secret in row.secrets} == {
        rule.kind for rule in RULES
    }
    actual = [(row.doc_id, tuple(map(tuple, row.secrets))) for row in scanned_rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_expected_secrets(text)) for doc_id, text in rows
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [(1, f'😀 token = "{"a" * 30}" or {"b" * 24}'), (2, "no  secret"), (3, None)]
    redacted_rows = collect_and_check(redact_secrets(create_documents_df(spark, rows)))
    assert to_multiset(row[:2] for row in redacted_rows) == to_multiset(
        [(1, '😀 [REDACTED]" or [REDACTED]'), *rows[1:]]
    )


@pytest.mark.parametrize("rules", [RULES, BASE_RULES[2:]])
def test_empty_input(spark, rules):
    assert scan_secrets(create_documents_df(spark, []), rules).isEmpty()


def test_report_on_sample_data(spark, sample_tables):
    def format_spans(spans):
        return ",".join("{}:{}:{}".format(*span) for span in spans)

    expected = []
    for row in read_sample_rows(sample_tables, "documents"):
        base_spans = find_expected_secrets(row["text"], BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(format_spans(base_spans)),
                format_spans(find_expected_secrets(row["text"])),
            )
        )
    assert to_multiset(secret_spans(spark, sample_tables)) == to_multiset(expected)
