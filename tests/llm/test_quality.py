import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import to_multiset, frame
from warmjoin.llm.quality import binomial_cdf, evaluate_quality
from warmjoin.llm.reports import quality_verdicts
from warmjoin.llm.tables import SCHEMAS

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_signals(doc_id, text):
    text, tokens = text or "", split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed, symbols_per_100_words):
    return generate_text(seed, 100) + "#" * symbols_per_100_words


def test_binomial_cdf_matches_reference(spark):
    cases = [(0, 59), (3, 200), (200, 200), (70_000, 1_405_000)]
    result_df = frame(spark, cases, "k BIGINT, n BIGINT").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )

    def binomial_pmf(k, n):
        log_coefficient = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        )
        return math.exp(log_coefficient + k * math.log(0.05) + (n - k) * math.log(0.95))

    expected = [sum(binomial_pmf(count, n) for count in range(k + 1)) for k, n in cases]
    assert [row[0] for row in result_df.collect()] == pytest.approx(expected, rel=1e-6)


def test_signals_match_brute_force(spark, large_input_plans):
    passage = generate_text(1, 15)
    rows = [
        (1, f"{passage} {generate_text(2, 70)} {passage}"),
        (2, f"{passage} {generate_text(2, 69)} {passage}"),
    ]
    rows += [
        (3, "a " * 8),
        (4, "a " * 9),
        (5, "x\n\nx\n \n \nx\r\nx <#>"),
        (6, generate_text(3, 19)),
        (7, generate_text(3, 20)),
    ]
    rows += make_edge_case_docs()
    labels_df = frame(
        spark, [(None, 1, 0), (1, None, None), (7, 1, 0), (7, 1, 0)], SCHEMAS["labels"]
    )
    actual = collect_and_check(
        evaluate_quality(create_documents_df(spark, rows), labels_df)
    )
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in actual
    ) == to_multiset(compute_expected_signals(*row) for row in rows)
    assert all(row.kept != row.base_failed and row.cutoffs is None for row in actual)


def test_selects_strictest_cutoff_supported_by_labels_per_stratum(spark):
    """With four strata, bounding the false rejection rate at 5% takes 86 error-free examples (59 with one stratum)."""
    strata = {"plain": (86, 0), None: (86, 35), "scarce": (85, 0), "copied": (200, 0)}
    positive_examples = [
        (stratum, n, n_symbols)
        for stratum, (size, n_symbols) in strata.items()
        for n in range(size)
    ]
    rows = [
        (doc_id, generate_text_with_symbols(n * (lang != "copied"), n_symbols), lang)
        for doc_id, (lang, n, n_symbols) in enumerate(positive_examples)
    ]
    labels_df = frame(spark, [(row[0], 1, 0) for row in rows], SCHEMAS["labels"])
    unlabeled_rows = [
        (-n_symbols, generate_text_with_symbols(1, n_symbols), lang)
        for lang in strata
        for n_symbols in (10, 11, 36, 38)
    ]
    actual = collect_and_check(
        evaluate_quality(create_documents_df(spark, rows + unlabeled_rows), labels_df)
    )
    assert {(row.lang, row.doc_id) for row in actual if not row.kept} == {
        ("plain", -11),
        ("plain", -36),
        ("plain", -38),
        (None, -38),
    }
    cutoffs = {
        row.lang: row.cutoffs and round(row.cutoffs.symbols, 2) for row in actual
    }
    assert cutoffs == {"plain": 0.1, None: 0.37, "scarce": None, "copied": None}


def test_empty_input(spark):
    assert evaluate_quality(
        create_documents_df(spark, []), frame(spark, [], SCHEMAS["labels"])
    ).isEmpty()


def test_report_on_sample_data(spark, sample_tables):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_tables).collect()
    }
    expected = [
        compute_expected_signals(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_tables, "documents")
    ]
    assert to_multiset(row[:-1] for row in verdicts.values()) == to_multiset(expected)
    confusion_matrix = Counter(
        (row["quality"], verdicts[row["doc_id"]].kept)
        for row in read_sample_rows(sample_tables, "labels")
    )
    assert confusion_matrix[1, True] > 15 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
