import math
import random

import pytest

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    sha256,
    split_on_whitespace,
)
from tests.support import to_multiset, settings
from warmjoin.llm.repeats import UNITS_SETTING
from warmjoin.llm.reports import repeated_words
from warmjoin.llm.substring_dedup import remove_repeated_words


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in tokenized_docs:
        for pos in range(len(words) - window + 1):
            ngram = tuple(words[pos : pos + window])
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for doc_id, rank, words in tokenized_docs:
        duplicate_starts = [
            pos
            for pos in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[pos : pos + window])] < rank
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def collect_results(result_df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text)
        for row in collect_and_check(result_df)
    )


@pytest.mark.parametrize(
    "window, first_window, block", [(13, 4, "300"), (5, 1, "1000000"), (3, 4, "50")]
)
def test_matches_brute_force(spark, large_input_plans, window, first_window, block):
    rng = random.Random(window)
    shared_passage = generate_text(1, 13)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(80)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n + 10, n)}\n{shared_passage}\t{generate_text(n + 50, 5)}",
        )
        for n in range(20)
    ]
    rows += [
        (-1, "x " * 40),
        (200, "x " * 90),
        (None, shared_passage),
        (201, shared_passage.upper()),
        (202, shared_passage[7:]),
    ]
    rows += make_edge_case_docs()
    with settings(spark, {UNITS_SETTING: block}):
        result_df = remove_repeated_words(
            create_documents_df(spark, rows), window=window, first_window=first_window
        )
    assert collect_results(result_df) == to_multiset(brute_force_dedup(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 30)), (2, None)]])
def test_input_without_duplicates(spark, rows):
    assert collect_results(
        remove_repeated_words(create_documents_df(spark, rows))
    ) == to_multiset(brute_force_dedup(rows, 13))


def test_report_on_sample_data(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_tables, "documents")
    ]
    expected = [
        (*id_and_counts, sha256(kept_text))
        for *id_and_counts, kept_text in brute_force_dedup(rows, 13)
    ]
    assert to_multiset(repeated_words(spark, sample_tables)) == to_multiset(expected)
