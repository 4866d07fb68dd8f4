"""Tests for toxicity scoring. All insults and remarks in this file are synthetic test data."""

import random
import zlib

import pytest

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
)
from tests.support import frame
from warmjoin.llm.fuzzy import FuzzyMatcher, get_max_edit_distance
from warmjoin.llm.reports import toxicity_scores
from warmjoin.llm.tables import SCHEMAS
from warmjoin.llm.toxicity import Lexicon, learn_lexicon, score_toxicity


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_matcher_matches_brute_force():
    rng = random.Random(0)
    terms = {"".join(rng.choices("abé", k=rng.randint(3, 10))) for _ in range(30)}
    matcher = FuzzyMatcher(terms)
    for word in (
        "".join(rng.choices("abéx", [4, 4, 4, 1], k=rng.randrange(12)))
        for _ in range(600)
    ):
        candidates = [
            (edits, term)
            for term in terms
            if (edits := edit_distance(word, term)) <= get_max_edit_distance(term)
        ]
        assert matcher.closest(word) == min(candidates, default=None)


def test_detects_misspellings_and_downweights_quotations(spark):
    expected_scores = {
        "What a BLOCKHEAD!": 0.96,
        "what a bl*ckhead": 0.72,
        "what a bl0ckh3ad": 0.54,
        "you bl0ckh3ad": 1 - 0.46**2,
        'The sign read "you blockhead" in red.': 0.96 * 0.4,
        "> you blockhead\nPlease stay polite.": 0.96 * 0.4,
        "Someone called me a blockhead": 0.48,
        'The word "blockhead" is rude. But still, oh my, what a blockhead': 1
        - 0.04 * (1 - 0.96 * 0.2),
        "a clod": 0.5,
        "a cloud or a clot": 0,
        f"{generate_text(1, 20_000)} blockhead, clod": 0.98,
    }
    rows = [*enumerate(expected_scores), *make_edge_case_docs()]
    scored = collect_and_check(
        score_toxicity(
            create_documents_df(spark, rows), Lexicon({"blockhead": 0.96, "clod": 0.5})
        )
    )
    assert len(scored) == len(rows)
    assert [row.score for row in scored] == pytest.approx(
        [expected_scores.get(row.text, 0) for row in scored]
    )


def test_learn_lexicon_skips_incidental_words_and_allowlists_benign_near_matches(spark):
    toxic_texts = [
        f"nitwit dullard buffoon {generate_text(n, 20) if n < 6 else 'bystander'} {n}"
        for n in range(36)
    ]
    clean_texts = [f"{generate_text(n + 50, 20)} outwit titwit" for n in range(20)]
    rows = [*enumerate(toxic_texts + clean_texts), *make_edge_case_docs()]
    labels = [(n, 1, int(n < len(toxic_texts))) for n in range(56)] + [
        (None, 1, 1),
        (9000, 1, 1),
        (9050, 1, None),
    ]
    lexicon = learn_lexicon(
        create_documents_df(spark, rows), frame(spark, labels, SCHEMAS["labels"])
    )
    assert lexicon.terms == dict.fromkeys(["nitwit", "dullard", "buffoon"], 36 / 37)
    assert lexicon.spellings == {"titwit": 0}


def test_empty_tables(spark):
    lexicon = learn_lexicon(
        create_documents_df(spark, []), frame(spark, [], SCHEMAS["labels"])
    )
    assert score_toxicity(create_documents_df(spark, []), lexicon).isEmpty()
    assert (
        score_toxicity(create_documents_df(spark, [(1, "anything")]), lexicon)
        .first()
        .score
        == 0
    )


def test_held_out_accuracy(spark, large_sample_tables):
    scores = {
        row.doc_id: row for row in toxicity_scores(spark, large_sample_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in read_sample_rows(large_sample_tables, "labels")
        if scores[row["doc_id"]].held_out
    ]
    flagged_ids = {row["doc_id"] for row in labels if scores[row["doc_id"]].predicted}
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    # Some corrupted samples are labelled toxic even though their text no longer contains an insult.
    readable_toxic_ids = {
        row["doc_id"] for row in labels if row["toxic"] and row["quality"]
    }
    assert len(flagged_ids & readable_toxic_ids) > 0.95 * len(readable_toxic_ids)
    assert len(flagged_ids & toxic_ids) > 0.9 * len(toxic_ids)
    assert len(flagged_ids & toxic_ids) > 0.95 * len(flagged_ids)
