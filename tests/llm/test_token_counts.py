import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    read_sample_rows,
)
from tests.support import to_multiset
from warmjoin.llm.reports import token_lengths
from warmjoin.llm.token_counts import CACHE_SCHEMA, count_tokens
from warmjoin.sources.store import Log


def get_tokenizer_path(name="byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def make_reference_counter(tokenizer_path):
    if tokenizer_path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, large_input_plans, tmp_path, name):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(name)
    pieces = [
        *"  \n\t\u00a0\x1c\x85",
        "it",
        "'s",
        "'",
        "12",
        "é",
        "!",
        "😀",
        "<|endoftext|>",
        "</s>",
    ]
    rows = [
        (n, "".join(rng.choices(pieces, k=n % 30))) for n in range(1500)
    ] + make_edge_case_docs()
    actual = collect_and_check(
        count_tokens(create_documents_df(spark, rows), tokenizer_path, str(tmp_path))
    )
    count = make_reference_counter(tokenizer_path)
    assert to_multiset((row.doc_id, row.n_tokens) for row in actual) == to_multiset(
        (n, count(text)) for n, text in rows
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = Log(spark, str(tmp_path), CACHE_SCHEMA)

    def run(texts, name="byte_bpe_50k.json", **options):
        counts_df = count_tokens(
            create_documents_df(spark, enumerate(texts)),
            get_tokenizer_path(name),
            cache.path,
            **options,
        )
        return [
            row.n_tokens for row in counts_df.orderBy("doc_id").collect()
        ], cache.read().count()

    assert run([]) == ([], 0)
    assert run(["a b", "a b", None, ""]) == ([2, 2, 0, 0], 2)
    assert run(["a b", "a b c"]) == ([2, 3], 3)
    assert run(["  a b  "], normalize=F.trim) == ([2], 3)
    assert run(["a b"], "piece_bpe_32k.model") == ([2], 4)
    assert cache.numbers() == [0, 1, 2]


def test_duplicate_cache_entries_do_not_duplicate_documents(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "c")])
    cache = Log(spark, str(tmp_path), CACHE_SCHEMA)
    count_tokens(docs_df, get_tokenizer_path(), cache.path)
    cache.append(cache.read(), cache.next_number())
    counts_df = count_tokens(docs_df, get_tokenizer_path(), cache.path)
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        [(1, 2), (2, 1)]
    )


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    count = make_reference_counter(get_tokenizer_path())
    rows = read_sample_rows(sample_tables, "documents")
    expected = [
        (row["doc_id"], len(row["text"].encode()), n := count(row["text"]), n > 512)
        for row in rows
    ]
    assert to_multiset(token_lengths(spark, sample_tables)) == to_multiset(expected)
