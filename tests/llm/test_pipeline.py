"""Tests for the corpus pipeline. The documents and the credential in this file are synthetic."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, write_parquet_file
from warmjoin.llm.tables import SCHEMAS

BENCHMARK_ITEM = generate_text(500, 30)
ANNOTATION_COLUMNS = (
    "kept",
    "n_words",
    "fingerprint",
    "contaminated",
    "secrets",
    "masked",
)


def write_corpus(output_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            output_dir / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(output_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [generate_text(n, 60) for n in range(100)]
    low_quality = [generate_text(n + 100, 60).replace(" ", " | ") for n in range(20)]
    contaminated = [f"{generate_text(n + 200, 60)} {BENCHMARK_ITEM}" for n in range(20)]
    with_secrets = [f"{generate_text(n + 300, 60)} password=made-up" for n in range(20)]
    texts = clean + low_quality + contaminated + with_secrets + clean[:20]
    sf_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        labels=[(n, 1, 0) for n in range(100)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    mixed_rows = run(spark, sf_dir).collect()
    redacted = {
        140 + n: text.replace("password=made-up", "[REDACTED]")
        for n, text in enumerate(with_secrets)
    }
    expected = dict(enumerate(clean)) | redacted
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in mixed_rows
    )
    assert any(row.doc_id in redacted for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(len(expected), rel=0.3)


@pytest.mark.parametrize(
    "name, survivors", [(name, n) for (name, _), n in zip(STAGES, (6, 8, 13, 13))]
)
def test_stage_preserves_schema_and_values_of_retained_edge_case_rows(
    spark, tmp_path, name, survivors
):
    docs = create_documents_df(spark, make_edge_case_docs()).withColumns(
        dict.fromkeys(("n_chars", *ANNOTATION_COLUMNS), F.lit(-1))
    )
    result_df = dict(STAGES)[name](
        spark, docs, write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    )
    rows = collect_and_check(result_df)
    assert result_df.dtypes == docs.dtypes
    assert len(rows) == survivors
    assert to_multiset(rows) <= to_multiset(docs)


def test_empty_tables(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()
