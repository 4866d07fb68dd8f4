import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
)
from tests.support import frame
from warmjoin.llm.mixing import invert_poisson, mix_sources, build_poisson_cdf


def create_skewed_docs(spark):
    docs_per_source = {"web": 6000, "books": 1500, None: 500, "rare": 10, "spam": 100}
    sources = [source for source, size in docs_per_source.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(n, "x" * (1 + n % 9), None, source) for n, source in enumerate(sources)],
    )


def test_invert_poisson_matches_reference_quantiles(spark):
    def poisson_quantile(rate, draw):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > draw)

    cases = [
        (rate, draw)
        for rate in (1e-9, 0.3, 1.0, 40.0, 5000.0)
        for draw in (1e-6, 0.2, 0.5, 0.9, 0.99999)
    ]
    counts_df = frame(spark, cases, "rate DOUBLE, draw DOUBLE").select(
        invert_poisson(build_poisson_cdf(F.col("rate")), F.col("draw"))
    )
    assert [row[0] for row in counts_df.collect()] == [
        poisson_quantile(*case) for case in cases
    ]


def test_mix_matches_target_weights_and_is_globally_shuffled(spark, both_plans):
    weights = {"web": 2, "books": 4, None: 1, "rare": 3, "absent": 50}
    mixed_rows = collect_and_check(
        mix_sources(create_skewed_docs(spark), weights, epochs=2)
    )
    chars_per_source = Counter()
    for row in mixed_rows:
        chars_per_source[row.source] += len(row.text)
    assert dict(chars_per_source) == pytest.approx(
        {"web": 16_220, "books": 32_440, None: 8110, "rare": 24_330}, rel=0.08
    )

    shuffle_keys = [row.shuffle_key for row in mixed_rows]
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert shuffle_keys == sorted(shuffle_keys)
    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sum(row.source == "books" for row in mixed_rows[:1000]) == pytest.approx(
        400, abs=60
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(docs, seed):
        return mix_sources(docs, seed=seed).select("doc_id", "copy").collect()

    docs = create_skewed_docs(spark)
    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(3), 1)
        != collect_mix(docs, 2)
    )


def test_samples_edge_case_rows_and_replaces_existing_copy_column(spark):
    docs = create_documents_df(spark, make_edge_case_docs()).withColumn(
        "Copy", F.lit("replaced")
    )
    mixed_df = mix_sources(docs, epochs=20)
    assert [name for name in mixed_df.columns if name.lower() == "copy"] == ["copy"]
    assert {row[:2] for row in collect_and_check(mixed_df)} == set(
        make_edge_case_docs()
    )


def test_returns_empty_for_empty_input_or_unmatched_weights(spark):
    assert mix_sources(create_documents_df(spark, [])).isEmpty()
    assert mix_sources(
        create_documents_df(spark, make_edge_case_docs()), {"absent": 1}
    ).isEmpty()
