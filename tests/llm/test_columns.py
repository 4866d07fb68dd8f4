import random
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from tests.support import frame
from warmjoin.llm.columns import (
    extract_span_texts,
    complement_spans,
    merge_spans,
    prefix_scan,
)

SPANS_SCHEMA = "spans ARRAY<STRUCT<start: INT, end: INT>>"


def test_prefix_scan_returns_running_totals_for_varying_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(35)]
    totals_df = frame(spark, [(array,) for array in arrays], "a ARRAY<INT>").select(
        prefix_scan(F.col("a"))
    )
    assert [row[0] for row in totals_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    rng = random.Random(0)
    cases = [
        [
            (span_start := rng.randrange(40), span_start + rng.randint(1, 9))
            for _ in range(n % 8)
        ]
        for n in range(100)
    ]

    def brute_force_merge(spans):
        covered_positions = sorted(
            {pos for start, end in spans for pos in range(start, end)}
        )
        runs = (
            [pos for _, pos in run]
            for _, run in groupby(enumerate(covered_positions), lambda x: x[1] - x[0])
        )
        return [(run[0], run[-1] + 1) for run in runs]

    actual = (
        frame(spark, [(case,) for case in cases], SPANS_SCHEMA)
        .select(merge_spans(F.col("spans")))
        .collect()
    )
    assert [list(map(tuple, row[0])) for row in actual] == list(
        map(brute_force_merge, cases)
    )


def test_span_extraction_uses_code_point_offsets_and_preserves_byte_order_marks(spark):
    df = frame(spark, [("\ufeffa😀\ufeffbé", [(1, 3)])], f"text STRING, {SPANS_SCHEMA}")
    text, spans = F.col("text"), F.col("spans")
    inside, outside = df.select(
        extract_span_texts(text, spans),
        extract_span_texts(text, complement_spans(spans, F.length(text))),
    ).first()
    assert (inside, outside) == (["a😀"], ["\ufeff", "\ufeffbé"])
