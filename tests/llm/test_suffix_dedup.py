import random
import re
from collections import Counter
from os.path import commonprefix

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
    sha256,
)
from tests.support import to_multiset, frame, get_physical_plan, rows_moved, settings
from warmjoin.llm.reports import repeated_bytes
from warmjoin.llm.suffix_array import compute_max_lcp, rank_suffixes
from warmjoin.llm.suffix_dedup import remove_repeated_bytes

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}
MULTI_BATCH_CONF = {
    **MULTI_PARTITION_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def brute_force_dedup(rows, min_length):
    """Yield each document's ID, removed spans and remaining bytes after brute-force deduplication."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[i : i + min_length])
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def test_ranks_sort_suffixes_lexicographically(spark):
    rng = random.Random(3)
    sequences = [
        rng.choices([-5, 0, 7], [6, 1, 1], k=size) for size in range(1, 30)
    ] + [[0] * 25] * 3
    rows = [
        (seq_id, *entry)
        for seq_id, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        ranks_df = rank_suffixes(
            frame(spark, rows, "sequence BIGINT, position INT, symbol BIGINT"), depth=9
        )
        sorted_suffixes = (
            ranks_df.orderBy("rank").select("sequence", "position").collect()
        )
    prefixes = [
        sequences[seq_id][position : position + 9]
        for seq_id, position in sorted_suffixes
    ]
    assert to_multiset(sorted_suffixes) == to_multiset(row[:2] for row in rows)
    assert prefixes == sorted(prefixes)


def test_max_lcp_is_computed_once_when_referenced_multiple_times(spark):
    rng = random.Random(4)
    prefixes = sorted(rng.choices([1, 2], k=rng.randrange(1, 10)) for _ in range(120))
    rows = [(i, 0, i, prefix) for i, prefix in enumerate(prefixes)]
    suffixes_df = frame(
        spark, rows, "sequence BIGINT, position INT, rank BIGINT, prefix ARRAY<BIGINT>"
    )
    expected = [
        (
            i,
            max(
                len(commonprefix([prefix, other]))
                for other in prefixes[:i] + prefixes[i + 1 :]
            ),
        )
        for i, prefix in enumerate(prefixes)
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        lcp_df = (
            compute_max_lcp(suffixes_df)
            .filter("shared = 2 OR shared > 3")
            .select("sequence", "shared")
        )
        assert get_physical_plan(lcp_df).count("greatest(") == 1
        assert to_multiset(lcp_df) == to_multiset(
            row for row in expected if row[1] == 2 or row[1] > 3
        )


def test_min_length_is_measured_in_bytes_not_words(spark):
    text_a, text_b = (" ".join(f"{letter}{n:03}" for n in range(80)) for letter in "ab")
    rows = [
        (1, f"<{text_a}>"),
        (2, f"[{text_a}]"),
        (3, f"<{text_b}.>"),
        (4, f"[{text_b}.]"),
    ]
    deduped_df = remove_repeated_bytes(create_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert to_multiset(deduped_df) == to_multiset([(1, 0), (2, 0), (3, 400), (4, 400)])


def test_matches_brute_force(spark, large_input_plans):
    rng = random.Random(5)
    original = generate_text(1, 60)
    rows = [
        (n, "".join(rng.choices("aé", [9, 1], k=rng.randrange(120)))) for n in range(40)
    ]
    rows += [
        (100 + n, "".join("#" if rng.random() < 0.03 else x for x in original))
        for n in range(12)
    ]
    for size in (39, 40, 41):
        passage = generate_text(size, 10)[:size]
        rows += [
            (200, f"<{passage}>"),
            (201, f"[{passage}"),
            (202, f"{generate_text(size + 9, 8)[:size]}|" * 2),
        ]
    full_text = generate_text(7, 10)[:60]
    rows += [
        (300, "z" * 40),
        (301, "y" * 41),
        (302, full_text),
        (303, full_text[:30]),
        (304, full_text[30:]),
    ]
    rows += make_edge_case_docs()
    with settings(spark, MULTI_PARTITION_CONF):
        deduped_rows = collect_and_check(
            remove_repeated_bytes(create_documents_df(spark, rows), min_length=40)
        )
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, 40))


def test_ranks_and_lcp_are_correct_across_arrow_batches(spark):
    rng = random.Random(6)
    sequences = [rng.choices([0, 1, 2], [5, 2, 1], k=size) for size in range(1, 25)]
    rows = [
        (seq_id, position, symbol, sequence[position : position + 9])
        for seq_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    expected = [
        (
            *row[:2],
            max(
                len(commonprefix([row[3], other[3]]))
                for other in rows
                if other is not row
            ),
        )
        for row in rows
    ]
    symbols_df = frame(
        spark,
        rows,
        "sequence BIGINT, position INT, symbol BIGINT, prefix ARRAY<BIGINT>",
    )
    with settings(spark, MULTI_BATCH_CONF):
        lcp_df = compute_max_lcp(
            rank_suffixes(symbols_df, depth=9).join(
                symbols_df, ["sequence", "position"]
            )
        )
        assert to_multiset(
            lcp_df.select("sequence", "position", "shared")
        ) == to_multiset(expected)


def test_periodic_runs_of_any_length_match_brute_force(spark):
    # The periodic texts are synthetic test data.
    rng, texts = random.Random(7), []
    for seed in range(150):
        units = [
            "".join(rng.choices("abcdefgé ", k=rng.choice([1, 2, 3, 5, 9, 14])))
            for _ in range(3)
        ]
        counts, separator = [
            rng.randrange(1, 45 // len(unit) + 12) for unit in units
        ], generate_text(seed, 4)
        for _ in range(rng.randrange(1, 4)):
            texts.append(
                separator.join(
                    unit * (n + rng.choice([0, 0, 1, 4]))
                    for unit, n in zip(units, counts)
                )
            )
    rows = list(enumerate(texts))
    with settings(spark, MULTI_BATCH_CONF):
        deduped_rows = collect_and_check(
            remove_repeated_bytes(create_documents_df(spark, rows), min_length=40)
        )
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, 40))


def test_padding_and_boilerplate_do_not_inflate_shuffle(spark):
    # The padding and boilerplate are synthetic test data.
    padding = "=" * 50_000
    boilerplate = generate_text(8, 400)
    rows = [
        (0, f"<{padding}>"),
        *((n, f"{n:03}{boilerplate}{n:03}") for n in range(1, 201)),
    ]
    with rows_moved(spark) as metrics:
        deduped_rows = collect_and_check(
            remove_repeated_bytes(create_documents_df(spark, rows))
        )
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, 400))
    assert metrics["shuffled"] < len(padding)


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_tables, "documents")
    ]
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 400):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert to_multiset(repeated_bytes(spark, sample_tables)) == to_multiset(expected)
