import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_and_check,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, frame
from warmjoin.llm.reports import near_duplicate_groups
from warmjoin.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    group_near_duplicates,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def group_fingerprints_pairwise(fingerprints, max_distance=3):
    """Map each fingerprint to the smallest in its connected component, using pairwise Hamming distances."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components |= dict.fromkeys(component, min(component))
    return components


def compute_expected_groups(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    components = group_fingerprints_pairwise(
        fingerprint for _, fingerprint in doc_fingerprints
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_corpus_rows():
    original = generate_text(1, 400)
    near_duplicates = [(n, f"{original} {generate_text(n, n % 7)}") for n in range(30)]
    return [
        *near_duplicates,
        (40, original.upper()),
        (41, "a b"),
        *make_edge_case_docs(),
    ]


@pytest.mark.parametrize(
    "max_distance, shard_size", [(3, 4096), (3, 24), (0, 4096), (6, 4096)]
)
def test_connected_components_match_brute_force(spark, max_distance, shard_size):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(60):
        fingerprints.add(fingerprint := rng.getrandbits(64))
        for _ in range(4):
            flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
            fingerprints.add(
                fingerprint := fingerprint ^ sum(1 << bit for bit in flipped_bits)
            )
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        cluster_center ^ sum(1 << bit for bit in rng.sample(range(24, 64), 4))
        for _ in range(150)
    }
    signed_fingerprints = [
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    ]
    components_df = find_fingerprint_components(
        frame(spark, zip(signed_fingerprints), "fingerprint BIGINT"),
        max_distance,
        shard_size,
    )
    assert to_multiset(components_df) == to_multiset(
        item
        for item in group_fingerprints_pairwise(
            signed_fingerprints, max_distance
        ).items()
        if item[0] != item[1]
    )


def test_groups_match_brute_force(spark, large_input_plans):
    grouped_rows = collect_and_check(
        group_near_duplicates(create_documents_df(spark, make_corpus_rows()))
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_groups(make_corpus_rows())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_rows = collect_and_check(
        drop_near_duplicates(create_documents_df(spark, make_corpus_rows()))
    )
    expected = compute_expected_groups(make_corpus_rows())
    components = group_fingerprints_pairwise(
        fingerprint for _, fingerprint, _ in expected
    )
    assert to_multiset(
        (components[compute_reference_simhash(row.text)], row.doc_id)
        for row in deduplicated_rows
    ) == to_multiset(
        {
            (components[fingerprint], min_doc_id)
            for _, fingerprint, min_doc_id in expected
        }
    )


def test_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_report_on_sample_data(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_tables, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in compute_expected_groups(rows)
    ]
    assert to_multiset(near_duplicate_groups(spark, sample_tables)) == to_multiset(
        expected
    )
