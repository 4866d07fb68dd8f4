"""Test connected components and nearest-spelling search against brute-force implementations."""

import random

import pytest

from tests.support import to_multiset, frame
from warmjoin.operators.components import connected_components
from warmjoin.operators.spelling import MAX_DISTANCE, find_nearest_spelling


def compute_expected_components(edges) -> dict[int, int]:
    groups = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 160)]
    random_edges = [
        (rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(60)
    ]
    edges = [*zip(path, path[1:]), *star_edges, *star_edges, *random_edges, (500, 500)]
    roots_df = connected_components(frame(spark, edges, "a INT, b INT"))
    assert to_multiset(roots_df) == to_multiset(
        compute_expected_components(edges).items()
    )


@pytest.mark.parametrize(
    "crowd_factor", [1e9, 0.3, 0.0], ids=["comparing", "mixed", "patterns"]
)
def test_nearest_spelling_matches_brute_force(spark, crowd_factor):
    rng = random.Random(5)

    def generate_text(length):
        return "".join(rng.choices("ab📍 ", k=length))

    def generate_rows(count):
        return sorted(
            {(rng.choice("12"), generate_text(rng.randrange(9))) for _ in range(count)}
        )

    known = generate_rows(150)
    unknown = generate_rows(250)
    expected = []
    for block, text in unknown:
        distance, nearest = min(
            (edit_distance(text, other), other) for key, other in known if key == block
        )
        if distance <= MAX_DISTANCE:
            expected.append((block, text, nearest, distance))

    input_dfs = [
        frame(spark, rows, "block STRING, text STRING") for rows in (unknown, known)
    ]
    assert to_multiset(find_nearest_spelling(*input_dfs, crowd_factor)) == to_multiset(
        expected
    )
