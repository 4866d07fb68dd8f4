"""Helpers for building small test corpora. All generated text is synthetic."""

import hashlib
import random

import pyarrow.parquet as pq

from tests.support import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "rank",
    "start",
    "runs",
    "hash",
    "seed",
    "table",
    "root",
    "_spare0",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that different seeds share no passages."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices("bdfgklmnprstaeiou", k=6)) for _ in range(num_words)
    )


def make_edge_case_docs(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, very long and non-ASCII text, null and duplicate IDs, and a duplicate row."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        generate_text(901, 20_000),
        "Ärger 😀 \u00a0naïve\x0bİ\x00 " * 30,
    ]
    duplicate_row = (first_id + 50, generate_text(902, 90))
    duplicate_id_rows = [
        (first_id + 51, generate_text(seed, 40)) for seed in (903, 904)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(905, 40)),
        (None, None),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ]
    return frame(
        spark,
        padded_rows,
        ", ".join([DOCS_SCHEMA, *(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)]),
    )


def collect_and_check(result_df) -> list:
    """Collect an operator's output and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_sample_rows(sf_dir: str, table_name: str) -> list[dict]:
    """Read a sample table with PyArrow, without using Spark."""
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]
