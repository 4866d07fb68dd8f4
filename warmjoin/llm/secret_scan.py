"""Scan for credentials, using a trigram index to select candidate documents for each rule."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.llm.columns import (
    bind,
    extract_span_texts,
    complement_spans,
    merge_spans,
    prefix_scan,
    span,
    text_or_empty,
)
from warmjoin.llm.rows import annotate, row_key, pack_input_row, checkpoint_and_release
from warmjoin.llm.trigram_query import MATCH_ALL, Query, build_trigram_query

_MATCHES_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, as a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose capture ``group`` is shorter than
    ``min_length`` is filtered out after matching, so it still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus some publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"
    ),
    SecretRule("repository_token", r"\bgh[pos]_[A-Za-z0-9]{36,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
)


def build_trigram_index(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build (``trigram``, ``key``) postings for the given lowercase trigrams over the lowercased texts.

    Only the requested trigrams are indexed, because a full index would be larger than the corpus.
    """
    query_trigrams = F.lit(sorted(trigrams)).cast("array<string>")
    matched_trigrams = bind(
        F.lower(text_or_empty()),
        lambda text: F.filter(query_trigrams, lambda trigram: text.contains(trigram)),
    )
    return docs.select(row_key().alias("key"), "text").select(
        F.explode(matched_trigrams).alias("trigram"), "key"
    )


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return ``rules`` per ``key``: an array of the ids of the queries that its text satisfies.

    The posting lists of each alternative are intersected by counting: a document is in all of
    them if its number of distinct matched trigrams equals the alternative's trigram count.
    """
    terms = [
        F.struct(
            F.lit(trigram),
            F.lit(rule_id),
            F.lit(alternative_id),
            F.lit(len(alternative)),
        )
        for rule_id, query in queries.items()
        for alternative_id, alternative in enumerate(query)
        for trigram in alternative
    ]
    terms_array = F.array(*terms).cast(
        "array<struct<trigram: string, rule: int, alternative: int, needed: int>>"
    )
    query_terms = index.sparkSession.range(1, numPartitions=1).select(
        F.inline(terms_array)
    )
    return (
        index.join(F.broadcast(query_terms), "trigram")
        .groupBy("key", "rule", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .filter(F.col("held") == F.col("needed"))
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's matches, deriving offsets from the lengths of the matches and the gaps between them."""
    pattern = F.lit(rule.pattern)

    def compute_spans(parts: Column) -> Column:
        ends = prefix_scan(
            F.transform(
                parts, lambda part: F.length(part["before"]) + F.length(part["match"])
            )
        )
        matches = F.zip_with(
            parts,
            ends,
            lambda part, end: F.when(
                F.length(part["value"]) >= rule.min_length,
                F.struct(
                    end - F.length(part["match"]), F.lit(rule_id), end, F.lit(rule.kind)
                ),
            ),
        )
        return F.filter(matches, lambda match: match.isNotNull())

    parts = F.arrays_zip(
        F.split(text, rule.pattern),
        F.regexp_extract_all(text, pattern, 0),
        F.regexp_extract_all(text, pattern, rule.group),
    )
    named_parts = parts.cast(
        "array<struct<before: string, match: string, value: string>>"
    )
    return bind(named_parts, compute_spans).cast(_MATCHES_TYPE)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) matches sorted by start, then rule.

    Offsets are zero-based code points, with an exclusive end. Each rule runs only on its candidates
    from the index, or on every document if it has no required trigrams. Null and empty texts have
    no secrets, and long texts are never truncated. Duplicate rows and rows with null ids are
    scanned normally. Empty input produces empty output.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    trigrams = {
        trigram
        for query in indexed_queries.values()
        for alternative in query
        for trigram in alternative
    }
    index = checkpoint_and_release(build_trigram_index(docs, trigrams))

    def build_secrets_column(candidate: Column) -> dict[str, Column]:
        text = F.col("text")
        empty_matches = F.array().cast(_MATCHES_TYPE)
        matches = []
        for rule_id, rule in enumerate(rules):
            is_candidate = (
                F.array_contains(candidate["rules"], rule_id)
                if rule_id in indexed_queries
                else F.lit(True)
            )
            has_match = F.when(is_candidate, text.rlike(rule.pattern))
            matches.append(
                F.when(has_match, _find_rule_matches(text, rule, rule_id)).otherwise(
                    empty_matches
                )
            )
        sorted_matches = F.sort_array(F.concat(empty_matches, *matches))
        fields = ("kind", "start", "end")
        return {
            "secrets": F.transform(
                sorted_matches,
                lambda x: F.struct(*(x[name].alias(name) for name in fields)),
            )
        }

    return annotate(
        docs,
        checkpoint_and_release(find_candidates(index, indexed_queries)),
        build_secrets_column,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Merge the spans found by :func:`scan_secrets` and replace each with ``placeholder`` in ``text``.

    If ``length_column`` is given, it is updated to the new length for redacted rows. No rows are
    dropped, and rows without secrets, including those with null text, are unchanged.
    """
    inputs, row_column = pack_input_row(docs)
    text = F.col("text")
    redacted_text = F.col("masked")
    merged_spans = merge_spans(
        F.transform("secrets", lambda secret: span(secret["start"], secret["end"]))
    )

    def redact_spans(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            F.array_join(
                extract_span_texts(text, complement_spans(spans, F.length(text))),
                placeholder,
            ),
        )

    redacted_row = F.col(row_column).withField("text", redacted_text)
    if length_column:
        redacted_row = redacted_row.withField(
            length_column,
            F.length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    scanned = scan_secrets(inputs, rules).withColumn(
        "masked", bind(merged_spans, redact_spans)
    )
    result = F.when(redacted_text.isNull(), F.col(row_column)).otherwise(redacted_row)
    return scanned.select(result.alias(row_column)).select(f"{row_column}.*")
