"""Quality filters with thresholds calibrated to bound the false rejection rate.

All rules are relaxed together over a fixed grid of threshold levels. The grid does not depend on
the labelled documents, so all of them serve as a holdout set for testing each level per stratum.
See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.llm.columns import (
    bind,
    index_range,
    drop_first,
    text_or_empty,
    split_words,
)
from warmjoin.llm.rows import (
    annotate,
    group_key,
    row_key,
    pack_input_row,
    checkpoint_and_release,
)
from warmjoin.operators.skew import join_by_key

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
LOOSEST_LEVEL = 10

_TERMS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``signal / per`` ratio crosses a threshold between ``strict`` and ``loose``."""

    name: str
    signal: str
    per: str
    strict: float
    loose: float

    def rungs_failed(self) -> Column:
        """Return how many threshold levels, starting from the strictest, a row fails under this rule."""
        ratio = F.try_divide(self.signal, self.per)
        return F.ceil(
            LOOSEST_LEVEL * (ratio - self.strict) / (self.loose - self.strict)
        )

    def cutoff(self, level: Column) -> Column:
        """Return the threshold at the given level."""
        return self.strict + level * (self.loose - self.strict) / LOOSEST_LEVEL


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", strict=0.1, loose=1.0),
    QualityRule("long_words", "word_chars", "n_words", strict=10.0, loose=30.0),
    QualityRule("short_words", "word_chars", "n_words", strict=3.0, loose=1.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", strict=0.4, loose=0.9),
    QualityRule("stutter", "n_stutters", "n_words", strict=0.2, loose=0.7),
    QualityRule("capitals", "n_capitals", "word_chars", strict=0.3, loose=0.8),
    QualityRule("digits", "n_digits", "word_chars", strict=0.3, loose=0.8),
)


def _may_have_repeats(words: Column) -> Column:
    """Check for duplicate n-gram hashes, a prefilter that lets most texts skip the exact count."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for stride in (1, 2, 4):
        hashes = bind(
            hashes,
            lambda h: F.zip_with(
                h, drop_first(h, stride), lambda a, b: F.xxhash64(a, b)
            ),
        )
    return F.size(F.array_distinct(hashes)) < F.size(words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            drop_first(starts, 1),
            lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), build_ngram)
    )
    return F.when(
        _may_have_repeats(words),
        bind(bind(ngrams, find_duplicate_starts), count_covered),
    ).otherwise(0)


def compute_text_signals(text: Column) -> Column:
    """Compute the counts used by the quality rules as a struct of longs. Blank lines are ignored."""

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, P(X <= ``successes``), by summing terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_chunk(acc: Column, chunk: Column) -> Column:
        start = chunk.cast("long") * _TERMS_PER_CHUNK + 1
        return F.aggregate(
            F.sequence(start, F.least(successes, start + _TERMS_PER_CHUNK - 1)),
            acc,
            add_term,
        )

    log_p0 = trials * F.log1p(F.lit(-probability))
    chunks = index_range(F.ceil(successes / _TERMS_PER_CHUNK).cast("int"))
    return F.exp(
        F.aggregate(
            chunks, F.struct(log_p0.alias("term"), log_p0.alias("total")), add_chunk
        )["total"]
    )


def calibrate_threshold_levels(
    holdout_df: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select the strictest level per ``stratum`` that passes the false rejection rate test.

    The level is returned as ``rung``, which is null if no level passes. ``holdout_df`` has the
    ``stratum`` and ``rungs_failed`` of each holdout document labelled good. The significance level
    is Bonferroni-corrected across strata. Threshold levels need no further correction: they are
    nested, so testing them from loose to strict is a fixed-sequence procedure.
    """
    rejected_counts = F.array(
        *(
            F.count_if(F.col("rungs_failed") > level)
            for level in range(LOOSEST_LEVEL + 1)
        )
    )
    counts_df = checkpoint_and_release(
        holdout_df.groupBy("stratum").agg(
            F.count("*").alias("n_good"), rejected_counts.alias("rejected")
        )
    )
    significance = (1 - confidence) / max(counts_df.count(), 1)
    is_significant = F.transform(
        "rejected",
        lambda count: binomial_cdf(count, F.col("n_good"), max_false_rejection)
        <= significance,
    )
    return counts_df.select(
        "stratum",
        (F.nullif(F.array_position(is_significant, True), F.lit(0)) - 1).alias("rung"),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the :func:`compute_text_signals` counts, ``base_failed``, the applied ``cutoffs`` and ``kept``.

    A text fails the base filter if it has fewer than 20 words, or if more than 30% of its words are
    in repeated 8-grams. The remaining texts are checked against ``rules``. With the given
    ``confidence``, simultaneously across all strata, the rules reject at most a fraction
    ``max_false_rejection`` of the good documents that pass the base filter. Good documents have
    ``quality = 1`` in ``labels`` (``doc_id``, ``quality``); duplicate texts count as one example.

    A stratum with too few labels to calibrate gets null cutoffs, and the rules reject nothing in
    it. Null is a separate stratum, null labels and IDs are excluded from calibration, and a null
    text is treated as empty and fails the base filter. A ratio equal to its threshold passes.
    Duplicate rows get the same result, and long texts are not truncated. Empty input returns an
    empty DataFrame.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "max_false_rejection and confidence must lie strictly between 0 and 1"
        )
    signals_df = checkpoint_and_release(
        docs.select(
            row_key().alias("key"),
            "doc_id",
            F.xxhash64("text").alias("digest"),
            group_key(*strata).alias("stratum"),
            compute_text_signals(text_or_empty()).alias("signals"),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored_df = signals_df.select(
        "key", "doc_id", "digest", "stratum", "signals.*"
    ).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "rungs_failed": F.array_max(
                F.array(F.lit(0), *(rule.rungs_failed() for rule in rules))
            ),
        }
    )
    good_docs_df = scored_df.filter(~F.col("base_failed")).join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    holdout_df = good_docs_df.select("stratum", "digest", "rungs_failed").distinct()
    levels_df = checkpoint_and_release(
        calibrate_threshold_levels(holdout_df, max_false_rejection, confidence)
    )
    results_df = (
        join_by_key(scored_df, levels_df, "stratum")
        .withColumn("key", F.concat("key", "stratum"))
        .distinct()
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        cutoffs = F.struct(
            *(rule.cutoff(result["rung"]).alias(rule.name) for rule in rules)
        )
        passes_rules = F.coalesce(result["rungs_failed"] <= result["rung"], F.lit(True))
        return {
            **{
                name: result[name]
                for name in (
                    *signals_df.schema["signals"].dataType.names,
                    "base_failed",
                )
            },
            "cutoffs": F.when(result["rung"].isNotNull(), cutoffs),
            "kept": ~result["base_failed"] & passes_rules,
        }

    return annotate(
        docs,
        checkpoint_and_release(results_df),
        build_output_columns,
        key=F.concat(row_key(), group_key(*strata)),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, *, strata: Sequence[str] = ("lang",), **options
) -> DataFrame:
    """Drop the rows rejected by :func:`evaluate_quality`, preserving the input columns."""
    packed_df, row_col = pack_input_row(docs, *strata)
    return (
        evaluate_quality(packed_df, labels, strata=strata, **options)
        .filter("kept")
        .select(f"{row_col}.*")
    )
