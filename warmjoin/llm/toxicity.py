"""Lexicon-based toxicity scoring that fuzzy-matches misspellings and down-weights quoted terms."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from os.path import commonprefix
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmjoin.llm.columns import bind, text_or_empty
from warmjoin.llm.fuzzy import FuzzyMatcher
from warmjoin.llm.rows import checkpoint_and_release, expand_struct

# Words may be obfuscated by replacing letters with digits and symbols.
_WORD_PATTERN = re.compile(r"\w+(?:[*@$]+\w+)*")
_QUOTATION_PATTERN = re.compile(
    r"""["“„«][^"“”„«»\n]{1,300}["”“»]|(?<!\w)'[^'\n]{1,300}'(?!\w)|^>.*""",
    re.MULTILINE,
)

# Words that signal reported speech or the mention of a word, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word term slur insult "
    "sagte schrieb nannte zitat wort beleidigung dit écrit traité mot insulte "
    "dijo escribió llamó palabra insulto".split()
)
# Words that address someone directly, in the same languages.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

CONTEXT_WORDS = 4

# Multipliers on a term's weight: per edit, inside a quotation, and near a reporting word.
_PER_EDIT, _QUOTED, _REPORTED = 0.75, 0.4, 0.5
_MIN_PRECISION = 0.5
_MIN_TOXIC_EXAMPLES = 2
_MAX_OCCURRENCES_PER_WORD = 2
# Non-toxic pseudo-count added to every word, so well-supported words outrank rare ones with perfect precision.
_EDIT_PENALTY = 4
# Maximum candidate terms per example, and the minimum fraction of its top score that each must reach.
_NOMINATIONS, _RUNNER_UP = 3, 0.8
# Number of trailing letters of a term that an inflection may change.
_SUFFIX_LENGTH = 2


def _get_variant_group(word: str, distance: int, term: str) -> tuple[int, str]:
    """Return a variant's grouping key: its stem if it is an inflection, otherwise its edit distance and term."""
    stem = commonprefix([word, term])
    return (0, stem) if len(stem) >= len(term) - _SUFFIX_LENGTH else (distance, term)


@dataclass(frozen=True)
class Lexicon:
    """Lower-case ``terms``, each mapped to the probability that a text containing it is toxic.

    By default, a spelling variant gets its term's weight, discounted per edit. Learned weights override
    this: ``spellings`` holds those of variants seen in training (0 for harmless ones), and
    ``neighbourhoods`` holds the group weights used for unseen variants. ``lone_trust`` scales a text's
    strongest match, so values below 1 discount a match that no other match supports.
    """

    terms: Mapping[str, float]
    spellings: Mapping[str, float] = field(default_factory=dict)
    neighbourhoods: Mapping[tuple[int, str], float] = field(default_factory=dict)
    lone_trust: float = 1.0

    def weight(self, word: str, distance: int, term: str) -> float:
        """Return the weight of ``word``, given its edit distance from ``term``."""
        default_weight = self.terms[term] * _PER_EDIT**distance
        if distance:
            default_weight = self.neighbourhoods.get(
                _get_variant_group(word, distance, term), default_weight
            )
        return self.spellings.get(word, default_weight)


def _readable_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return one ``example`` per distinct sampled ``text``, with its ``toxic`` label and distinct ``words``."""

    @F.arrow_udf("array<string>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_lists = (
            list(set(_WORD_PATTERN.findall(text.as_py().lower()))) for text in texts
        )
        return pa.concat_arrays(
            [pa.array([words], pa.list_(pa.string())) for words in word_lists]
        )

    valid_labels = labels.select("doc_id", "toxic").dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = texts.groupBy(F.xxhash64("text").alias("example")).agg(
        (F.max("toxic") == 1).alias("toxic"), F.first("text").alias("text")
    )
    return examples.withColumn("words", extract_distinct_words(_readable_text()))


def _find_spelling_variants(counts: DataFrame, terms: list[str]) -> DataFrame:
    """Return the rows of ``counts`` whose ``word`` is a misspelling of a term, adding ``distance`` and ``term``."""

    @F.arrow_udf("distance int, term string")
    def find_closest_term(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = FuzzyMatcher(terms)
        result_type = pa.struct([("distance", pa.int32()), ("term", pa.string())])
        for words in batches:
            yield pa.array(
                [matcher.closest(word) or (0, "") for word in words.to_pylist()],
                result_type,
            )

    matched_df = counts.select("*", F.inline(F.array(find_closest_term("word"))))
    return matched_df.filter("distance > 0")


def _compute_context_weights(
    text: str, weights: Mapping[str, float], window: int
) -> list[float]:
    """Return the highest context-adjusted weights of each matched word, in ascending order."""
    quote_mask = bytearray(len(text))
    for quotation in _QUOTATION_PATTERN.finditer(text):
        quote_mask[quotation.start() : quotation.end()] = b"\1" * len(quotation[0])
    words = _WORD_PATTERN.findall(text)
    occurrence_weights = {word: [] for word in weights}
    for i, match in enumerate(_WORD_PATTERN.finditer(text)):
        if weight := weights.get(match[0]):
            context = words[max(0, i - window) : i + window + 1]
            is_quoted = quote_mask[match.start()]
            is_reported = not REPORTING_WORDS.isdisjoint(context)
            if is_quoted or is_reported:
                weight *= (_QUOTED if is_quoted else 1) * (
                    _REPORTED if is_reported else 1
                )
            elif not SECOND_PERSON_WORDS.isdisjoint(context):
                weight = 1 - (1 - weight) ** 2
            occurrence_weights[match[0]].append(weight)
    return sorted(
        weight
        for word_weights in occurrence_weights.values()
        for weight in sorted(word_weights)[-_MAX_OCCURRENCES_PER_WORD:]
    )


def _compute_match_scores(lexicon: Lexicon, window: int) -> Column:
    """Return a struct of the ``strongest`` match weight, the combined weight of the ``rest``, and the ``matches``."""
    result_type = pa.struct(
        [
            ("strongest", pa.float64()),
            ("rest", pa.float64()),
            ("matches", pa.list_(pa.string())),
        ]
    )

    def score_text(text: str, matcher: FuzzyMatcher) -> tuple[float, float, list[str]]:
        matches = matcher.matches(_WORD_PATTERN.findall(text))
        weights = {
            word: weight
            for word, match in matches.items()
            if (weight := lexicon.weight(word, *match))
        }
        *other_weights, max_weight = (
            _compute_context_weights(text, weights, window) if weights else [0.0]
        )
        return (
            max_weight,
            1.0 - math.prod(1 - weight for weight in other_weights),
            sorted(weights),
        )

    @F.arrow_udf("strongest double, rest double, matches array<string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = FuzzyMatcher(lexicon.terms)
        for texts in batches:
            yield pa.array(
                [score_text(text.as_py().lower(), matcher) for text in texts],
                result_type,
            )

    return score_batches(_readable_text())


def _select_lexicon_terms(words: DataFrame, counts: DataFrame) -> Lexicon:
    precision = F.col("n_toxic") / (F.col("n") + 1)
    candidates = counts.filter(
        (F.col("n_toxic") >= _MIN_TOXIC_EXAMPLES) & (precision >= _MIN_PRECISION)
    )
    score = F.col("n_toxic") / (F.col("n") + _EDIT_PENALTY)
    rank_window = Window.partitionBy("example").orderBy(score.desc(), "word")
    rank_cols = {
        "place": F.row_number().over(rank_window),
        "best": F.max(score).over(rank_window),
    }
    ranked_df = (
        words.filter("toxic")
        .join(checkpoint_and_release(candidates), "word")
        .withColumns(rank_cols)
    )
    selected_df = ranked_df.filter(
        (F.col("place") <= _NOMINATIONS) & (score >= _RUNNER_UP * F.col("best"))
    )
    return Lexicon(dict(selected_df.select("word", precision).distinct().collect()))


def _fit_variant_weights(base_lexicon: Lexicon, counts: DataFrame) -> Lexicon:
    """Weight each spelling variant by its toxic rate, smoothed with one pseudo-count at its group's mean."""
    variants = sorted(
        _find_spelling_variants(counts, list(base_lexicon.terms)).collect()
    )
    group_rates = {}
    for word, n_toxic, n, *match in variants:
        group_rates.setdefault(
            _get_variant_group(word, *match), [base_lexicon.weight(word, *match)]
        ).append(n_toxic / n)
    group_means = {group: fmean(rates) for group, rates in group_rates.items()}
    variant_weights = {
        word: (n_toxic + group_means[_get_variant_group(word, *match)]) / (n + 1)
        for word, n_toxic, n, *match in variants
    }

    def apply_threshold(weights: dict) -> dict:
        return {
            key: weight if weight >= _MIN_PRECISION else 0.0
            for key, weight in weights.items()
        }

    return Lexicon(
        base_lexicon.terms,
        apply_threshold(variant_weights),
        apply_threshold(group_means),
    )


def _fit_single_match_weight(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit ``lone_trust`` by least squares, as scores are linear in it. One pseudo-count shrinks it towards 1."""
    feature = F.col("strongest") * (1 - F.col("rest"))
    residual = F.col("toxic").cast("int") - F.col("rest")
    scored_df = expand_struct(examples, _compute_match_scores(lexicon, CONTEXT_WORDS))
    (coefficient,) = scored_df.agg(
        (F.sum(feature * residual) + 1) / (F.sum(feature * feature) + 1)
    ).first()
    return (
        lexicon
        if coefficient is None
        else replace(lexicon, lone_trust=round(min(max(coefficient, 0.0), 1.0), 3))
    )


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> Lexicon:
    """Learn a lexicon from at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Each toxic example contributes only its few most predictive words. This excludes rare words that
    merely co-occur with insults, even if the text has thousands of near-duplicates, and bounds the
    lexicon size by the example count. Spelling variants are then weighted by their own toxic rates.
    Finally, the scaling factor for a single match is fitted on the examples.

    Rows with a null label or ID are ignored. Duplicate texts form one example, which is toxic if any
    copy is. The lexicon is empty if there are no toxic examples.
    """
    examples = checkpoint_and_release(
        _build_training_examples(docs, labels, max_examples)
    )
    words = examples.select("example", "toxic", F.explode("words").alias("word"))
    counts = checkpoint_and_release(
        words.groupBy("word").agg(
            F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n")
        )
    )
    return _fit_single_match_weight(
        _fit_variant_weights(_select_lexicon_terms(words, counts), counts), examples
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, *, context_words: int = CONTEXT_WORDS
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``matches``, the lower-cased words that contributed to it.

    Up to two occurrences of each matched word count as independent evidence. An occurrence is
    down-weighted inside a quotation or if a reporting word is within ``context_words`` on either side.
    Otherwise, it is up-weighted if that window contains a second-person word.

    Scores depend only on the text, which is read in full. Null and empty texts score 0, as do all texts
    if the lexicon is empty. Duplicate rows get the same score, and empty input returns an empty DataFrame.
    """

    def combine_scores(match_scores: Column) -> Column:
        score = 1 - (1 - lexicon.lone_trust * match_scores["strongest"]) * (
            1 - match_scores["rest"]
        )
        return F.struct(score.alias("score"), match_scores["matches"].alias("matches"))

    return expand_struct(
        docs, bind(_compute_match_scores(lexicon, context_words), combine_scores)
    )
