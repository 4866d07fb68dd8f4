"""Detect benchmark contamination in documents, even when numbers, names and units were substituted."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmjoin.llm.columns import index_range, text_or_empty
from warmjoin.llm.rows import annotate, row_key, pack_input_row, checkpoint_and_release

NUMBER, NAME, UNIT = SLOTS = ("<number>", "<name>", "<unit>")

# Matches a sequence of letters or a number with its separators. Everything else is a delimiter.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"

# English words for numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand "
    "million billion dozen"
).split()
# Units of length, mass, volume, time and currency, split by whether they pluralize with "s".
_COUNTABLE_UNITS = (
    "millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ton ounce pound "
    "milliliter liter litre cup pint gallon second minute hour day week month year cent dollar euro degree"
).split()
_OTHER_UNITS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l mph usd eur percent".split()
UNIT_WORDS = (
    *_COUNTABLE_UNITS,
    *(unit + "s" for unit in _COUNTABLE_UNITS),
    *_OTHER_UNITS,
)
# English words that often start a sentence, so capitalization does not indicate a name.
SENTENCE_OPENERS = (
    "an and as at by each every for from he her his how if in is it of on she the then there they this to "
    "we what when where which who why with"
).split()


def to_template(tokens: Column) -> Column:
    """Lowercase tokens and replace numbers, units and names (mixed-case words) with typed placeholders."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        is_name = (
            (token != lowercased)
            & ~lowercased.isin(SENTENCE_OPENERS)
            & (token != F.upper(token))
        )
        return (
            F.when((token < "A") | lowercased.isin(NUMBER_WORDS), NUMBER)
            .when(lowercased.isin(*UNIT_WORDS), UNIT)
            .when(is_name, NAME)
            .otherwise(lowercased)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def _explode_windows(df: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into one row per sliding token window.

    Each row has the window's ``start`` offset, its template (``shape``) and the full text's tokens.
    """
    tokenized_df = df.withColumn(
        "tokens", F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return (
        tokenized_df.withColumn("template", to_template(F.col("tokens")))
        .withColumn("start", F.explode(index_range(F.size("tokens") - window + 1)))
        .withColumn("shape", F.slice("template", F.col("start") + 1, window))
        .withColumn(
            "hash",
            F.xxhash64(*(F.col("template")[F.col("start") + i] for i in range(window))),
        )
    )


def _build_slot_constraints(window: int) -> Column:
    """Build an equality constraint for each slot in a window whose value occurs earlier in the text.

    Each constraint holds the slot's offset (``at``), the offset of the value's first occurrence
    (``first``) and the template token after that occurrence (``follower``).
    """
    tokens = F.col("tokens")
    template = F.col("template")
    start = F.col("start")

    def build_constraint(i: Column) -> Column:
        first = (F.array_position(tokens, tokens[start + i]) - 1).cast("int")
        is_repeated_slot = template[start + i].isin(*SLOTS) & (first < start + i)
        fields = (
            i.alias("at"),
            (first - start).alias("first"),
            F.get(template, first + 1).alias("follower"),
        )
        return F.when(is_repeated_slot, F.struct(*fields))

    return F.filter(
        F.transform(index_range(F.lit(window)), build_constraint),
        lambda x: x.isNotNull(),
    )


def _violates_constraint(constraint: Column) -> Column:
    """Check whether a document contains both slots of an equality constraint with different values."""
    tokens = F.col("tokens")
    template = F.col("template")
    current = F.col("start") + constraint["at"]
    first = F.col("start") + constraint["first"]
    has_first = (F.get(template, first) == template[current]) & (
        F.get(template, first + 1) == constraint["follower"]
    )
    return F.coalesce(
        has_first & (F.lower(F.get(tokens, first)) != F.lower(tokens[current])),
        F.lit(False),
    )


def build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Build an index with one row per window template and one ``readings`` entry per constraint set.

    Each document window therefore joins to a single row, however many items share the template.
    Items are also indexed in lowercase and uppercase, where names cannot be told from other words.
    """
    case_variants = F.array("text", F.lower("text"), F.upper("text"))
    windows_df = _explode_windows(
        benchmark.select("item_id", F.explode(case_variants).alias("text")), window
    )
    num_slots = F.size(F.filter("shape", lambda token: token.isin(*SLOTS)))
    return (
        windows_df.filter(2 * num_slots <= window)
        .groupBy("hash", "shape", _build_slot_constraints(window).alias("ties"))
        .agg(
            F.min(F.size("tokens")).alias("item_tokens"),
            F.min("item_id").alias("item_id"),
        )
        .groupBy("hash", F.col("shape").alias("item_shape"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_tokens", "item_id", "ties"))
            ).alias("readings")
        )
    )


def _match_windows(docs: DataFrame, index_df: DataFrame, window: int) -> DataFrame:
    """Return the document windows that match an indexed template and satisfy its slot constraints."""
    windows_df = _explode_windows(docs.select(row_key().alias("key"), "text"), window)
    matches_df = windows_df.join(F.broadcast(index_df), "hash").filter(
        F.col("shape") == F.col("item_shape")
    )
    # Generators read the token array in place; an array function would copy it for every hit.
    candidates_df = matches_df.select(
        "key", "start", "tokens", "template", F.inline("readings")
    )
    constraints_df = candidates_df.withColumn(
        "tie", F.explode_outer("ties")
    ).withColumn("broken", _violates_constraint(F.col("tie")))
    item_cols = "item_tokens", "item_id"
    checked_df = constraints_df.groupBy("key", "start", "ties", *item_cols).agg(
        F.bool_or("broken").alias("broken")
    )
    valid_df = (
        checked_df.filter("NOT broken")
        .groupBy("key", "start")
        .agg(F.min(F.struct(*item_cols)).alias("item"))
    )
    return valid_df.select("key", "start", "item.*")


def _merge_hits_into_passages(
    hits_df: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Merge hits at most one window apart into passages, and drop passages that are too short."""
    window_spec = Window.partitionBy("key").orderBy("start")
    step = F.col("start") - F.lag("start").over(window_spec)
    steps_df = hits_df.withColumn("step", step)
    numbered_df = steps_df.withColumn(
        "passage", F.count_if(F.col("step") > 2 * window).over(window_spec)
    )
    passages_df = numbered_df.groupBy("key", "passage").agg(
        F.min("start").alias("start"),
        (F.max("start") + window).alias("end"),
        F.sum(F.least("step", F.lit(window))).alias("n_tokens"),
        F.mode("item_id", deterministic=True).alias("item_id"),
        F.min("item_tokens").alias("item_tokens"),
    )
    filtered_df = passages_df.filter(
        F.col("n_tokens") >= F.least("item_tokens", F.lit(min_tokens))
    )
    passage = F.struct("start", "end", "n_tokens", "item_id")
    return filtered_df.groupBy("key").agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    windows_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``passages`` that match ``benchmark`` (``item_id``, ``text``).

    Both inputs are normalized to lowercase templates without punctuation, with typed slots for
    numbers, names and units. A document window is a hit if it matches an item's window, at most
    half of its tokens are slots, and slots that share a value in the item also share one in the
    document. A passage is reported if its hits cover ``min_tokens`` tokens, or all of a shorter
    item. Each passage has ``start`` and ``end`` token offsets, the ``n_tokens`` covered, and the
    ``item_id`` with the most hits. If several items share a window and its slot constraints, the
    hit is attributed to the lowest ID.

    The corpus is never shuffled: benchmark windows are counted and broadcast, in multiple passes
    if there are more than ``windows_per_pass``.

    In either input, texts that are null, empty or shorter than one window never match. Null IDs
    and duplicate rows get no special handling, and long texts are not truncated. An empty
    benchmark flags no documents, and an empty corpus returns an empty DataFrame.
    """
    index_df = checkpoint_and_release(build_benchmark_index(benchmark, window))
    num_passes = max(1, math.ceil(index_df.count() / windows_per_pass))
    index_shards = (
        index_df.filter(F.pmod("hash", F.lit(num_passes)) == i)
        for i in range(num_passes)
    )
    hits_df = reduce(
        DataFrame.union,
        [
            checkpoint_and_release(_match_windows(docs, shard_df, window))
            for shard_df in index_shards
        ],
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "passages": F.coalesce(result["passages"], F.array()),
        }

    return annotate(
        docs,
        checkpoint_and_release(_merge_hits_into_passages(hits_df, window, min_tokens)),
        build_output_columns,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    packed_df, row_col = pack_input_row(docs)
    return (
        find_contamination(packed_df, benchmark, **options)
        .filter("NOT contaminated")
        .select(f"{row_col}.*")
    )
