"""Mix data sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.llm.columns import bind, prefix_scan
from warmjoin.llm.rows import group_key, get_unused_column_name, checkpoint_and_release
from warmjoin.operators.sizes import input_bytes
from warmjoin.operators.skew import join_by_key
from warmjoin.session import shuffle_partitions

# Beyond this many standard deviations, the tail probability is below the resolution of a 53-bit draw.
_TAIL_DEVIATIONS = 12
_COPIES_PER_BATCH = 32
_BYTES_PER_TASK = 16 * 2**20
_ADDED_COLUMNS = ("rate", "copy", "shuffle_key")


def _deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def build_poisson_cdf(rate: Column) -> Column:
    """Build a truncated Poisson ``cdf`` table for a positive ``rate``, starting at count ``lowest``."""
    margin = _TAIL_DEVIATIONS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - margin), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count, F.ceil(rate + margin)),
        lambda count: F.when(count > min_count, F.log(rate / count)).otherwise(0.0),
    )
    cumulative_mass = prefix_scan(
        F.transform(prefix_scan(log_ratios), lambda log_mass: F.exp(log_mass))
    )
    cdf = bind(
        cumulative_mass,
        lambda totals: F.transform(totals, lambda x: x / F.element_at(totals, -1)),
    )
    return F.struct(min_count.alias("lowest"), cdf.alias("cdf"))


def invert_poisson(cdf_table: Column, uniform_draw: Column) -> Column:
    """Return the smallest count whose CDF in a :func:`build_poisson_cdf` table exceeds the draw."""
    return cdf_table["lowest"] + F.size(
        F.filter(cdf_table["cdf"], lambda p: p <= uniform_draw)
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size`` in characters, target ``share`` and sampling ``rate`` of each ``source``.

    See :func:`mix_sources` for the parameters.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    sizes_df = checkpoint_and_release(
        docs.groupBy("source").agg(
            F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
        )
    )
    if weights is None:
        weight = F.pow("size", smoothing)
    else:
        weight = F.when(F.lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(source), float(value))
        weight = weight.otherwise(0.0)
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    return sizes_df.withColumns(
        {"share": share, "rate": share * epochs * (total_size or 0) / F.col("size")}
    )


def _replicate_and_shuffle(
    docs: DataFrame, seed_and_count: Column, num_partitions: int, is_skewed: bool
) -> DataFrame:
    """Replicate each row according to its [seed, count] array, then shuffle all copies randomly."""
    seed, count = seed_and_count[0], seed_and_count[1]
    batches_df = docs.filter(count > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_BATCH)))
    )
    if is_skewed:
        # Repartition so the few tasks reading a small, heavily upsampled source don't write every copy.
        batches_df = batches_df.repartition(num_partitions, seed, "copy")
    batch_start = F.col("copy")
    replicated_df = batches_df.withColumn(
        "copy",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + _COPIES_PER_BATCH, count) - 1)
        ),
    )
    # Uniform keys spread evenly over equal-width partitions, so the global sort needs no sampling pass.
    return (
        replicated_df.withColumn("shuffle_key", _deterministic_uniform(seed, "copy"))
        .repartitionById(
            num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so each ``source`` reaches its target share of characters.

    ``weights`` are normalized over the sources present, and sources without a weight are dropped.
    If ``weights`` is None, each source is weighted by its size raised to the power ``smoothing``.
    The output is approximately ``epochs`` times the size of the input.

    Each document's copy count is Poisson-distributed with its source's ``rate`` as the mean, and
    ``copy`` is the zero-based copy index. Rows are sorted by a uniformly distributed ``shuffle_key``.
    Counts and order are determined by the seed, IDs and texts, independent of partitioning.

    A null source is a separate source, keyed by None in ``weights``. Null and empty texts count as
    one character. Duplicate rows get identical draws, so their copies share shuffle keys. Empty
    input returns an empty DataFrame.
    """
    rates_df = compute_sampling_rates(
        docs, weights, smoothing=smoothing, epochs=epochs
    ).filter("rate > 0")
    join_key = group_key("source").alias("key")
    cdf_tables_df = checkpoint_and_release(
        rates_df.select(
            join_key, "rate", build_poisson_cdf(F.col("rate")).alias("table")
        )
    )
    seeded_df = docs.select(
        join_key,
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("seed"),
        F.struct("*").alias("doc"),
    )
    seed_and_count = F.array(
        "seed", invert_poisson(F.col("table"), _deterministic_uniform("seed"))
    ).alias(temp_col := get_unused_column_name(docs))
    passthrough_cols = (
        F.col("doc")[column].alias(column)
        for column in docs.columns
        if column.lower() not in _ADDED_COLUMNS
    )
    sampled_df = join_by_key(seeded_df, cdf_tables_df, "key", "inner").select(
        "doc", "rate", seed_and_count
    )
    sampled_df = sampled_df.select(*passthrough_cols, "rate", temp_col)

    spark = docs.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(epochs * input_bytes(docs)) // _BYTES_PER_TASK,
    )
    is_skewed = not cdf_tables_df.filter(F.col("rate") > _COPIES_PER_BATCH).isEmpty()
    num_partitions = min(target_partitions, shuffle_partitions(spark))
    return _replicate_and_shuffle(
        sampled_df, F.col(temp_col), num_partitions, is_skewed
    ).drop(temp_col)
