"""A Bloom filter stored as a DataFrame, so it can be built and probed at any scale.

Each key sets a few bits within a single 64-bit word. With 16 bits per key, the false positive rate
is about 0.5%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.skew import fetch

BITS_PER_KEY = 16
_BITS_SET_PER_KEY = 6
_WORDS_PER_BLOCK = 8
_WORD_BITS = 64


def _bloom_position(key: str, num_blocks: int) -> dict[str, Column]:
    """Hash a key to a block index, a word index within that block and a bitmask within that word."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in positions
    )
    return {
        "block": F.pmod(F.xxhash64(F.lit("block"), key), F.lit(num_blocks)),
        "word": F.pmod(F.xxhash64(F.lit("word"), key), F.lit(_WORDS_PER_BLOCK)).cast(
            "int"
        ),
        "mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }


def build_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from distinct keys, as rows of ``block``, ``words`` and the total ``blocks``."""
    num_blocks = max(
        1, math.ceil(keys.count() * BITS_PER_KEY / (_WORD_BITS * _WORDS_PER_BLOCK))
    )
    word_aggs = [
        F.bit_or(F.when(F.col("word") == word_index, F.col("mask")).otherwise(0))
        for word_index in range(_WORDS_PER_BLOCK)
    ]
    hashed_keys = keys.select(key).withColumns(_bloom_position(key, num_blocks))
    bloom_filter = hashed_keys.groupBy("block").agg(F.array(*word_aggs).alias("words"))
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def might_contain(
    keys: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col`` to distinct keys.

    False positives are possible, but false negatives are not.
    """
    first_block = bloom_filter.select("blocks").first()
    hashed_keys = keys.withColumns(
        _bloom_position(key, first_block["blocks"] if first_block else 1)
    )
    probed = fetch(hashed_keys, bloom_filter.select("block", "words"), "block")
    maybe_present = (
        F.get("words", F.col("word"))
        .bitwiseAND(F.col("mask"))
        .eqNullSafe(F.col("mask"))
    )
    return probed.select(*keys.columns, maybe_present.alias(output_col))
