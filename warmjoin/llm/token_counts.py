"""Token counting with a persistent cache, to avoid re-encoding a text with the same tokenizer."""

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from warmjoin.llm.columns import text_or_empty
from warmjoin.llm.rows import annotate, row_key, checkpoint_and_release
from warmjoin.sources.store import Log

CACHE_SCHEMA = "tokenizer_digest STRING, content_digest BINARY, n_tokens BIGINT"

_WORD_BREAK = re.compile(r" (?<=\S )")
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_BATCH = 10_000


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a word and the space that follows it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _make_huggingface_counter(model: bytes) -> Callable[[str], int]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache: dict[str, int] = {}

    def count_batch(texts: list[str]) -> Iterator[int]:
        return map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def count_full_text(text: str) -> int:
        return next(count_batch([text]))

    def count_by_word(text: str) -> int:
        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        first_word, *words = _WORD_BREAK.split(text)
        uncached_words = list(set(words).difference(word_cache))
        for start in range(0, len(uncached_words), _WORDS_PER_BATCH):
            batch = uncached_words[start : start + _WORDS_PER_BATCH]
            word_cache.update(zip(batch, count_batch([" " + word for word in batch])))
        return count_full_text(first_word) + sum(map(word_cache.__getitem__, words))

    return count_by_word if _respects_word_boundaries(tokenizer) else count_full_text


def _make_sentencepiece_counter(model: bytes) -> Callable[[str], int]:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda text: len(processor.encode(text))


# Maps each file extension to its tokenizer library and counter factory.
_FORMATS = {
    ".json": ("tokenizers", _make_huggingface_counter),
    ".model": ("sentencepiece", _make_sentencepiece_counter),
}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    *,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, without adding special tokens or padding.

    ``tokenizer_file`` is a ``.json`` or ``.model`` file on the driver. ``cache_dir`` holds a log of
    counts keyed by two SHA-256 digests: one of that file and its library version, and one of the
    normalized text. Only distinct uncached texts are encoded, and their counts are appended to the
    log. Concurrent runs may append the same count, which is harmless.

    Normalization replaces null with an empty string and repairs invalid UTF-8. If given, ``normalize``
    is applied next and its result is counted. Empty texts have zero tokens, texts are never truncated,
    IDs are ignored, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    if path.suffix not in _FORMATS:
        raise ValueError(
            f"a tokenizer file must end in one of {sorted(_FORMATS)}: {path}"
        )
    library, make_counter = _FORMATS[path.suffix]
    model = spark.sparkContext.broadcast(path.read_bytes())
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model.value
    ).hexdigest()

    @F.arrow_udf("long")
    def count_text_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_counter(model.value)
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    content = F.make_valid_utf8(text_or_empty())
    content = F.coalesce(normalize(content), F.lit("")) if normalize else content
    digest = F.unhex(F.sha2(content, 256))
    cache = Log(spark, cache_dir, CACHE_SCHEMA)
    cached_counts = cache.read().filter(F.col("tokenizer_digest") == tokenizer_digest)
    cached_counts = cached_counts.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )

    # Join only digests against the cache, so a warm cache shuffles text for just the few misses.
    digests = docs.groupBy(digest.alias("content_digest")).agg(
        F.min(row_key()).alias("key")
    )
    lookup_results = checkpoint_and_release(
        digests.join(cached_counts, "content_digest", "left")
    )
    counts = lookup_results.filter(F.col("n_tokens").isNotNull()).select(
        "content_digest", "n_tokens"
    )
    cache_misses = lookup_results.filter(F.col("n_tokens").isNull())
    if not cache_misses.isEmpty():
        texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
        new_counts = texts.join(cache_misses, "key", "left_semi").select(
            F.lit(tokenizer_digest).alias("tokenizer_digest"),
            digest.alias("content_digest"),
            count_text_tokens(content).alias("n_tokens"),
        )
        counts = counts.union(
            cache.append(
                checkpoint_and_release(new_counts), cache.next_number()
            ).select(counts.columns)
        )
    counts = counts.withColumnRenamed("content_digest", "key")
    return annotate(
        docs,
        counts,
        lambda annotation: {"n_tokens": annotation["n_tokens"]},
        key=digest,
    )
