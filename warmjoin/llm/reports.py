"""Jobs that apply one operator to a whole corpus and report on every document.

For operators that rewrite text, the report contains SHA-256 digests of the output, so that two runs
can be compared without storing another copy of the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.llm.chat import format_chats, extract_loss_texts, parse_turns
from warmjoin.llm.columns import text_or_empty
from warmjoin.llm.decontamination import find_contamination
from warmjoin.llm.mixing import mix_sources
from warmjoin.llm.quality import evaluate_quality
from warmjoin.llm.secret_scan import BASE_RULES, scan_secrets
from warmjoin.llm.simhash import group_near_duplicates
from warmjoin.llm.substring_dedup import remove_repeated_words
from warmjoin.llm.suffix_dedup import remove_repeated_bytes
from warmjoin.llm.tables import read_table
from warmjoin.llm.token_counts import count_tokens
from warmjoin.llm.toxicity import learn_lexicon, score_toxicity
from warmjoin.sources.scratch import scratch_folder


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a lexicon trained without the labels of the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~is_held_out)))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 13-word windows that occur in an earlier document."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched token count and matched benchmark items."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    token_count = F.aggregate(
        "passages.n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    item_ids = F.array_join(
        F.sort_array(F.array_distinct("passages.item_id")).cast("array<string>"), ","
    )
    return annotated.select(
        "doc_id",
        "contaminated",
        token_count.alias("n_matched_tokens"),
        item_ids.alias("items"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base signals and whether it passes the rules certified for its language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *signal_columns, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the token ``limit``.

    The tokenizer defaults to the byte-level BPE in ``$TOKENIZER_DIR``, and the cache to a new directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, tokenizer_file, cache_dir or scratch_folder(spark)
    )
    return token_counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _n_bytes(),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report digests of the recovered turns and loss text."""
    formatted = F.col("formatted")
    line_break = F.lit("\n")
    parsed = format_chats(turns).withColumns(
        {
            "turns": parse_turns(formatted),
            "learned": F.array_join(
                extract_loss_texts(formatted, F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], line_break, turn["text"], line_break),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "n_blocks",
    )
