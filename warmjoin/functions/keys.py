"""Build cache keys and provider query strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_SUFFIX = ",Germany"


def normalize_key(address: Column | str) -> Column:
    """Lowercase a key, and collapse and trim its ASCII whitespace."""
    return F.lower(F.trim(F.regexp_replace(address, r"[ \x09-\x0D]+", " ")))


def qualify_query(address: Column | str, suffix: str = COUNTRY_SUFFIX) -> Column:
    """Build the provider query by appending the country suffix to the raw address."""
    return F.concat(address, F.lit(suffix))


def unqualify_query(query: Column, suffix: str = COUNTRY_SUFFIX) -> Column:
    """Recover the address from a query by removing one trailing suffix, if present."""
    stripped = F.left(query, F.length(query) - len(suffix))
    return F.when(query.endswith(suffix), stripped).otherwise(query)


def compute_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return a shard ID that depends only on the key's hash, so it is stable across runs."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")
