"""Jobs that call the geocoding provider or process its responses."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warmjoin import geocoding
from warmjoin.functions.keys import compute_shard_id
from warmjoin.functions.times import truncate_to_day
from warmjoin.operators import lookup
from warmjoin.operators.external import CallPolicy, ClientFactory, client_resolver
from warmjoin.operators.lookup import OK, QUERY, STATUS
from warmjoin.operators.ordered import with_rank
from warmjoin.schemas import ADDRESS, COORDINATES
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import write_split
from warmjoin.sources.workspace import Workspace

# The only non-retryable error.
DENIED = "denied"

# Addresses to look up are stored sorted by hash bucket, so each batch reads only its own bucket range.
_HASH_BUCKETS = 2**30


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the distinct event addresses to the gazetteer, keeping unmatched and ambiguous ones.

    Returns each address with its candidate count and its first candidate, unvalidated.
    """
    ws = Workspace(spark, data_dir)
    first_candidates = lookup.first_candidate(
        ws.read("gazetteer"), F.count_distinct("pos").alias("candidates")
    )
    joined = lookup.lookup_join(
        geocoding.read_events_with_address(ws).select(ADDRESS).distinct(),
        first_candidates,
    )
    return joined.select(ADDRESS, QUERY, "candidates", "pos", *COORDINATES).fillna(
        {"candidates": 0}
    )


def lookup_external(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: ClientFactory,
    callers: int | None = None,
    calls_per_task: int = 100_000,
) -> DataFrame:
    """Call a client for each uncached address from ``callers`` parallel tasks (default: one per core).

    Responses, including failures, are appended to the ``answers`` log, and addresses already in it
    are skipped. Each batch is committed after about ``calls_per_task`` calls per task, which limits
    the calls repeated after an executor loss or a crash. Returns the log.
    """
    ws = Workspace(spark, data_dir, out_dir)
    answers_log = ws.log(
        "answers", "address STRING, status STRING, lat DOUBLE, lng DOUBLE, error STRING"
    )
    requests = (
        geocoding.find_uncached_addresses(ws)
        .select(ADDRESS)
        .join(answers_log.read(), ADDRESS, "left_anti")
    )
    requests = materialize(
        requests.withColumn(
            "lot", compute_shard_id(ADDRESS, _HASH_BUCKETS)
        ).sortWithinPartitions("lot")
    )

    policy = CallPolicy(
        spark.sparkContext.defaultParallelism if callers is None else callers
    )
    num_batches = math.ceil(requests.count() / (policy.callers * calls_per_task))
    for i in range(num_batches):
        batch = requests.filter(
            F.col("lot").between(
                _HASH_BUCKETS * i // num_batches,
                _HASH_BUCKETS * (i + 1) // num_batches - 1,
            )
        )
        answers_log.append(
            client_resolver(client, policy)(batch.drop("lot")),
            answers_log.next_number(),
        )
    return answers_log.read().drop("error")


def first_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first candidate of each successful provider response that has candidates."""
    responses = lookup.parse_replies(Workspace(spark, data_dir).read("provider_calls"))
    with_candidates = responses.filter(
        F.col("error").isNull() & (F.col("candidates") > 0)
    )
    return with_candidates.select("call_id", ADDRESS, "candidates", *COORDINATES)


def split_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write successful calls to ``responses`` and the rest to ``failures``; return each call's ``status``."""
    ws = Workspace(spark, data_dir, out_dir)
    responses = lookup.parse_replies(ws.read("provider_calls"))
    route = F.when(F.col(STATUS) == OK, "responses").otherwise("failures")
    outputs = write_split(
        responses, route, {name: ws.table(name) for name in ("failures", "responses")}
    )
    return (
        outputs["responses"]
        .union(outputs["failures"])
        .select("call_id", QUERY, STATUS, "error")
    )


def retry_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_attempts: int = 3,
) -> DataFrame:
    """Replay the recorded provider calls, retrying each query on transient errors.

    Returns each query's final attempt. Queries with status ``denied`` or ``gave_up`` are written
    to ``abandoned`` with their last error, and the rest to ``settled``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    results = get_final_attempts(
        lookup.parse_replies(ws.read("provider_calls")), max_attempts
    )
    route = F.when(F.col("error").isNull(), "settled").otherwise("abandoned")
    outputs = write_split(
        results, route, {name: ws.table(name) for name in ("abandoned", "settled")}
    )
    return outputs["settled"].union(outputs["abandoned"]).drop("error")


def get_final_attempts(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Return each query's first terminal response within ``max_attempts``, or else its last allowed attempt."""
    error = F.col("error")
    # Spark applies the row_number limit before the shuffle, so a hot key shuffles only a few rows.
    attempt_number = F.row_number().over(Window.partitionBy(QUERY).orderBy("call_id"))
    attempts = responses.withColumn("attempts", attempt_number).filter(
        F.col("attempts") <= max_attempts
    )

    response = F.struct("attempts", "call_id", "error", STATUS, *COORDINATES)
    first_terminal = F.min(F.when(error.isNull() | (error == DENIED), response))
    final_attempts = attempts.groupBy(QUERY).agg(
        F.coalesce(first_terminal, F.max(response)).alias("last")
    )

    is_ok = F.col(STATUS) == OK
    status = (
        F.when(error == DENIED, DENIED)
        .when(error.isNotNull(), "gave_up")
        .when(is_ok, OK)
        .otherwise(lookup.NOT_FOUND)
    )
    coordinate_cols = {name: F.when(is_ok, F.col(name)) for name in COORDINATES}
    return final_attempts.select(QUERY, "last.*").withColumns(
        {STATUS: status, **coordinate_cols}
    )


def lookup_within_budget(
    spark: SparkSession, data_dir: str, *, spread_over_days: int = 30
) -> DataFrame:
    """Schedule lookups of uncached addresses in FIFO order under a daily quota.

    The quota is the address count divided by ``spread_over_days``, rounded up. Excess lookups are
    deferred to the next day, and unused quota expires. Returns each address's ``lookup_day``.
    """
    uncached = geocoding.find_uncached_addresses(
        Workspace(spark, data_dir), first_ts=F.min("ts")
    )
    queue = materialize(uncached.select(ADDRESS, "first_ts"))
    return schedule_fifo_lookups(
        queue, quota=max(1, math.ceil(queue.count() / spread_over_days))
    )


def schedule_fifo_lookups(queue: DataFrame, quota: int) -> DataFrame:
    """Compute ``lookup_day`` and ``wait_days`` for distinct addresses enqueued at ``first_ts``.

    Lookup slots are numbered consecutively, ``quota`` per day. An address's slot is its rank in the
    queue plus the number of slots that expired unused before it arrived. That offset is computed from
    daily counts, so only one row per day goes through the unpartitioned window and is broadcast.
    """
    queue = queue.withColumn(
        "day", F.unix_date(truncate_to_day("first_ts")).cast("long")
    )
    day_window = Window.orderBy("day")
    prior_arrivals = F.sum("count").over(day_window) - F.col("count")
    unused_slots = (
        queue.groupBy("day")
        .count()
        .withColumn("idle", F.col("day") * quota - prior_arrivals)
    )
    expired_slots = unused_slots.select(
        "day", F.max("idle").over(day_window).alias("lapsed")
    )

    ranked = with_rank(queue, ["first_ts", ADDRESS], "rank").join(
        F.broadcast(expired_slots), "day"
    )
    queue_position = F.col("rank") + F.col("lapsed") - F.col("day") * quota
    wait_days = F.floor(queue_position / quota).cast("int")
    lookup_day = F.date_add(truncate_to_day("first_ts"), wait_days)
    return ranked.select(
        ADDRESS,
        "first_ts",
        lookup_day.alias("lookup_day"),
        wait_days.alias("wait_days"),
    )
