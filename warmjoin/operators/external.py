"""Call an external lookup service from the executors, with rate limiting."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmjoin.functions.keys import COUNTRY_SUFFIX, qualify_query
from warmjoin.operators.lookup import ERROR, INCOMPLETE, NOT_FOUND, OK, STATUS, Resolver
from warmjoin.schemas import ADDRESS, COORDINATES_SCHEMA

# A client maps a query text to its candidates, best first; a candidate is a tuple of values.
Client = Callable[[str], Sequence[Sequence]]
ClientFactory = Callable[[], Client]

_QUERY = "_query"


class Throttled(Exception):
    """Raised by a client when the provider throttles a request."""

    def __init__(self, retry_after_s: float = 0.0):
        super().__init__(retry_after_s)
        self.retry_after_s = retry_after_s


@dataclass(frozen=True)
class CallPolicy:
    """Cluster-wide concurrency, rate limit and retry settings for provider calls.

    ``callers`` tasks run concurrently, each with an equal share of ``calls_per_second``. A throttled
    call is retried up to ``retries`` times, with exponential backoff starting at ``backoff_s``. Keep
    speculative execution disabled, as it would add concurrent callers.
    """

    callers: int = 8
    calls_per_second: float | None = None
    retries: int = 5
    backoff_s: float = 0.5

    def __post_init__(self):
        if self.callers < 1 or (
            self.calls_per_second is not None and self.calls_per_second <= 0
        ):
            raise ValueError("callers and calls_per_second must be positive")
        if self.retries < 0:
            raise ValueError("retries must not be negative")


class RateLimitedClient:
    """A client wrapper that enforces one task's share of the rate limit and retries throttled calls."""

    def __init__(self, client: Client, policy: CallPolicy, clock=time):
        self._client = client
        self._policy = policy
        self._clock = clock
        self._gap_s = (
            policy.callers / policy.calls_per_second if policy.calls_per_second else 0.0
        )
        # Delay the first call too, as it may directly follow the last call of an earlier task.
        self._next_call = clock.monotonic() + self._gap_s

    def __call__(self, query: str) -> Sequence[Sequence]:
        for attempt in count():
            try:
                return self._call(query)
            except Throttled as error:
                delay_s = max(error.retry_after_s, self._policy.backoff_s * 2**attempt)
                self._next_call = max(
                    self._next_call, self._clock.monotonic() + delay_s
                )
                if attempt == self._policy.retries:
                    raise

    def _call(self, query: str) -> Sequence[Sequence]:
        if (wait_s := self._next_call - self._clock.monotonic()) > 0:
            self._clock.sleep(wait_s)
        self._next_call = self._clock.monotonic() + self._gap_s
        return self._client(query)


def _call_client(client: Client, query: str, fields: Sequence[pa.Field]) -> dict:
    try:
        candidates = client(query)
        if not candidates:
            return {STATUS: NOT_FOUND}
        if any(value is None for value in candidates[0]):
            return {STATUS: INCOMPLETE}
        # Convert here so that a type mismatch fails a single lookup rather than the whole batch.
        pairs = zip(fields, candidates[0], strict=True)
        return {
            STATUS: OK,
            **{f.name: pa.scalar(value, f.type).as_py() for f, value in pairs},
        }
    except Exception as error:
        return {STATUS: ERROR, "error": f"{type(error).__name__}: {error}"}


def lookup_external(
    requests: DataFrame,
    query: Column,
    client_factory: ClientFactory,
    value_schema: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Call a client once per row, adding the first candidate's values, ``status`` and ``error``.

    Each task creates one client. Every action on the result calls the provider again, so materialize
    it before reuse. A retried task repeats its calls.
    """
    result_schema = StructType.fromDDL(f"{value_schema}, {STATUS} STRING, error STRING")
    arrow_schema = to_arrow_schema(result_schema)
    value_fields = list(arrow_schema)[:-2]

    def call_provider(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(client_factory(), policy)
        for batch in batches:
            results = [
                _call_client(client, text, value_fields)
                for text in batch[_QUERY].to_pylist()
            ]
            result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
            request_batch = batch.drop_columns(_QUERY)
            names = request_batch.column_names + result_batch.column_names
            yield pa.RecordBatch.from_arrays(
                request_batch.columns + result_batch.columns, names
            )

    queries = requests.withColumn(_QUERY, query).repartition(policy.callers, _QUERY)
    return queries.mapInArrow(
        call_provider, StructType([*requests.schema, *result_schema])
    )


def client_resolver(
    client_factory: ClientFactory,
    policy: CallPolicy = CallPolicy(),
    suffix: str = COUNTRY_SUFFIX,
) -> Resolver:
    """Create a resolver that maps each ``address`` to coordinates using a geocoding client."""

    def resolve(requests: DataFrame) -> DataFrame:
        query = qualify_query(ADDRESS, suffix)
        return lookup_external(
            requests, query, client_factory, COORDINATES_SCHEMA, policy
        )

    return resolve
