"""A client for hosted geocoding APIs that return JSON for HTTP GET requests."""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from warmjoin.operators.external import Throttled

_BACKOFF_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


@dataclass(frozen=True)
class HttpGeocoder:
    """A client for APIs that respond with ``{"results": [{"geometry": {"location": {"lat", "lng"}}}]}``.

    ``url`` contains a ``{query}`` placeholder and optionally ``{key}``. The API key is read on the
    executor from the environment variable ``key_variable``, keeping it out of config files and
    query plans. Some providers report failures in the response's ``status`` field rather than the
    HTTP status code; set those values in ``throttled_status`` and ``error_statuses``.
    """

    url: str
    key_variable: str | None = None
    throttled_status: str | None = None
    error_statuses: Sequence[str] = ()
    timeout_s: float = 20.0
    open_url: Callable = urlopen

    def __call__(self, query: str) -> list[tuple[float | None, float | None]]:
        api_key = os.environ[self.key_variable] if self.key_variable else ""
        url = self.url.format(query=quote(query, safe=""), key=quote(api_key, safe=""))
        try:
            with self.open_url(url, timeout=self.timeout_s) as response:
                payload = json.load(response)
        except HTTPError as error:
            if error.code not in _BACKOFF_STATUSES:
                raise
            retry_after = error.headers.get("Retry-After", "")
            raise Throttled(
                float(retry_after) if retry_after.isdigit() else 0.0
            ) from error
        if self.throttled_status and payload.get("status") == self.throttled_status:
            raise Throttled()
        if payload.get("status") in self.error_statuses:
            raise OSError(f"the provider replied {payload['status']}")
        return [_extract_coordinates(result) for result in payload.get("results") or []]


def _extract_coordinates(result: dict | None) -> tuple[float | None, float | None]:
    location = ((result or {}).get("geometry") or {}).get("location") or {}
    return location.get("lat"), location.get("lng")
