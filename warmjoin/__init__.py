"""Enrich events from reference data that is too large, slow or costly to load up front."""

from warmjoin.operators.enrichment import Enrichment, enrich, enrich_by_period
from warmjoin.operators.expiring import enrich_expiring
from warmjoin.operators.external import (
    CallPolicy,
    Throttled,
    client_resolver,
    lookup_external,
)
from warmjoin.operators.lookup import Resolver, gazetteer_resolver, table_resolver
from warmjoin.schemas import Shape
from warmjoin.session import build_session
from warmjoin.sources.keyed_table import KeyedTable
from warmjoin.sources.scratch import scratch_scope
from warmjoin.sources.store import Log, Table

__all__ = [
    "CallPolicy",
    "Enrichment",
    "KeyedTable",
    "Log",
    "Resolver",
    "Shape",
    "Table",
    "Throttled",
    "build_session",
    "client_resolver",
    "enrich",
    "enrich_by_period",
    "enrich_expiring",
    "gazetteer_resolver",
    "lookup_external",
    "scratch_scope",
    "table_resolver",
]
