"""Derive the trigrams that a text must contain to match a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is in disjunctive normal
form: a set of alternative clauses, each a set of required lower-case trigrams. Unsupported syntax
only makes the query less selective, so there are no false negatives.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})

_MAX_CLASS_SIZE = 8
_MAX_ALTERNATIVES = 64
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python accepts but interprets differently from Java: nested and intersected character
# classes, the escapes \v and \0, and the flags for Unicode case folding and comments.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\\[v0]|\(\?[a-z-]*[ux]", re.DOTALL
)


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regular expression, or return ``MATCH_ALL`` if it requires no trigrams."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _query_from_sequence(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _or_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Combine clauses with OR, dropping any that is a strict superset of another."""
    clauses = set(alternatives)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_query(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return left
    return _or_query(
        left_clause | right_clause for left_clause in left for right_clause in right
    )


def _query_from_strings(strings: set[str]) -> Query:
    return _or_query(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    strings: set[str] | None = {""}
    for node in nodes:
        strings = _cross_concat(strings, _expand_node(node))
    return strings


def _expand_node(node: tuple) -> set[str] | None:
    """Return every string a regex node can match, or None unless they form a small set of ASCII strings."""
    opcode, value = node
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        expansions = [_expand_sequence(branch) for branch in value[1]]
    elif opcode is syntax.IN and len(value) <= _MAX_CLASS_SIZE:
        expansions = [_expand_node(member) for member in value]
    elif opcode in _REPEAT_OPCODES and value[1] <= 3:
        expansions = [
            _expand_sequence(list(value[2]) * count)
            for count in range(value[0], value[1] + 1)
        ]
    else:
        return None
    return None if None in expansions else set().union(*expansions)


def _query_from_node(node: tuple) -> Query:
    opcode, value = node
    if opcode is syntax.SUBPATTERN:
        return _query_from_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _or_query(
            clause for branch in value[1] for clause in _query_from_sequence(branch)
        )
    if opcode in _REPEAT_OPCODES:
        return _query_from_sequence(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _query_from_sequence(nodes: Iterable[tuple]) -> Query:
    """Expand each run of nodes that matches only a few strings, and require one string from every run."""
    query, run = MATCH_ALL, {""}
    for node in nodes:
        strings = _expand_node(node)
        if extended_run := _cross_concat(run, strings):
            run = extended_run
            continue
        query = _and_query(query, _query_from_strings(run))
        if strings is None:
            query = _and_query(query, _query_from_node(node))
        run = strings or {""}
    return _and_query(query, _query_from_strings(run))
