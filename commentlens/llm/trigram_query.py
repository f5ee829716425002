"""Compile a regular expression into a Boolean query over the trigrams that every match must contain.

Trigrams are three bytes of UTF-8 with A-Z lowercased, so the same query works with and without ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 32

_REPEAT_OPS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (ops.AT, ops.ASSERT, ops.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of terms; always true if there are none."""

    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of terms."""

    terms: frozenset[Query]


type Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _build_required_query(_parser.parse(pattern, re.ASCII))


def iter_query_trigrams(query: Query) -> Iterator[bytes]:
    """Yield every trigram in the query."""
    if isinstance(query, bytes):
        yield query
    else:
        for term in query.terms:
            yield from iter_query_trigrams(term)


def _all_of(terms: Iterable[Query]) -> Query:
    required = frozenset(terms) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _build_contains_any_query(strings: set[bytes]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _build_required_query(nodes: Sequence) -> Query:
    """Expand runs of adjacent nodes into bounded sets of literal strings and require the trigrams of each run."""
    terms, run = [], {b""}
    for op, argument in nodes:
        strings = _expand_node(op, argument)
        if extended_run := _joined(run, strings):
            run = extended_run
            continue
        terms.append(_build_contains_any_query(run))
        run = strings or {b""}
        if strings is None and op is ops.SUBPATTERN:
            terms.append(_build_required_query(argument[-1]))
        elif strings is None and op is ops.BRANCH:
            terms.append(_any_of(map(_build_required_query, argument[1])))
        elif strings is None and op in _REPEAT_OPS and argument[0] > 0:
            terms.append(_build_required_query(argument[2]))
    return _all_of([*terms, _build_contains_any_query(run)])


def _expand_node(op: int, argument) -> set[bytes] | None:
    """Return all strings that a node can match, or None if there are too many to enumerate."""
    if op is ops.LITERAL:
        return {chr(argument).encode(errors="replace").lower()}
    if op is ops.RANGE and argument[1] - argument[0] < _MAX_STRINGS:
        return _union_string_sets(
            _expand_node(ops.LITERAL, code_point)
            for code_point in range(argument[0], argument[1] + 1)
        )
    if op is ops.IN:
        members = _union_string_sets(_expand_node(*member) for member in argument)
        return members if members and len(members) <= 8 else None
    if op is ops.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if op is ops.BRANCH:
        return _union_string_sets(map(_expand_sequence, argument[1]))
    if op in _REPEAT_OPS and argument[1] <= 4:
        return _union_string_sets(
            _expand_sequence(list(argument[2]) * repeats)
            for repeats in range(argument[0], argument[1] + 1)
        )
    return {b""} if op in _ZERO_WIDTH_OPS else None


def _expand_sequence(nodes: Sequence) -> set[bytes] | None:
    strings = {b""}
    for node in nodes:
        strings = strings and _joined(strings, _expand_node(*node))
    return strings


def _joined(prefixes: set[bytes], suffixes: set[bytes] | None) -> set[bytes] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    sets = list(alternatives)
    if None in sets or len(union := set().union(*sets)) > _MAX_STRINGS:
        return None
    return union
