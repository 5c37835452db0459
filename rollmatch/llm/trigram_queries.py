"""Convert a regular expression into a Boolean query over lower-case trigrams that every matching text satisfies.

Based on Cox, "Regular expression matching with a trigram index", 2012. The query may produce false positives but
never false negatives, so unsupported regex constructs add no constraint.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

_MAX_CLASS_SIZE = 8
_MAX_EXPANSIONS = 32
_UNROLLED_REPEATS = 3
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)

# Syntax that Python's parser accepts but Spark's regex engine, which does the matching, interprets differently:
# nested and intersected classes, vertical whitespace, octal escapes, and the comments and Unicode case flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())
"""The query for a pattern with no required trigrams."""


def required_trigrams(pattern: str) -> Query:
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_query(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _build_query(nodes: Iterable[tuple]) -> Query:
    """Build a query by expanding each run of nodes into a small set of literals, one of which must occur."""
    required, literals = [], {""}
    for node in _flatten_nodes(nodes):
        expansions = _spellings([node])
        if expansions is None:
            required += [
                _literals_to_query(literals),
                (
                    _any_of(map(_build_query, node[1][1]))
                    if node[0] is codes.BRANCH
                    else MATCH_ALL
                ),
            ]
            literals = {""}
            continue
        if len(literals) * len(expansions) > _MAX_EXPANSIONS:
            required.append(_literals_to_query(literals))
            literals = {""}
        literals = {prefix + suffix for prefix in literals for suffix in expansions}
    return _all_of([*required, _literals_to_query(literals)])


def _flatten_nodes(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Inline groups and unroll the first required repetitions of a repeat, replacing any others with a wildcard."""
    for opcode, value in nodes:
        if opcode is codes.SUBPATTERN:
            yield from _flatten_nodes(value[-1])
        elif opcode in _REPEAT_OPCODES and value[0]:
            min_repeats, max_repeats, subpattern = value
            n_unrolled = min(min_repeats, _UNROLLED_REPEATS)
            yield from _flatten_nodes(list(subpattern) * n_unrolled)
            if max_repeats > n_unrolled:
                yield codes.ANY, None
        else:
            yield opcode, value


def _spellings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all lower-cased strings the nodes can match, or None if they are too many, non-ASCII or unsupported."""
    expansions = {""}
    for opcode, value in _flatten_nodes(nodes):
        if opcode is codes.LITERAL:
            choices = [_expand_character_class([value])]
        elif opcode is codes.RANGE:
            choices = [_expand_character_class(range(value[0], value[1] + 1))]
        elif opcode is codes.IN and len(value) <= _MAX_CLASS_SIZE:
            choices = [_spellings([member]) for member in value]
        elif opcode is codes.BRANCH:
            choices = list(map(_spellings, value[1]))
        elif opcode in _REPEAT_OPCODES and value[1] == 1:
            choices = [{""}, _spellings(value[2])]
        elif opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
            choices = [{""}]
        else:
            return None
        if None in choices:
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for choice in choices
            for suffix in choice
        }
        if len(expansions) > _MAX_EXPANSIONS:
            return None
    return expansions


def _expand_character_class(code_points: list[int] | range) -> set[str] | None:
    return (
        {chr(code_point).lower() for code_point in code_points}
        if len(code_points) <= _MAX_CLASS_SIZE and max(code_points) < 128
        else None
    )


def _literals_to_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant alternatives whose conjuncts are a strict superset of another's."""
    choices = {
        part
        for query in queries
        for part in (query.parts if isinstance(query, AnyOf) else [query])
    }
    parts = frozenset(
        choice
        for choice in choices
        if not any(_conjuncts(other) < _conjuncts(choice) for other in choices)
    )
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _conjuncts(query: Query) -> frozenset[Query]:
    return query.parts if isinstance(query, AllOf) else frozenset([query])
