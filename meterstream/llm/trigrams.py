"""The character triples that every match of a regular expression must hold."""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Texts that a part of a pattern is expanded into before it is cut.
_MOST_TEXTS = 64

#: A query is a conjunction of clauses; a clause names sets of trigrams of which one must be there whole.
Query = frozenset[frozenset[frozenset[str]]]


def _sizes_up(a: set[str], b: set[str]) -> bool:
    return len(a) * len(b) <= _MOST_TEXTS


def _texts(item: tuple) -> set[str] | None:
    """All texts that one element of a parsed pattern can match, or None if they are too many to list."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence_texts(value[3])
    if kind is op.BRANCH:
        branches = [_sequence_texts(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _sequence_texts(value[2])
        return None if once is None else once | {""} if value[0] == 0 else once
    return None


def _sequence_texts(items) -> set[str] | None:
    texts = {""}
    for item in items:
        more = _texts(item)
        if more is None or not _sizes_up(texts, more):
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def _clause(texts: set[str]) -> frozenset[frozenset[str]] | None:
    """One of ``texts`` must be there: the trigrams of each, without sets that hold another set."""
    sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
    if frozenset() in sets:
        return None
    return frozenset(s for s in sets if not any(o < s for o in sets))


def required_trigrams(pattern: str) -> Query:
    """The trigram query of ``pattern``, in lower case; empty when nothing is mandatory."""
    clauses: set = set()

    def walk(items) -> None:
        texts = {""}
        for item in items:
            more = _texts(item)
            if more is not None and _sizes_up(texts, more):
                texts = {a + b for a in texts for b in more}
                continue
            clauses.add(_clause(texts))
            texts = more or {""}
            if more is None and item[0] is op.SUBPATTERN:
                walk(item[1][3])
            elif more is None and item[0] is op.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        clauses.add(_clause(texts))

    walk(_parser.parse(pattern.lower()))
    return frozenset(c for c in clauses if c)
