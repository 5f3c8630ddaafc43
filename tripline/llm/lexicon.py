"""Fuzzy lexicon matching with a Levenshtein automaton (based on Schulz and Mihov, 2002).

Terms are stored in a trie, which is traversed together with the word's Levenshtein automaton. After
each character, the state is the set of reachable trie nodes, each with its edit count. A state does
not depend on the word that led to it, so states and transitions are cached. Once the cache is warm,
matching costs one lookup per character, and most words are rejected early.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

STEM_WILDCARD = "*"
MOST_STATES = 100_000

# A term is allowed one additional edit for each of these lengths that it reaches.
EDIT_LENGTH_THRESHOLDS = (5, 9)


def edit_budget(term: str) -> int:
    """Return the edits allowed for a term (insertion, deletion, substitution or transposition)."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
    )


class TermMatch(NamedTuple):
    """A matched term and its edit distance from the input word."""

    edits: int
    term: str


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``budget`` is the maximum edit budget of any term that passes through it."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    word: str | None = None
    stem: str | None = None


# A trie node and the next character required to complete a pending transposition, if any.
_TriePosition = tuple[_TrieNode, str | None]


@dataclass(eq=False)
class _AutomatonState:
    """Edit counts per reachable position, the last matched stem, and the match at end of input."""

    places: Mapping[_TriePosition, int]
    stem: str | None
    hit: TermMatch | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


def _transitions(
    position: _TriePosition, edits: int, char: str
) -> Iterator[tuple[_TriePosition, int]]:
    node, expected_char = position
    if expected_char:
        if char == expected_char:
            yield (node, None), edits
        return
    yield position, edits + 1
    for label, child in node.children.items():
        yield (child, None), edits + (label != char)
        if char in child.children:
            yield (child.children[char], label), edits + 1


def _reachable_positions(
    candidates: Iterable[tuple[_TriePosition, int]],
) -> dict[_TriePosition, int]:
    """Return the minimum edits to each position within budget, allowing deletions from the term."""
    min_edits, stack = {}, list(candidates)
    while stack:
        position, edits = stack.pop()
        node, expected_char = position
        if edits < min_edits.get(position, node.budget + 1):
            min_edits[position] = edits
            if not expected_char:
                stack += [
                    ((child, None), edits + 1) for child in node.children.values()
                ]
    return min_edits


class Lexicon:
    """Fuzzy matcher for lowercase terms. A stem (ending in ``*``) matches longer words by prefix."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.root = _TrieNode(budget=len(EDIT_LENGTH_THRESHOLDS))
        for term in terms:
            node = self.root
            for char in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, edit_budget(term))
            if term.endswith(STEM_WILDCARD):
                node.stem = term
            else:
                node.word = term
        self._forget_states()

    def _forget_states(self) -> None:
        self.states: dict[tuple, _AutomatonState] = {}
        self.dead = self._state({}, None)
        self.start = self._state(_reachable_positions([((self.root, None), 0)]), None)

    def _state(
        self, positions: Mapping[_TriePosition, int], stem: str | None
    ) -> _AutomatonState:
        key = frozenset(positions.items()), stem
        if key not in self.states:
            matches = [TermMatch(0, stem)] if stem else []
            for (node, expected_char), edits in positions.items():
                if node.word and not expected_char and edits <= edit_budget(node.word):
                    matches.append(TermMatch(edits, node.word))
            self.states[key] = _AutomatonState(
                positions, stem, min(matches, default=None)
            )
        return self.states[key]

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        positions = state.places.items()
        stems = (node.stem for (node, _), edits in positions if node.stem and not edits)
        candidates = (
            step
            for position, edits in positions
            for step in _transitions(position, edits, char)
        )
        state.moves[char] = self._state(
            _reachable_positions(candidates), next(stems, state.stem)
        )
        return state.moves[char]

    def match(self, word: str) -> TermMatch | None:
        """Return the closest term within its edit budget, if any, breaking ties alphabetically."""
        if len(self.states) > MOST_STATES:
            self._forget_states()
        state, dead_state = self.start, self.dead
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if state is dead_state:
                return None
        return state.hit
