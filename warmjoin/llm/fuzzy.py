"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Iterable
from dataclasses import dataclass, field

# Minimum term lengths for allowing one and two edits. Shorter terms are too similar to other words.
_ONE_EDIT_FROM, _TWO_EDITS_FROM = 5, 8
_STATE_CACHE_SIZE = 50_000
_WORD_CACHE_SIZE = 500_000


def get_max_edit_distance(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word still matches ``term``."""
    return (len(term) >= _ONE_EDIT_FROM) + (len(term) >= _TWO_EDITS_FROM)


@dataclass(eq=False)
class _Node:
    """A node in the lexicon trie. ``budget`` is the largest edit distance allowed in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


@dataclass(eq=False)
class _State:
    """An automaton state: the trie nodes reachable from the input so far, with their edit distances."""

    edits: dict[_Node, int]
    match: tuple[int, str] | None
    successors: dict[str, "_State"] = field(default_factory=dict)


class FuzzyMatcher:
    """Matches words by intersecting a Levenshtein automaton with a trie of terms.

    The DFA is built lazily, so matching costs about one lookup per character regardless of the
    number of terms. See Schulz and Mihov, "Fast string correction with Levenshtein automata".
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node(budget=2)
        for term in terms:
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.budget = max(node.budget, get_max_edit_distance(term))
            node.term = term
        self._unmatched: set[str] = set()
        self._forget()

    def matches(self, words: Iterable[str]) -> dict[str, tuple[int, str]]:
        """Map each matching word to its :meth:`closest` result. Most words miss, so misses are cached."""
        if len(self._unmatched) > _WORD_CACHE_SIZE:
            self._unmatched.clear()
        candidates = set(words) - self._unmatched
        matches_by_word = {
            word: match for word in candidates if (match := self.closest(word))
        }
        self._unmatched |= candidates.difference(matches_by_word)
        return matches_by_word

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return (distance, term) for the closest term within its maximum edit distance, or None.

        Ties are broken lexicographically.
        """
        if len(self._states) > _STATE_CACHE_SIZE:
            self._forget()
        state = self._start
        for char in word:
            state = state.successors.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state_of([(self._root, 0)])

    def _step(self, state: _State, char: str) -> _State:
        frontier = []
        for node, distance in state.edits.items():
            frontier.append((node, distance + 1))
            frontier.extend(
                (child, distance + (label != char))
                for label, child in node.children.items()
            )
        state.successors[char] = self._state_of(frontier)
        return state.successors[char]

    def _state_of(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Return the state for the epsilon closure of ``frontier``, formed by skipping term characters."""
        distances: dict[_Node, int] = {}
        while frontier:
            node, distance = frontier.pop()
            if distance < distances.get(node, node.budget + 1):
                distances[node] = distance
                frontier.extend(
                    (child, distance + 1) for child in node.children.values()
                )
        candidates = (
            (distance, node.term) for node, distance in distances.items() if node.term
        )
        match = min(
            (x for x in candidates if x[0] <= get_max_edit_distance(x[1])), default=None
        )
        return self._states.setdefault(
            frozenset(distances.items()), _State(distances, match)
        )
