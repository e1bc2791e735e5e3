"""Find the terms of a lexicon that are within a bounded edit distance of a word."""

from __future__ import annotations

from collections.abc import Mapping

_MAX_REMEMBERED = 500_000


class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    __slots__ = ("children", "reach", "term")

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.reach = 0
        self.term: str | None = None


class _AutomatonState:
    """A DFA state: the active trie nodes for the input so far, their edit distances, and the cached transitions."""

    __slots__ = ("edits", "matches", "moves")

    def __init__(
        self, edits: dict[_TrieNode, int], matches: tuple[tuple[str, int], ...]
    ) -> None:
        self.edits, self.matches = edits, matches
        self.moves: dict[str, _AutomatonState] = {}


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with the trie of a lexicon.

    It is determinized lazily as words are queried (Schulz and Mihov, 2002), so a word costs one lookup per
    character, regardless of lexicon size. ``max_edits`` maps each term to its maximum edit distance.
    """

    def __init__(self, max_edits: Mapping[str, int]) -> None:
        self._allowed, self._root = max_edits, _TrieNode()
        for term, edits in max_edits.items():
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.reach = max(node.reach, edits)
            path[-1].term = term
        self._forget()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return ``(term, edit distance)`` for each term within its edit limit of the word, in alphabetical order."""
        if self._remembered > _MAX_REMEMBERED:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                break
        return state.matches

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._remembered = 0
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on ``char``, treating it as an insertion, a match or a substitution."""
        frontier = [(node, edits + 1) for node, edits in state.edits.items()]
        for node, edits in state.edits.items():
            frontier += [
                (child, edits + (edge_char != char))
                for edge_char, child in node.children.items()
            ]
        state.moves[char] = self._state(frontier)
        self._remembered += 1
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the frontier nodes and all nodes reachable from them by deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.reach + 1):
                min_edits[node] = edits
                if edits < node.reach:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = sorted(
                (node.term, edits)
                for node, edits in key
                if edits <= self._allowed.get(node.term, -1)
            )
            self._states[key] = _AutomatonState(min_edits, tuple(matches))
            self._remembered += 4 * len(min_edits)
        return self._states[key]
