"""Fuzzy word matching by intersecting a lexicon trie with Levenshtein automata.

An edit is an insertion, deletion, substitution or transposition of two adjacent characters.

Each state of the product automaton is a set of trie nodes with their minimum edit distances. DFA
states are built lazily and cached, so matching then costs one lookup per character regardless of
lexicon size, and most words are rejected within a few characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

# A term ending in this wildcard matches every word with that prefix.
SUFFIX_WILDCARD = "*"

# Character substitutions used to evade filters. They do not count as edits.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Sentinel depth for a node partway through a transposition, where no other edit may start.
_PENDING_TRANSPOSITION = -1

# Limits the memory used by cached DFA states, which are rebuilt on demand.
_MAX_TRANSITIONS = 500_000


def max_edit_distance(term: str) -> int:
    """Return the edit limit for a term. Short terms and stems get none to avoid false positives."""
    length = len(term.removesuffix(SUFFIX_WILDCARD))
    return 2 if length >= 9 else 1 if length >= 5 else 0


@dataclass(eq=False)
class _Node:
    """A trie node. ``budget`` is the highest edit limit of any term that passes through it."""

    depth: int
    budget: int = 0
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int | None = None
    endings: "_Node | None" = None
    # Maps a character read one position early to the node that expects the skipped character.
    swaps: dict[str, "_Node"] = field(default_factory=dict)


class FuzzyLexicon:
    """Find a word's closest term, allowing no edits in the first ``fixed_letters`` of the term."""

    def __init__(self, terms: Sequence[str], fixed_letters: int = 0) -> None:
        self._limits = [max_edit_distance(term) for term in terms]
        self._fixed_letters = fixed_letters
        self._root = _Node(0)
        for term_index, term in enumerate(terms):
            self._insert(term, term_index)
        self._forget_states()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return the edit distance and index of the closest term, or None. Ties go to the first."""
        if self._transitions > _MAX_TRANSITIONS:
            self._forget_states()
        state = self._start
        for char in word:
            transitions, positions, _ = state
            if char not in transitions:
                transitions[char] = self._state(self._step(positions, char))
                self._transitions += 1
            if (state := transitions[char]) is None:
                return None
        return state[2]

    def _insert(self, term: str, term_index: int) -> None:
        path = [self._root]
        chars = term.removesuffix(SUFFIX_WILDCARD)
        for char in chars:
            path.append(path[-1].children.setdefault(char, _Node(len(path))))
        if term.endswith(SUFFIX_WILDCARD):
            wildcard_node = path[-1].endings = path[-1].endings or _Node(len(path))
            wildcard_node.endings = wildcard_node
            path.append(wildcard_node)
        transposition_nodes = []
        if self._limits[term_index]:
            for source, first, second, target in zip(path, chars, chars[1:], path[2:]):
                transposition_nodes.append(
                    source.swaps.setdefault(second, _Node(_PENDING_TRANSPOSITION))
                )
                transposition_nodes[-1].children[first] = target
        for node in (*path, *transposition_nodes):
            node.budget = max(node.budget, self._limits[term_index])
        if path[-1].term is None:
            path[-1].term = term_index

    def _forget_states(self) -> None:
        self._states: dict[frozenset, tuple] = {}
        self._transitions = 0
        self._start = self._state([(self._root, 0)])

    def _step(self, positions: frozenset, char: str) -> list[tuple[_Node, int]]:
        """Consume a character as a match, insertion, substitution or half of a transposition."""
        variants = (char, _LEETSPEAK_MAP.get(char))
        successors = []
        for node, edits in positions:
            successors += (
                (node.children[c], edits) for c in variants if c in node.children
            )
            if node.endings is node:
                successors.append((node, edits))
            elif self._may_edit(node, edits):
                successors += (
                    (target, edits + 1) for target in (node, *node.children.values())
                )
                successors += (
                    (node.swaps[c], edits + 1) for c in variants if c in node.swaps
                )
        return successors

    def _state(self, stack: list[tuple[_Node, int]]) -> tuple | None:
        """Take the closure over deletions and return (transitions, positions, best match)."""
        min_edits: dict[_Node, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if node.endings:
                    stack.append((node.endings, edits))
                if self._may_edit(node, edits):
                    stack += ((child, edits + 1) for child in node.children.values())
        positions = frozenset(min_edits.items())
        if positions and positions not in self._states:
            matches = (
                (edits, node.term) for node, edits in positions if node.term is not None
            )
            best_match = min(
                (m for m in matches if m[0] <= self._limits[m[1]]), default=None
            )
            self._states[positions] = ({}, positions, best_match)
        return self._states.get(positions)

    def _may_edit(self, node: _Node, edits: int) -> bool:
        return edits < node.budget and node.depth >= self._fixed_letters
