"""Weighted word lists that also match misspelled words."""

from __future__ import annotations

from dataclasses import dataclass

#: Weight of a word that is one edit away from a term, relative to the term itself.
MISSPELLED = 0.7
#: Shorter terms must be spelled right: too many ordinary words are one edit away from them.
SHORTEST_MISSPELLED = 5


@dataclass(frozen=True)
class Entry:
    """A term, or a stem that matches every word starting with it."""

    text: str
    weight: float
    stem: bool = False


class FuzzyLexicon:
    """A trie of entries read by the Levenshtein automaton of distance one.

    A state is the set of (trie node, edits so far) that the letters read can lead to; states
    and transitions are worked out when first needed and kept. Most words leave the trie after
    a few letters, so a lookup costs a few dictionary reads whatever the lexicon's size.
    """

    def __init__(self, entries: list[Entry]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[float] = [0.0]
        self.stem: list[float] = [0.0]
        self.depth = [0]
        self.bendable = [True]
        for entry in entries:
            node = 0
            for letter in entry.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(0.0)
                    self.stem.append(0.0)
                    self.depth.append(self.depth[node] + 1)
                    self.bendable.append(False)
                node = self.children[node][letter]
                self.bendable[node] |= not entry.stem and len(entry.text) >= SHORTEST_MISSPELLED
            kind = self.stem if entry.stem else self.term
            kind[node] = max(kind[node], entry.weight)
        self.ids: dict[tuple[frozenset, float], int] = {}
        self.states: list[tuple[frozenset, float]] = []
        self.moves: list[dict[str, int]] = []
        self.weights: list[float] = []
        self._state({(0, 0)}, 0.0)

    def weight(self, word: str) -> float:
        """Weight of the best entry that matches a lower-case word; 0 if none does."""
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self.states[state][0]:
                break
        return self.weights[state]

    def _state(self, nodes: set[tuple[int, int]], stem: float) -> int:
        key = (frozenset((n, e) for n, e in nodes if e == 0 or (n, 0) not in nodes), stem)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            self.weights.append(max([stem, *(self._end(n, e) for n, e in key[0])]))
        return self.ids[key]

    def _end(self, node: int, edits: int) -> float:
        """Weight if the word ends at a node; with an edit left, its last letter may be missing."""
        bent = [node] if edits else self.children[node].values()
        return max(
            [0.0 if edits else self.term[node]]
            + [MISSPELLED * self.term[n] for n in bent if self.depth[n] >= SHORTEST_MISSPELLED]
        )

    def _move(self, state: int, letter: str) -> int:
        nodes, stem = self.states[state]
        reached: set[tuple[int, int]] = set()
        for node, edits in nodes:
            child = self.children[node].get(letter)
            if child is not None and (not edits or self.bendable[child]):
                reached.add((child, edits))
                stem = stem if edits else max(stem, self.stem[child])
            if not edits and self.bendable[node]:
                reached.add((node, 1))
                for other in self.children[node].values():
                    if self.bendable[other]:
                        reached.add((other, 1))
                        after = self.children[other].get(letter)
                        if after is not None and self.bendable[after]:
                            reached.add((after, 1))
        self.moves[state][letter] = self._state(reached, stem)
        return self.moves[state][letter]
