"""A term list that also recognises misspelled terms.

The terms form a trie. A Levenshtein automaton, which tracks how much of a term
has been read with how many edits, runs over the trie for all terms at once.
Its states are made as texts need them and kept, so a word costs one dictionary
step per letter, and most words end after a few letters.
"""

from __future__ import annotations


class FuzzyTerms:
    """Find words that begin with a term, or equal one up to a few edits.

    A word that begins with a term is an exact match (inflected forms). A word
    that equals a term but for one inserted, missing or changed letter (two for
    terms of eight letters or more) is a misspelling; terms under five letters
    are matched exactly only. The longest exact term wins, then the fewest
    edits, then the first term given.
    """

    def __init__(self, terms: list[str]):
        self.terms = list(terms)
        self._children: list[dict[str, int]] = [{}]
        self._term: list[int] = [-1]
        self._reach = [0]  # edits allowed for the longest term below a node
        for k, term in enumerate(self.terms):
            edits, node = self._edits(term), 0
            self._reach[0] = max(self._reach[0], edits)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._term)
                    self._children.append({})
                    self._term.append(-1)
                    self._reach.append(0)
                node = self._children[node][letter]
                self._reach[node] = max(self._reach[node], edits)
            if self._term[node] < 0:
                self._term[node] = k
        self._ids: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._steps: list[dict[str, int]] = []
        self._exact: list[int] = []
        self._ends: list[tuple[int, int] | None] = []
        self._start = self._state({(0, 0)})

    @staticmethod
    def _edits(term: str) -> int:
        return 0 if len(term) < 5 else 1 if len(term) < 8 else 2

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number of the state that holds these (node, edits), with letters that the word may lack."""
        best: dict[int, int] = {}
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits > self._reach[node] or best.get(node, 99) <= edits:
                continue
            best[node] = edits
            todo += ((child, edits + 1) for child in self._children[node].values())
        key = frozenset(best.items())
        if key not in self._ids:
            self._ids[key] = len(self._sets)
            self._sets.append(key)
            self._steps.append({})
            self._exact.append(max((self._term[n] for n, e in key if e == 0), default=-1))
            ends = [
                (e, self._term[n]) for n, e in key if self._term[n] >= 0 and 0 < e <= self._edits(self.terms[self._term[n]])
            ]
            self._ends.append(min(ends, default=None))
        return self._ids[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._sets[state]:
            reached.add((node, edits + 1))
            for other, child in self._children[node].items():
                reached.add((child, edits + (other != letter)))
        self._steps[state][letter] = to = self._state(reached)
        return to

    def find(self, word: str) -> tuple[int, int] | None:
        """(index of the matched term, edits), or None."""
        state, exact = self._start, -1
        for letter in word:
            to = self._steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if self._exact[state] >= 0:
                exact = self._exact[state]
            if not self._sets[state]:
                break
        if exact >= 0:
            return exact, 0
        end = self._ends[state]
        return (end[1], end[0]) if end else None
