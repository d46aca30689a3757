"""Weighted acyclic automata: sorted phrases with their counts, sharing common beginnings and ends.

A phrase is a tuple of words, read from the first state.  The weights along
its path add up to its count.  A state is written as (weight if a phrase ends
there, else -1; its arcs as (word, weight, number of the next state)), in the
order of the words; the last state is the first one to read from.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

Phrase = tuple[str, ...]
State = tuple[int, tuple[tuple[str, int, int], ...]]


class CountAutomaton:
    """The smallest automaton of some phrases, built one by one from the sorted phrases."""

    def __init__(self, phrases: Iterable[tuple[Phrase, int]]):
        self.states: list[State] = []
        numbers: dict[State, int] = {}
        #: The states of the latest phrase, which may still grow: final weight and arcs.
        path: list[tuple[list[int], list[tuple[str, int, int]]]] = [([-1], [])]
        latest: Phrase = ()

        def close(depth: int) -> int:
            """Finish the states below ``depth``: their least weight moves up to the arc that leads there."""
            weight = number = 0
            while len(path) > depth + 1:
                weight, number = finish(*path.pop())
                path[-1][1].append((latest[len(path) - 1], weight, number))
            return number

        def finish(final: list[int], arcs: list[tuple[str, int, int]]) -> tuple[int, int]:
            least = min([w for _, w, _ in arcs] + [w for w in final if w >= 0], default=0)
            state = (final[0] - least if final[0] >= 0 else -1, tuple((word, w - least, n) for word, w, n in arcs))
            if state not in numbers:
                numbers[state] = len(self.states)
                self.states.append(state)
            return least, numbers[state]

        for phrase, count in phrases:
            same = next((i for i, (a, b) in enumerate(zip(phrase, latest)) if a != b), min(len(phrase), len(latest)))
            close(same)
            path += [([-1], []) for _ in phrase[same:]]
            path[-1][0][0] = count
            latest = phrase
        close(0)
        self.weight, number = finish(*path[0])
        if number != len(self.states) - 1:
            self.states.append(self.states[number])

    def phrases(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases with their counts, in order."""
        waiting = [((), self.weight, len(self.states) - 1)]
        while waiting:
            phrase, weight, number = waiting.pop()
            final, arcs = self.states[number]
            if final >= 0:
                yield phrase, weight + final
            waiting += [((*phrase, word), weight + w, n) for word, w, n in reversed(arcs)]

    def compose(self, counts: CountAutomaton) -> Iterator[tuple[Phrase, int, int]]:
        """Phrases that both have, with both weights; parts of either that the other lacks are never visited."""
        waiting = [((), self.weight, counts.weight, len(self.states) - 1, len(counts.states) - 1)]
        while waiting:
            phrase, own, other, a, b = waiting.pop()
            (own_final, own_arcs), (other_final, other_arcs) = self.states[a], counts.states[b]
            if own_final >= 0 and other_final >= 0:
                yield phrase, own + own_final, other + other_final
            if own_arcs and other_arcs:
                found = {word: (w, n) for word, w, n in other_arcs}
                waiting += [((*phrase, word), own + w, other + found[word][0], n, found[word][1])
                            for word, w, n in reversed(own_arcs) if word in found]

    def dump(self) -> bytes:
        return pickle.dumps((self.weight, self.states))

    @classmethod
    def load(cls, data: bytes) -> CountAutomaton:
        new = cls.__new__(cls)
        new.weight, new.states = pickle.loads(data)
        return new


def united(automata: Iterable[CountAutomaton]) -> Iterator[tuple[Phrase, int]]:
    """The phrases of all automata in order, with the sums of their counts."""
    for phrase, same in groupby(merge(*(a.phrases() for a in automata)), itemgetter(0)):
        yield phrase, sum(count for _, count in same)
