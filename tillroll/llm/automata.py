"""Minimal acyclic automata that map phrases to counts.

A phrase is a byte string of words with a zero byte between them. States are
``(count of the phrase that ends here, {next word: state number})``. Every
state's followers come before it, and the last one is where phrases start.
States from which the same phrases follow with the same counts are stored once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

BREAK = b"\0"

Automaton = list[tuple[int, dict[bytes, int]]]


def build(entries: Iterable[tuple[bytes, int]]) -> Automaton:
    """The automaton of sorted (phrase, count) pairs, built in one pass.

    Once the next phrase leaves a path, the states behind can't change any more.
    They are then looked up among the finished ones, so only one open path is
    kept beside the finished states. Most phrases differ from the one before in
    their last word only, which ends a state without followers.
    """
    states: Automaton = []
    known: dict[tuple | int, int] = {}
    counts, arcs = [0], [{}]
    last: list[bytes] = []
    above = None

    def finish(depth: int) -> None:
        while len(last) > depth:
            state = (counts.pop(), arcs.pop())
            number = known.setdefault((state[0], *state[1].items()) if state[1] else state[0], len(states))
            if number == len(states):
                states.append(state)
            arcs[-1][last.pop()] = number

    for phrase, count in entries:
        cut = phrase.rfind(BREAK) + 1
        if phrase[:cut] == above:
            word = phrase[cut:]
            if word == last[-1]:
                counts[-1] += count
                continue
            number = known.setdefault(counts[-1], len(states))
            if number == len(states):
                states.append((counts[-1], {}))
            arcs[-2][last[-1]] = number
            last[-1], counts[-1] = word, count
            continue
        above = phrase[:cut]
        words = phrase.split(BREAK)
        shared = 0
        for a, b in zip(words, last):
            if a != b:
                break
            shared += 1
        finish(shared)
        for word in words[shared:]:
            last.append(word)
            counts.append(0)
            arcs.append({})
        counts[-1] += count
    finish(0)
    states.append((counts[0], arcs[0]))
    return states


def items(automaton: Automaton) -> Iterator[tuple[bytes, int]]:
    """All phrases with a count, in no particular order."""
    waiting = [(b"", automaton[-1][1])]
    while waiting:
        start, arcs = waiting.pop()
        for word, number in arcs.items():
            count, followers = automaton[number]
            if count:
                yield start + word, count
            if followers:
                waiting.append((start + word + BREAK, followers))


def union(automata: Iterable[Automaton], least: int = 1) -> Automaton:
    """The automaton of all phrases with the sums of their counts, if these reach ``least``."""
    total: dict[bytes, int] = {}
    for automaton in automata:
        for phrase, count in items(automaton):
            total[phrase] = total.get(phrase, 0) + count
    return build(sorted((p, c) for p, c in total.items() if c >= least))


def compose(asked: Automaton, counted: Automaton) -> Automaton:
    """The phrases of ``asked`` with their counts in ``counted``, found on one walk through both."""
    found = []
    waiting = [(b"", len(asked) - 1, len(counted) - 1)]
    while waiting:
        phrase, a, c = waiting.pop()
        if asked[a][0] and counted[c][0]:
            found.append((phrase[1:], counted[c][0]))
        followers = counted[c][1]
        waiting += [(phrase + BREAK + w, n, followers[w]) for w, n in asked[a][1].items() if w in followers]
    return build(sorted(found))


def dump(automaton: Automaton) -> bytes:
    """The automaton as bytes, for tasks of the same job."""
    return pickle.dumps(automaton, pickle.HIGHEST_PROTOCOL)


load = pickle.loads
