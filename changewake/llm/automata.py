"""Probabilistic automata inferred from example strings by merging states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", 1994).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

# Transition table indexed by state (0 is initial): character -> (cost in bits, next state).
Automaton = list[dict[str, tuple[float, int]]]

_END = ""


class _State:
    """An automaton state with its transition counts (including end of string) and successors."""

    def __init__(self) -> None:
        self.visits = 0
        self.counts: Counter[str] = Counter()
        self.children: dict[str, _State] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton, merging states unless suffix distributions differ at ``significance``."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (parent, character, child)
        for parent in states
        for character, child in parent.children.items()
        if child not in states
    ]:
        parent, character, child = max(frontier, key=lambda edge: edge[2].visits)
        if compatible := [
            state for state in states if _are_compatible(state, child, hoeffding_factor)
        ]:
            target = max(compatible, key=lambda state: _merge_score(state, child))
            parent.children[character] = target
            _merge_states(target, child)
        else:
            states.append(child)

    state_ids = {state: index for index, state in enumerate(states)}
    return [
        {
            character: (
                math.log2(state.visits / count),
                state_ids[state.children.get(character, state)],
            )
            for character, count in state.counts.items()
        }
        for state in states
    ]


def cost_in_bits(automaton: Automaton, text: str) -> float:
    """Return the negative log2-likelihood of ``text``, or infinity if the automaton rejects it."""
    state, total = 0, 0.0
    for character in (*text, _END):
        if character not in automaton[state]:
            return math.inf
        bits, state = automaton[state][character]
        total += bits
    return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for character in (*example, _END):
            state.visits += 1
            state.counts[character] += 1
            if character != _END:
                if character not in state.children:
                    state.children[character] = _State()
                state = state.children[character]
    return root


def _are_compatible(target: _State, candidate: _State, hoeffding_factor: float) -> bool:
    """Apply Hoeffding's test to the transition frequencies of both states and their descendants."""
    pending = [(target, candidate)]
    while pending:
        left, right = pending.pop()
        bound = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        for character in left.counts.keys() | right.counts.keys():
            frequencies = [
                state.counts[character] / state.visits for state in (left, right)
            ]
            if max(frequencies) - min(frequencies) > bound:
                return False
        shared = left.children.keys() & right.children.keys()
        pending += [
            (left.children[character], right.children[character])
            for character in shared
        ]
    return True


def _merge_score(target: _State, candidate: _State) -> float:
    """Score a merge by log-likelihood, since a low-count candidate is compatible with any state."""
    return sum(
        count * math.log((target.counts[character] + 0.01) / (target.visits + 1))
        for character, count in candidate.counts.items()
    )


def _merge_states(target: _State, candidate: _State) -> None:
    pending = [(target, candidate)]
    while pending:
        dest, source = pending.pop()
        dest.visits += source.visits
        dest.counts.update(source.counts)
        for character, child in source.children.items():
            if dest.children.setdefault(character, child) is not child:
                pending.append((dest.children[character], child))
