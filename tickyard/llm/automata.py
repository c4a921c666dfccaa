"""Probabilistic automata learned from example strings with ALERGIA (Carrasco and Oncina, 1994).

Builds a prefix tree with symbol counts, then merges states whose suffix distributions are indistinguishable under
a Hoeffding test. A fixed prefix remains a chain of states, and a random suffix becomes a loop over its alphabet.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# End-of-string sentinel.
_END_SYMBOL = 0
CHARACTER_CLASSES = tuple(
    frozenset(characters.encode())
    for characters in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "+/=",
        "_-",
        ".",
    )
)


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transition table mapping a state and ASCII character to (cost in bits, next state). The initial state is 0."""

    moves: list[list[tuple[float, int]]]

    def bits(self, value: bytes) -> float:
        """Return the negative log2 probability of an ASCII string."""
        total, state, transitions = 0.0, 0, self.moves
        for symbol in value:
            cost, state = transitions[state][symbol]
            total += cost
        return total + transitions[state][_END_SYMBOL][0]


def learn_automaton(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Learn an automaton from example ASCII strings. A higher ``significance`` merges fewer states."""
    final_states = [_build_prefix_tree(examples)]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier(final_states):
        parent, symbol, candidate = max(
            frontier, key=lambda edge: edge[0].counts[edge[1]]
        )
        # A low-count state is compatible with any state, so try the parent first to keep it in the same field.
        target = next(
            (
                other
                for other in (parent, *final_states)
                if _are_compatible(other, candidate, margin)
            ),
            None,
        )
        if target is None:
            final_states.append(candidate)
        else:
            parent.successors[symbol] = target
            _merge_states(target, candidate)
    return _build_smoothed_automaton(final_states)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.successors.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _get_frontier(states: list[_State]) -> list[tuple[_State, int, _State]]:
    visited = set(states)
    edges = (
        (state, symbol, target)
        for state in states
        for symbol, target in state.successors.items()
    )
    return [edge for edge in edges if edge[2] not in visited]


def _are_compatible(target: _State, candidate: _State, margin: float) -> bool:
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = margin * (n_left**-0.5 + n_right**-0.5)
        if bound >= 1:
            continue
        diffs = {
            symbol: left.counts[symbol] / n_left - right.counts[symbol] / n_right
            for symbol in range(128)
        }
        # Individual characters in a random field are rare, so an alphabet change is only detectable per class.
        class_diffs = [
            sum(diffs[symbol] for symbol in symbols) for symbols in CHARACTER_CLASSES
        ]
        if max(map(abs, [*diffs.values(), *class_diffs])) > bound:
            return False
        shared_symbols = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in shared_symbols
        ]
    return True


def _merge_states(target: _State, candidate: _State) -> None:
    stack = [(target, candidate)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        for symbol, successor in source.successors.items():
            if dest.successors.setdefault(symbol, successor) is not successor:
                stack.append((dest.successors[symbol], successor))


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Build the automaton with Witten-Bell smoothing, favoring unseen characters from the observed classes."""
    total_counts = sum((state.counts for state in states), Counter())
    prior = [1e-3] * 128
    for symbols in (*CHARACTER_CLASSES, {_END_SYMBOL}):
        mean_count = sum(total_counts[symbol] for symbol in symbols) / len(symbols)
        for symbol in symbols:
            prior[symbol] += mean_count
    prior = [weight / sum(prior) for weight in prior]
    state_ids = {state: index for index, state in enumerate(states)}
    fallback_state = max(states, key=lambda state: state.counts.total())

    def build_transition(state: _State, symbol: int) -> tuple[float, int]:
        n_distinct = max(len(state.counts), 1)
        probability = (state.counts[symbol] + n_distinct * prior[symbol]) / (
            state.counts.total() + n_distinct
        )
        return (
            -math.log2(probability),
            state_ids[state.successors.get(symbol, fallback_state)],
        )

    return Automaton(
        [[build_transition(state, symbol) for symbol in range(128)] for state in states]
    )
