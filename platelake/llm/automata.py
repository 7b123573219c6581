"""Infer probabilistic automata from example strings by state merging.

States in the examples' prefix tree are merged when their suffix distributions are indistinguishable
under the Hoeffding bound, which reduces the tree to a small cyclic automaton (Carrasco and Oncina,
"Learning stochastic regular grammars by means of a state merging method", 1994).
"""

import math
from collections import Counter
from collections.abc import Iterable

END = "$"

# Transition table: automaton[state][symbol] is (next state, log2 probability). The start state is 0.
Automaton = list[dict[str, tuple[int, float]]]

_SIGNIFICANCE = 0.05
# Additive smoothing pseudocount per state and symbol, so that no string has zero probability.
_PRIOR_COUNT = 0.05


class _State:
    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def infer_automaton(examples: Iterable[str], alphabet: str) -> Automaton:
    """Infer an automaton from strings over `alphabet`. The result is independent of input order."""
    states = [_prefix_tree(sorted(examples))]
    symbols = alphabet + END
    while frontier := _frontier(states):
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].counts[transition[1]]
        )
        state = parent.next[symbol]
        if compatible_states := [
            other for other in states if _are_compatible(other, state)
        ]:
            target = max(
                compatible_states,
                key=lambda other: _state_log_likelihood(other, state, symbols),
            )
            parent.next[symbol] = target
            _merge_states(target, state)
        else:
            states.append(state)
    # Symbols never observed in a state become self-loops.
    return [
        {
            symbol: (
                states.index(state.next.get(symbol, state)),
                _transition_log_prob(state, symbol, symbols),
            )
            for symbol in symbols
        }
        for state in states
    ]


def log_likelihood(automaton: Automaton, string: str) -> float:
    """Return the log2 probability that the automaton emits `string` and terminates."""
    state, total = 0, 0.0
    for symbol in string + END:
        state, log_prob = automaton[state][symbol]
        total += log_prob
    return total


def _prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[END] += 1
    return root


def _frontier(states: list[_State]) -> list[tuple[_State, str]]:
    """Return the transitions from the automaton's `states` to unmerged prefix tree states."""
    transitions = [(state, symbol) for state in states for symbol in state.next]
    return [
        (state, symbol)
        for state, symbol in transitions
        if state.next[symbol] not in states
    ]


def _transition_log_prob(state: _State, symbol: str, symbols: str) -> float:
    smoothed_total = state.counts.total() + _PRIOR_COUNT * len(symbols)
    return math.log2((state.counts[symbol] + _PRIOR_COUNT) / smoothed_total)


def _state_log_likelihood(target: _State, source: _State, symbols: str) -> float:
    """Return the log-likelihood of the symbol counts of `source` under the distribution of `target`."""
    return sum(
        count * _transition_log_prob(target, symbol, symbols)
        for symbol, count in source.counts.items()
    )


def _are_compatible(state: _State, subtree: _State) -> bool:
    """Check whether two states and all their corresponding successors pass the Hoeffding test."""
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target_total = target.counts.total()
        source_total = source.counts.total()
        bound = math.sqrt(math.log(2 / _SIGNIFICANCE) / 2) * (
            target_total**-0.5 + source_total**-0.5
        )
        for symbol in target.counts.keys() | source.counts.keys():
            if (
                abs(
                    target.counts[symbol] / target_total
                    - source.counts[symbol] / source_total
                )
                > bound
            ):
                return False
        # With a single observation the bound exceeds any possible difference, so skip successors.
        if source_total > 1:
            pairs += [
                (target.next[key], source.next[key])
                for key in source.next
                if key in target.next
            ]
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    """Merge the counts and transitions of `subtree` into `state` and its matching successors."""
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                pairs.append((target.next[symbol], child))
            else:
                target.next[symbol] = child
