"""Infer a string format from examples as a probabilistic automaton.

Implements ALERGIA (Carrasco and Oncina, 1994): build a frequency prefix tree from the examples,
then merge states with statistically compatible suffix distributions. Characters are mapped to
classes, so a model stores only the examples' shape and no secret content beyond a common prefix.
"""

import math
import os
import string
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import dataclass

# Hex letters have separate classes. Any character but an ASCII letter or digit is its own class.
_LETTER_CLASSES = ("abcdef", "ghijklmnopqrstuvwxyz")
_CLASSES = (string.digits, *_LETTER_CLASSES, *map(str.upper, _LETTER_CLASSES))
_TO_CLASS = {ord(member): members[0] for members in _CLASSES for member in members}
_CLASS_BITS = {members[0]: math.log2(len(members)) for members in _CLASSES}

_END = ""
_UNSEEN_BITS = 12.0
_MIN_PREFIX_EXAMPLES = 20


@dataclass(frozen=True)
class Format:
    """A string format, modelled as a literal prefix followed by a probabilistic automaton.

    ``moves`` is the transition table: the next state and cost in bits for each state and class.
    ``marks`` holds the characters in the examples other than ASCII letters and digits.
    """

    prefix: str
    shortest: int
    marks: frozenset[str]
    moves: list[dict[str, tuple[int, float]]]

    def admits(self, text: str) -> bool:
        return len(text) >= self.shortest and text.startswith(self.prefix)

    def log_likelihood(self, text: str) -> float:
        """Return the log-likelihood in bits, excluding the within-class cost all formats share.

        A literal prefix has no within-class cost, so those bits are added back. Transitions not
        seen in the examples incur a fixed penalty.
        """
        shape, state = text.translate(_TO_CLASS), 0
        bits = sum(_CLASS_BITS.get(symbol, 0) for symbol in shape[: len(self.prefix)])
        for symbol in (*shape[len(self.prefix) :], _END):
            state, cost = self.moves[state].get(symbol) or (state, _UNSEEN_BITS)
            bits -= cost
        return bits


class _State:
    __slots__ = ("counts", "next")

    def __init__(self):
        self.counts, self.next = Counter(), {}


def infer_format(examples: Sequence[str], significance: float = 0.001) -> Format:
    """Infer a format from distinct examples. A lower ``significance`` merges more states."""
    prefix = (
        os.path.commonprefix(examples) if len(examples) >= _MIN_PREFIX_EXAMPLES else ""
    )
    root = _build_prefix_tree(
        [example[len(prefix) :].translate(_TO_CLASS) for example in examples]
    )
    margin = math.sqrt(math.log(2 / significance) / 2)

    # Red-blue state merging: red states are permanent. Each frontier (blue) state is either
    # merged into a red state or promoted to red.
    red_states = {root: 0}
    while edge := _most_frequent_frontier_edge(red_states):
        parent, symbol = edge
        state = parent.next[symbol]
        if target := next(
            (red for red in red_states if _states_compatible(red, state, margin)), None
        ):
            parent.next[symbol] = target
            _merge_states(target, state)
        else:
            red_states[state] = len(red_states)

    transitions = [
        {
            symbol: (
                red_states[state.next.get(symbol, state)],
                math.log2(state.counts.total() / count),
            )
            for symbol, count in state.counts.items()
        }
        for state in red_states
    ]
    special_chars = frozenset("".join(examples)).difference(*_CLASSES)
    return Format(
        prefix, min(map(len, examples), default=0), special_chars, transitions
    )


def _build_prefix_tree(shapes: Sequence[str]) -> _State:
    root = _State()
    for shape in sorted(shapes):
        state = root
        for symbol in shape:
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[_END] += 1
    return root


def _most_frequent_frontier_edge(
    red_states: dict[_State, int],
) -> tuple[_State, str] | None:
    """Return the highest-count edge from a red state to a non-red state, if any."""
    edges = [
        (s, symbol)
        for s in red_states
        for symbol, child in s.next.items()
        if child not in red_states
    ]
    return max(edges, key=lambda edge: edge[0].counts[edge[1]], default=None)


def _states_compatible(red_state: _State, candidate: _State, margin: float) -> bool:
    """Check recursively that the states' symbol frequencies agree within the Hoeffding bound."""
    pairs = deque([(red_state, candidate)])
    while pairs:
        left, right = pairs.popleft()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = margin * (left_total**-0.5 + right_total**-0.5)
        if bound >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        pairs.extend(
            (left.next[s], child) for s, child in right.next.items() if s in left.next
        )
    return True


def _merge_states(red_state: _State, candidate: _State) -> None:
    pairs = [(red_state, candidate)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                pairs.append((target.next[symbol], child))
            else:
                target.next[symbol] = child
