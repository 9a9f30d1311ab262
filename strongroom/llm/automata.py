"""Compile regular expressions over UTF-8 bytes into a single minimal, array-backed DFA."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in valid UTF-8, so no pattern matches across it.
SEPARATOR = 0xFF

_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """DFA with next states in ``transitions[state, byte]`` and matches in ``accepts[state, pattern]``."""

    start: int
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, content: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each from a speculative initial state.
        A mispredicted lane is rerun until it converges with its previous run, usually immediately.
        """
        padded = np.pad(
            content, (0, -len(content) % _LANE_BYTES), constant_values=SEPARATOR
        )
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        states = np.empty(bytes_by_step.shape, self.transitions.dtype)
        current = initial_states = np.full(
            bytes_by_step.shape[1], self.start, states.dtype
        )
        for step, step_bytes in enumerate(bytes_by_step):
            current = states[step] = table.take(
                current.astype(np.intp) << 8 | step_bytes
            )
        while len(lanes := np.flatnonzero(initial_states[1:] != states[-1, :-1]) + 1):
            current = initial_states[lanes] = states[-1, lanes - 1]
            for step, step_bytes in enumerate(bytes_by_step):
                current = self.transitions[current, step_bytes[lanes]]
                diverged = current != states[step, lanes]
                lanes = lanes[diverged]
                current = current[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = current
        return states.T.ravel()[: len(content)]


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile all patterns into one DFA using subset construction and minimisation.

    By default the DFA accepts at the end of each match that begins at the first input byte. With
    ``find_starts`` it expects reversed input and accepts wherever any match starts. Anchors,
    lookarounds, backreferences and lazy quantifiers are rejected. Character classes and
    case-insensitive matching support ASCII only.
    """
    nfa = _Nfa(len(patterns), backwards=find_starts)
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    entry_states = [
        nfa.sequence(tree, accept, tree.state.flags)
        for accept, tree in enumerate(trees)
    ]
    start_subset = nfa.closure(entry_states)
    if not start_subset.isdisjoint(range(len(patterns))):
        raise ValueError("a pattern must not match the empty text")
    # Group equivalent bytes into classes, which share a column until the final table is built.
    byte_masks = np.array(nfa.reads)
    _, representatives, byte_classes = np.unique(
        byte_masks, axis=1, return_index=True, return_inverse=True
    )
    states_by_class = [
        frozenset(np.flatnonzero(byte_masks[:, byte]).tolist())
        for byte in representatives
    ]
    restart_states = start_subset if find_starts else frozenset()

    subsets = [start_subset]
    subset_ids = {start_subset: 0}
    rows = []
    for subset in subsets:
        rows.append([])
        for class_states in states_by_class:
            next_subset = restart_states | nfa.closure(
                nfa.targets[s][0] for s in subset & class_states
            )
            if next_subset not in subset_ids:
                subset_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            rows[-1].append(subset_ids[next_subset])
    accepts = np.array(
        [[accept in subset for accept in range(len(patterns))] for subset in subsets]
    )
    start, transitions, accepts = _minimise_dfa(np.array(rows), accepts)
    state_dtype = np.min_scalar_type(len(transitions))
    return Automaton(
        start,
        transitions[:, byte_classes.ravel()].astype(state_dtype, order="C"),
        accepts,
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm, refining state equivalence classes until stable."""
    signatures, num_classes = accepts, 0
    while True:
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        classes = classes.ravel()
        if len(representatives) == num_classes:
            return (
                int(classes[0]),
                classes[transitions[representatives]],
                accepts[representatives],
            )
        signatures = np.column_stack([classes, classes[transitions]])
        num_classes = len(representatives)


class _Nfa:
    """Thompson NFA. Each state consumes a byte, has epsilon transitions, or accepts a pattern."""

    def __init__(self, num_patterns: int, backwards: bool):
        self._backwards = backwards
        self.reads = [[False] * 256] * num_patterns
        self.targets: list[list[int]] = [[] for _ in range(num_patterns)]
        self._free: set[int] = set()

    def sequence(self, tree: _parser.SubPattern, next_state: int, flags: int) -> int:
        """Add states that match ``tree`` and continue to ``next_state``; return the entry state."""
        for item in tree.data if self._backwards else reversed(tree.data):
            next_state = self._item(
                _parser.SubPattern(tree.state, [item]), next_state, flags
            )
        return next_state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting states in the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.targets[state] if state in self._free else []
        return frozenset(visited - self._free)

    def _item(self, tree: _parser.SubPattern, next_state: int, flags: int) -> int:
        opcode, args = tree.data[0]
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                matches = _compiler.compile(tree, flags).match
                byte_mask = [
                    byte != SEPARATOR and bool(matches(bytes([byte])))
                    for byte in range(256)
                ]
                return self._add([next_state], byte_mask)
            case "BRANCH":
                return self._add(
                    [self.sequence(branch, next_state, flags) for branch in args[1]]
                )
            case "SUBPATTERN":
                _, add_flags, del_flags, subpattern = args
                return self.sequence(
                    subpattern, next_state, (flags | add_flags) & ~del_flags
                )
            case "MAX_REPEAT":
                return self._repeat(*args, next_state, flags)
        raise ValueError(f"an automaton cannot express {opcode.name}")

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        tree: _parser.SubPattern,
        next_state: int,
        flags: int,
    ) -> int:
        entry = next_state
        if max_count == _parser.MAXREPEAT:
            entry = self._add([next_state])
            self.targets[entry].append(self.sequence(tree, entry, flags))
        else:
            for _ in range(max_count - min_count):
                entry = self._add([next_state, self.sequence(tree, entry, flags)])
        for _ in range(min_count):
            entry = self.sequence(tree, entry, flags)
        return entry

    def _add(self, targets: list[int], byte_mask: list[bool] | None = None) -> int:
        if byte_mask is None:
            self._free.add(len(self.targets))
        self.reads.append(byte_mask or [False] * 256)
        self.targets.append(targets)
        return len(self.targets) - 1
