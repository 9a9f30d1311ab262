"""Detect and redact credentials using one deterministic finite automaton (DFA) for all rules.

A single right-to-left pass over the bytes finds the match start positions for every rule, at a cost
independent of the number of rules. Only the matches are rescanned, to find their end positions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.automata import SEPARATOR, Automaton, compile_patterns
from strongroom.llm.tasks import map_texts

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A ``secret`` pattern preceded by an optional ``context`` pattern. A span covers both.

    A rule's matches are leftmost-longest and non-overlapping. A match whose secret is shorter than
    ``min_length`` bytes is discarded, but still consumes its input.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of other common credentials.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[\w-]+", 39),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, context=r"Bearer +"),
    Rule("url_login", r"[^\s:/@]+@", 4, context=r"://[^\s:/@]+:"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretSpan(NamedTuple):
    """The location of a match as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return all secret spans in the full text, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. A null or empty text has no spans.
    """
    scanner = _get_scanner(tuple(rules))
    return map_texts(
        text, scanner.spans, "array<struct<kind: string, start: long, end: long>>"
    )


def redact_secrets(
    documents_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets in ``text`` with the placeholder, merging overlapping spans.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """
    scanner = _get_scanner(tuple(rules))

    def redact_texts(texts: pa.Array) -> list[str | None]:
        return [
            (
                placeholder.join(_iter_text_between_spans(text.as_py(), spans))
                if spans
                else None
            )
            for text, spans in zip(texts, scanner.spans(texts))
        ]

    redacted_text = map_texts("text", redact_texts, "string")
    return documents_df.withColumn("text", F.coalesce(redacted_text, "text"))


class SecretScanner:
    """Scans texts for secrets. The rules are compiled once and the automata are sent to the tasks."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.combined = compile_patterns(patterns, find_starts=True)
        self._measures = [
            compile_patterns([pattern, rule.context] if rule.context else [pattern])
            for pattern, rule in zip(patterns, rules)
        ]

    def spans(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return the secret spans found in each text."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        text_starts = np.cumsum([0, *(len(content) + 1 for content in contents)])
        spans_by_text = [[] for _ in contents]
        for start, rule_index, end in sorted(
            self._matches(bytes([SEPARATOR]).join(contents))
        ):
            text_index = int(np.searchsorted(text_starts, start, "right")) - 1
            offset = int(text_starts[text_index])
            spans_by_text[text_index].append(
                SecretSpan(self._rules[rule_index].kind, start - offset, end - offset)
            )
        return list(map(_to_code_point_spans, contents, spans_by_text))

    def _matches(self, content: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.combined.states(np.frombuffer(content, np.uint8)[::-1])[::-1]
        match_starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        for rule_index, (rule, automaton) in enumerate(
            zip(self._rules, self._measures)
        ):
            rule_starts = match_starts[
                self.combined.accepts[states[match_starts], rule_index]
            ]
            end = 0
            while (next_index := np.searchsorted(rule_starts, end)) < len(rule_starts):
                start = int(rule_starts[next_index])
                secret_start, end = _find_secret_bounds(automaton, content, start)
                if end - secret_start >= rule.min_length:
                    yield start, rule_index, end


@lru_cache(maxsize=8)
def _get_scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _find_secret_bounds(
    automaton: Automaton, content: bytes, start: int
) -> tuple[int, int]:
    """Return the start and end byte offsets of the secret in the longest match at ``start``."""
    transitions = automaton.transitions.data
    accepts = automaton.accepts.tolist()
    state = automaton.start
    dead_state = transitions[automaton.start, SEPARATOR]
    context_end = secret_start = end = start
    for position, byte in enumerate(memoryview(content)[start:], start + 1):
        if (state := transitions[state, byte]) == dead_state:
            break
        accepts_match, *accepts_context = accepts[state]
        if accepts_match:
            secret_start, end = context_end, position
        if any(accepts_context):
            context_end = position
    return secret_start, end


def _to_code_point_spans(content: bytes, spans: list[SecretSpan]) -> list[SecretSpan]:
    if not spans or content.isascii():
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) >> 6 == 0b10)
    bounds = np.array([span[1:] for span in spans])
    bounds -= np.searchsorted(continuation_offsets, bounds)
    return [
        SecretSpan(span.kind, *offsets) for span, offsets in zip(spans, bounds.tolist())
    ]


def _iter_text_between_spans(text: str, spans: list[SecretSpan]) -> Iterator[str]:
    position = 0
    for span in spans:
        if span.start >= position:
            yield text[position : span.start]
        position = max(position, span.end)
    yield text[position:]
