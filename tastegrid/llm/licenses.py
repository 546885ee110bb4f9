"""License detection using templates with optional and wildcard sections, compiled into word-level automata.

In a template, ``[words]`` is optional, ``(these | those)`` is an alternation, and ``<name:5>`` matches one
to five arbitrary words. All other text must match exactly. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased, so punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from tastegrid.llm.frames import text_or_empty, with_computed_columns
from tastegrid.llm.license_templates import TEMPLATES, LicenseTemplate
from tastegrid.llm.ragged import RaggedArray, word_hashes

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MARKUP = re.compile(r"<\w+:[1-9]\d*>|[\[\]()|<>]|[^\[\]()|<>]+")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_SCHEMA = (
    "n_words bigint, score double, "
    "matches array<struct<template: string, label: string, first_word: bigint, n_words: bigint>>"
)


class Transition(NamedTuple):
    """A transition that consumes ``word`` if set, and otherwise ``least`` to ``most`` arbitrary words."""

    source: int
    word: np.uint64 | None = None
    least: int = 0
    most: int = 0


class Automaton:
    """An acyclic NFA. State 0 is the start state, the last state accepts, and transitions only lead forward."""

    def __init__(self, markup: str):
        self._steps_into: list[list[Transition]] = [[]]
        self._compile(iter(_MARKUP.findall(markup)), 0, None)
        if self._accepts_without_wording():
            raise ValueError(f"the template has no mandatory wording: {markup!r}")

    def matches(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets into ``words.values`` of the shortest match at each matching position.

        All partial matches advance together: each state tracks the start and current position of those reaching it.
        """
        n_words = len(words.values)
        empty = np.zeros((0, 2), np.int64)
        # States in the start state's epsilon closure have a partial match at every position; these stay implicit.
        partials_by_state, start_closure = [empty], {0}
        for state, transitions in enumerate(self._steps_into[1:], 1):
            incoming = [empty]
            for transition in transitions:
                partials = partials_by_state[transition.source]
                if transition.source in start_closure and transition.most == 0:
                    start_closure.add(state)
                elif transition.source in start_closure:
                    positions = (
                        np.arange(n_words)
                        if transition.word is None
                        else np.flatnonzero(words.values == transition.word)
                    )
                    partials = np.concatenate(
                        [partials, np.column_stack([positions, positions])]
                    )
                if len(partials):
                    if transition.word is not None:
                        partials = partials[
                            words.values.take(partials[:, 1], mode="clip")
                            == transition.word
                        ]
                    incoming += [
                        partials + [0, count]
                        for count in range(transition.least, transition.most + 1)
                    ]
            partials_by_state.append(
                np.unique(np.concatenate(incoming), axis=0)
                if len(incoming) > 2
                else incoming[-1]
            )
        starts, ends = np.unique(partials_by_state[-1], axis=0).T
        within_doc = (
            ends <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        )
        starts, shortest_idx = np.unique(starts[within_doc], return_index=True)
        return starts, ends[within_doc][shortest_idx]

    def _compile(
        self, tokens: Iterator[str], entry_state: int, closing_token: str | None
    ) -> int:
        """Compile the tokens up to ``closing_token`` into states and return the last state."""
        exit_states, state = [entry_state] if closing_token == "]" else [], entry_state
        while (token := next(tokens, None)) != closing_token:
            if token in _CLOSING_BRACKETS:
                state = self._compile(tokens, state, _CLOSING_BRACKETS[token])
            elif token == "|":
                exit_states, state = [*exit_states, state], entry_state
            elif token in (None, "]", ")", "<", ">"):
                raise ValueError(f"unbalanced template markup at {token or 'the end'}")
            elif token.startswith("<"):
                state = self._add_state(
                    [Transition(state, None, 1, int(token[:-1].partition(":")[2]))]
                )
            else:
                for word in word_hashes(
                    RaggedArray.of_texts([token.encode()]), _SEPARATORS
                ).values:
                    state = self._add_state([Transition(state, word, 1, 1)])
        return self._add_state([Transition(source) for source in [*exit_states, state]])

    def _add_state(self, transitions: list[Transition]) -> int:
        self._steps_into.append(transitions)
        return len(self._steps_into) - 1

    def _accepts_without_wording(self) -> bool:
        reachable = [True]
        for transitions in self._steps_into[1:]:
            reachable.append(
                any(reachable[t.source] and t.word is None for t in transitions)
            )
        return reachable[-1]


@dataclass(frozen=True)
class LicenseScanner:
    """Finds all matches of ``templates`` in a text."""

    templates: Sequence[LicenseTemplate] = TEMPLATES

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_words``, ``matches``, their distinct sorted ``labels``, and ``score``.

        A match has a ``template``, ``label``, ``first_word`` (0-based) and ``n_words``. Matches may overlap and are
        sorted by start position, then template order. ``score`` is the fraction of words they cover. Text that is
        null or has no words has no matches and scores 0. Rows are independent; empty input returns an empty result.
        """
        if not self.templates:
            raise ValueError("a scan needs at least one template")
        automata = [Automaton(template.markup) for template in self.templates]
        names, labels = (
            [getattr(template, field) for template in self.templates]
            for field in ("name", "label")
        )

        def scan_batch(column: pa.Array) -> dict:
            words = word_hashes(RaggedArray.of_texts(column), _SEPARATORS)
            spans = [automaton.matches(words) for automaton in automata]
            starts, ends = map(np.concatenate, zip(*spans))
            order = np.argsort(starts, kind="stable")
            template_idx = np.repeat(
                np.arange(len(spans)), [len(positions) for positions, _ in spans]
            )[order]
            starts, ends = starts[order], ends[order]
            match_offsets = np.searchsorted(starts, words.offsets)

            max_ends = np.maximum.accumulate(np.append(0, ends))
            n_covered = RaggedArray(
                max_ends[1:] - np.maximum(starts, max_ends[:-1]), match_offsets
            ).reduce()
            first_words = starts - np.repeat(words.offsets[:-1], np.diff(match_offsets))
            fields = [
                pa.array(names).take(template_idx),
                pa.array(labels).take(template_idx),
                first_words,
                ends - starts,
            ]
            matches = pa.StructArray.from_arrays(
                fields, ["template", "label", "first_word", "n_words"]
            )
            matches = pa.ListArray.from_arrays(
                pa.array(match_offsets, pa.int32()), matches
            )
            return {
                "n_words": words.lengths,
                "score": n_covered / np.maximum(words.lengths, 1),
                "matches": matches,
            }

        scanned = with_computed_columns(
            docs, text_or_empty(), _SCHEMA, lambda: scan_batch
        )
        return scanned.withColumn("labels", sort_array(array_distinct("matches.label")))
