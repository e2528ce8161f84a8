"""License detection using text templates compiled into a word-level automaton.

A template is the license text with three kinds of markup:

* ``[words]`` is an optional section. Optional sections can be nested.
* ``{this|or that}`` matches one of the listed alternatives.
* ``{holder:12}`` is a wildcard that matches any 1 to 12 words.

All other words are required and must match exactly and in order. Only whitespace, ASCII
punctuation and ASCII case are ignored, so a single inserted "not" prevents a match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import to_lists, to_struct
from orderlake.llm.license_templates import TEMPLATES, LicenseTemplate
from orderlake.llm.texts import ALPHANUMERIC, Texts, apply_text_udf

_MARKUP_PATTERN = re.compile(r"(\[|\]|\{[^{}\[\]]*\})")
_WILDCARD_PATTERN = re.compile(r"\{\w+:([1-9]\d*)\}")
_SCAN_RESULT_SCHEMA = "struct<n_words:long,matches:array<struct<label:string,kind:string,start:long,words:long>>>"
_START_STATE = 1
_UNKNOWN_WORD = -1

# A match of this many words scores 0.5.
_SCORE_HALF_SATURATION = 4


class TemplateAutomaton:
    """An NFA with a start state and one state per template word. State sets are bitmasks."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._successors = [0]
        self._reading: dict[int, int] = defaultdict(int)
        self._reading_any = 0
        self._word_ids: dict[bytes, int] = {}
        self._template_of: dict[int, int] = {}
        self._accepting = 0
        for template_idx, template in enumerate(templates):
            end_states = self._compile(template.markup)
            self._accepting |= end_states
            self._template_of |= dict.fromkeys(_members(end_states), template_idx)
        self._vocabulary = pa.array(list(self._word_ids), pa.binary())
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._kinds = pa.array([template.kind for template in templates], pa.string())
        self._openings = self._opening_pairs()

    def scan(self, texts: Texts) -> pa.Array:
        """Return each text's word count and matches, prefiltering on templates' leading bigrams."""
        words = texts.lowered().words(texts.is_in(ALPHANUMERIC))
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        starts = np.flatnonzero(
            (word_ids[:-1] != _UNKNOWN_WORD) & (word_ids[1:] != _UNKNOWN_WORD)
        )
        bigrams = word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1]
        starts = starts[np.isin(bigrams, self._openings)]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        # With an optional prefix, several matches can share an end. Keep the earliest start.
        matches_by_end: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for start, text_idx in zip(starts.tolist(), text_indices.tolist()):
            for template_idx, length in self._run(
                memoryview(word_ids[start : words.bounds[text_idx + 1]])
            ):
                matches_by_end.setdefault(
                    (template_idx, start + length),
                    (text_idx, template_idx, start, length),
                )
        text_idx, template_idx, start, length = (
            np.array(list(matches_by_end.values()), np.int64).reshape(-1, 4).T
        )
        matches = to_struct(
            label=self._labels.take(template_idx),
            kind=self._kinds.take(template_idx),
            start=start - words.bounds[text_idx],
            words=length,
        )
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return to_struct(
            n_words=np.diff(words.bounds), matches=to_lists(matches, bounds)
        )

    def _run(self, word_ids: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Return (template index, longest match length) for each template matching a prefix."""
        states, longest_matches = _START_STATE, {}
        for length, word_id in enumerate(word_ids, 1):
            states = self._after(states) & (self._reading[word_id] | self._reading_any)
            if not states:
                break
            for state in _members(states & self._accepting):
                longest_matches[self._template_of[state]] = length
        return iter(longest_matches.items())

    def _after(self, states: int) -> int:
        next_states = 0
        for state in _members(states):
            next_states |= self._successors[state]
        return next_states

    def _compile(self, markup: str) -> int:
        """Add a template to the automaton and return its accepting states."""
        end_states, optional_stack = _START_STATE, []
        for part in _MARKUP_PATTERN.split(markup):
            if part == "[":
                optional_stack.append(end_states)
            elif part == "]" and optional_stack:
                end_states |= optional_stack.pop()
            elif wildcard := _WILDCARD_PATTERN.fullmatch(part):
                last_states, end_states = end_states, 0
                for _ in range(int(wildcard[1])):
                    last_states = self._add_state(last_states)
                    end_states |= last_states
                self._reading_any |= end_states
            elif part != "]" and _MARKUP_PATTERN.fullmatch(part):
                predecessors, end_states = end_states, 0
                for alternative in part.split("|"):
                    end_states |= self._add_words(predecessors, alternative)
            elif re.search(r"[]{}]", part):
                raise ValueError(f"unbalanced markup in {markup!r}")
            else:
                end_states = self._add_words(end_states, part)
        if optional_stack:
            raise ValueError(f"unbalanced markup in {markup!r}")
        return end_states

    def _add_words(self, end_states: int, phrase: str) -> int:
        texts = Texts.of([phrase]).lowered()
        for word in texts.words(texts.is_in(ALPHANUMERIC)).values.to_pylist():
            end_states = self._add_state(end_states)
            self._reading[
                self._word_ids.setdefault(word, len(self._word_ids))
            ] |= end_states
        return end_states

    def _add_state(self, predecessors: int) -> int:
        new_state_bit = 1 << len(self._successors)
        self._successors.append(0)
        for state in _members(predecessors):
            self._successors[state] |= new_state_bit
        return new_state_bit

    def _opening_pairs(self) -> np.ndarray:
        first_states = self._after(_START_STATE)
        if (first_states | self._after(first_states)) & self._reading_any or (
            _START_STATE | first_states
        ) & self._accepting:
            raise ValueError("every template must begin with two spelled-out words")
        successors_by_word = {
            word_id: self._after(first_states & states)
            for word_id, states in self._reading.items()
        }
        bigrams = (
            first_word_id << 32 | second_word_id
            for first_word_id, next_states in successors_by_word.items()
            if next_states
            for second_word_id, states in self._reading.items()
            if states & next_states
        )
        return np.fromiter(bigrams, np.int64)


def _members(states: int) -> Iterator[int]:
    while states:
        highest_bit = states.bit_length() - 1
        yield highest_bit
        states ^= 1 << highest_bit


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, sorted ``labels`` and ``score`` per row.

    Each match has its template's ``label`` and ``kind``, a zero-based word offset ``start`` and a
    length in ``words``. Matches of different templates may overlap; all are returned, ordered by
    start. The score grows from 0 towards 1 with the longest match, since full license text is
    stronger evidence than a name. Texts are never truncated, and null text is treated as empty.
    Null and duplicate ids are preserved; other columns are ignored. No shuffle is required.
    """
    scanned = docs.select(
        "doc_id",
        apply_text_udf(TemplateAutomaton(templates).scan, _SCAN_RESULT_SCHEMA).alias(
            "scan"
        ),
    )
    max_match_length = F.coalesce(F.array_max("scan.matches.words"), F.lit(0))
    return scanned.select(
        "doc_id",
        "scan.*",
        F.array_sort(F.array_distinct("scan.matches.label")).alias("labels"),
        (max_match_length / (max_match_length + _SCORE_HALF_SATURATION)).alias("score"),
    )
