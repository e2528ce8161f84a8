"""Detect benchmark contamination in a corpus, including copies with other numbers, names or units.

Each question is normalized to a template by replacing numbers, names and units with typed
placeholders (slots). Sliding windows of template words (n-grams) are hash-joined between corpus and
benchmark, and the hits are aligned into passages. A passage matches only if its slots are
substituted consistently: if the benchmark has Tom three times, the copy must use one name for all
three. Plain lowercase n-grams are also joined, so a change of case cannot hide a copy.
"""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh64_intdigest

from orderlake.llm import slot_words
from orderlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    find_indices,
    concat_ranges,
)
from orderlake.llm.texts import (
    Texts,
    build_byte_mask,
    apply_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from orderlake.operators.skew import salted_join
from orderlake.scratch import store

# Maximum amount of benchmark text to index at once. The index is about ten times as large.
BLOCK_BYTES = 8 * 2**20

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = pa.array([None, "<number>", "<name>", "<unit>"])
_DIGIT = build_byte_mask(rb"\d")
_SEPARATOR = build_byte_mask(rb"[.,]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SLOTS_PER_WINDOW = 16
_PAIRS_PER_BATCH = 2**18

_MATCH_TYPE = pa.struct(
    {
        "matched_words": pa.int64(),
        "coverage": pa.float64(),
        "changed_slots": pa.int64(),
        "start": pa.int64(),
        "item_id": pa.int64(),
    }
)
_MATCH_RESULT_SCHEMA = pa.schema({"digest": pa.string(), "match": _MATCH_TYPE})


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for treating a passage as a copy of a benchmark item.

    The matching windows, each ``window`` words long, must cover ``min_words`` words of the item, or
    all of a shorter item. A passage with changed slots needs ``min_fixed_words`` fixed
    (non-placeholder) words, and an item with fewer words than that is too short to detect. At least
    a ``min_consistency`` fraction of the passage's slots must follow a single substitution.
    """

    window: int = 8
    min_words: int = 13
    min_fixed_words: int = 4
    min_consistency: float = 0.9


class _MatchRun(NamedTuple):
    """A run of ``size`` benchmark words at ``place`` that matches a text at ``place + shift``."""

    shift: int
    place: int
    size: int
    is_plain: bool
    has_fixed_word: bool


@dataclass(frozen=True)
class _Canonical:
    """Dictionary-encoded texts, with the kind, plain form and template form of each word."""

    codes: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray
    plain: pa.Array
    template: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> "_Canonical":
        in_word = texts.in_prose_word()
        is_digit = texts.is_in(_DIGIT)
        in_word[1:-1] |= is_digit[:-2] & texts.is_in(_SEPARATOR)[1:-1] & is_digit[2:]
        words = texts.words(in_word)
        encoded = words.values.dictionary_encode()
        raw_words = encoded.dictionary.cast(pa.string())
        plain = pc.utf8_lower(raw_words)

        def is_in(word_list: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(plain, pa.array(word_list)))

        is_number = np.asarray(
            pc.ascii_is_decimal(pc.utf8_slice_codeunits(plain, 0, 1))
        )
        is_number = is_number | is_in(slot_words.NUMBER_WORDS)
        is_name = np.asarray(pc.utf8_is_title(raw_words)) & ~is_in(
            slot_words.SENTENCE_OPENERS
        )
        is_unit = is_in(slot_words.UNIT_WORDS)
        kinds = np.select([is_number, is_unit, is_name], [_NUMBER, _UNIT, _NAME], _WORD)
        template = pc.coalesce(_PLACEHOLDERS.take(kinds), plain)
        return cls(
            encoded.indices.to_numpy(),
            words.bounds,
            kinds.astype(np.int8),
            plain,
            template,
        )

    def symbols(self, vocabulary: pa.Array) -> Iterator[np.ndarray]:
        """Yield 1-based ``vocabulary`` indices (0 if absent) for plain, then template words."""
        forms = pa.concat_arrays([self.plain, self.template]).dictionary_encode()
        vocab_ids = (
            find_indices(vocabulary, forms.dictionary)[forms.indices.to_numpy()] + 1
        )
        return (form[self.codes] for form in vocab_ids.astype(np.uint64).reshape(2, -1))

    def hashed(self) -> Iterator[np.ndarray]:
        """Like :meth:`symbols`, but yield hashes so that tasks need no shared vocabulary."""
        for form in (self.plain, self.template):
            word_bytes = form.cast(pa.binary()).to_pylist()
            yield np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64, len(form))[
                self.codes
            ]


def _hash_windows(
    symbols: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the hashes of the windows starting at every word."""
    hashes = np.ones(len(symbols) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = hashes[:-1]
        hashes += symbols[size - 1 :]
        hashes *= _HASH_MULTIPLIER
        if size in sizes:
            yield size, hashes


@dataclass(frozen=True)
class _Index:
    """Inverted index from sorted benchmark window ``hashes`` to word positions (``places``).

    ``is_worded`` flags the positions whose window contains at least one fixed word.
    """

    item_ids: list[int | None]
    bounds: np.ndarray
    words: pa.Array
    kinds: np.ndarray
    is_worded: np.ndarray
    vocabulary: pa.Array
    sizes: list[int]
    hashes: np.ndarray
    places: np.ndarray
    may_hold: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, rules: MatchRules) -> "_Index":
        words = _Canonical.of(Texts.of(items["text"].to_pylist()))
        vocabulary = pa.concat_arrays([words.plain, words.template]).unique()
        kinds = words.kinds[words.codes]
        item_idx = offsets_to_segment_ids(words.bounds)
        size_at = np.minimum(np.diff(words.bounds), rules.window)[item_idx]
        in_bounds = np.arange(len(item_idx)) + size_at <= words.bounds[item_idx + 1]
        sizes = np.unique(size_at[size_at >= rules.min_fixed_words]).tolist()
        fixed_cumsum = np.append(0, np.cumsum(kinds == _WORD))
        has_fixed = (
            fixed_cumsum.take(np.arange(len(item_idx)) + size_at, mode="clip")
            > fixed_cumsum[:-1]
        )
        windows = [np.empty((0, 2), np.uint64)]
        for symbols in words.symbols(vocabulary):
            for size, hashes in _hash_windows(symbols, sizes):
                positions = np.flatnonzero(in_bounds & (size_at == size))
                windows.append(
                    np.column_stack([hashes[positions], positions.astype(np.uint64)])
                )
        hashes, positions = np.unique(np.concatenate(windows), axis=0).T.copy()
        bloom_filter = np.zeros(
            1 << (_FILTER_SLOTS_PER_WINDOW * len(hashes) + 1).bit_length(), bool
        )
        bloom_filter[_get_filter_slots(hashes, bloom_filter)] = True
        ids = items["item_id"].to_pylist()
        plain = words.plain.take(words.codes)
        bounds = words.bounds
        positions = positions.astype(np.int64)
        return cls(
            ids,
            bounds,
            plain,
            kinds,
            has_fixed,
            vocabulary,
            sizes,
            hashes,
            positions,
            bloom_filter,
        )

    def search(self, texts: Texts, rules: MatchRules) -> pa.Array:
        """Return, for each text, the best matching passage for every item it copies."""
        words = _Canonical.of(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, runs_by_item in self._join(words):
            for item, runs in runs_by_item.items():
                length = self.bounds[item + 1] - self.bounds[item]
                item_id = self.item_ids[item]
                scores = (
                    self._weigh(alignment, words, rules)
                    for alignment in _align_runs(runs, rules)
                )
                matched, changed, start = min(
                    scores, key=lambda score: (-score[0], *score[1:])
                )
                if matched >= min(length, rules.min_words):
                    start -= words.bounds[text_idx]
                    matches[text_idx].append(
                        (matched, matched / length, changed, start, item_id)
                    )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _join(
        self, words: _Canonical
    ) -> Iterator[tuple[int, dict[int, list[_MatchRun]]]]:
        """Yield the index of each text with matching windows, and its runs grouped by item."""
        hits = [np.empty((0, 5), np.int64)]
        for form, symbols in enumerate(words.symbols(self.vocabulary)):
            for size, hashes in _hash_windows(symbols, self.sizes):
                starts = np.flatnonzero(
                    self.may_hold[_get_filter_slots(hashes, self.may_hold)]
                )
                first = np.searchsorted(self.hashes, hashes[starts])
                counts = np.searchsorted(self.hashes, hashes[starts], "right") - first
                in_bounds = (
                    starts + size
                    <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
                )
                columns = np.broadcast_arrays(starts, first, counts, form, size)
                hits.append(np.column_stack(columns)[in_bounds & (counts > 0)])
        hits = np.concatenate(hits)
        hits = hits[np.argsort(hits[:, 0])]
        bounds = np.searchsorted(hits[:, 0], words.bounds)
        for text_idx in np.flatnonzero(np.diff(bounds)):
            yield text_idx, self._runs(hits[bounds[text_idx] : bounds[text_idx + 1]])

    def _runs(self, hits: np.ndarray) -> dict[int, list[_MatchRun]]:
        """Expand hits to item positions in bounded batches and merge adjacent ones into runs."""
        runs = defaultdict(list)
        candidates = self._suspects(hits)
        if not len(candidates):
            return runs
        for chunk_range in iter_chunk_ranges(
            sizes_to_offsets(hits[:, 2]), _PAIRS_PER_BATCH
        ):
            chunk = hits[slice(*chunk_range)]
            positions = self.places[concat_ranges(chunk[:, 1], chunk[:, 2])]
            starts, _, _, forms, sizes = np.repeat(chunk, chunk[:, 2], axis=0).T
            items = np.searchsorted(self.bounds, positions, "right") - 1
            pairs = np.stack([positions, starts - positions, forms, items, sizes])
            pairs = pairs.T[np.lexsort(pairs)]
            continues_run = (np.diff(pairs, axis=0) == [1, 0, 0, 0, 0]).all(axis=1)
            run_starts = np.flatnonzero(np.append(True, ~continues_run))
            pairs[run_starts, 4] += np.diff(run_starts, append=len(pairs)) - 1
            has_fixed = np.logical_or.reduceat(self.is_worded[pairs[:, 0]], run_starts)
            merged = np.column_stack([pairs[run_starts], has_fixed])[
                np.isin(pairs[run_starts, 3], candidates)
            ]
            for position, shift, form, item, size, has_fixed_word in merged.tolist():
                runs[item].append(
                    _MatchRun(shift, position, size, form == 0, bool(has_fixed_word))
                )
        return runs

    def _suspects(self, hits: np.ndarray) -> np.ndarray:
        """Return the candidate items: those matching on more than placeholders, as any copy must."""
        informative = hits[(hits[:, 3] == 0) | self.is_worded[self.places[hits[:, 1]]]]
        positions = self.places[
            concat_ranges(*np.unique(informative[:, 1:3], axis=0).T)
        ]
        return np.unique(np.searchsorted(self.bounds, positions, "right") - 1)

    def _weigh(
        self, alignment: dict[int, int], words: _Canonical, rules: MatchRules
    ) -> tuple[int, ...]:
        """Return a passage's matched word count (0 if rejected), changed slot count and start."""
        slots = np.array(
            [pos for pos in alignment if self.kinds[pos] != _WORD], np.int64
        )
        originals = self.words.take(slots).to_pylist()
        replacements = words.plain.take(
            words.codes[[alignment[pos] for pos in slots]]
        ).to_pylist()
        substitutions = Counter(
            zip(self.kinds[slots].tolist(), originals, replacements)
        )
        is_consistent = _count_consistent_slots(
            substitutions
        ) >= rules.min_consistency * len(slots)
        changed = sum(old != new for old, new in zip(originals, replacements))
        is_informative = (
            not changed or len(alignment) - len(slots) >= rules.min_fixed_words
        )
        return (
            len(alignment) if is_consistent and is_informative else 0,
            changed,
            min(alignment.values()),
        )


def _get_filter_slots(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)


def _align_runs(runs: list[_MatchRun], rules: MatchRules) -> Iterator[dict[int, int]]:
    """Group runs with similar shifts into alignments that map item positions to text positions.

    Plain runs and runs with a fixed word are also aligned separately, so that inconsistent slots
    next to a copy cannot cause a false negative. A list of numbers matches itself at many shifts,
    so the longest run takes precedence where runs overlap.
    """
    plain_runs = [run for run in runs if run.is_plain]
    fixed_word_runs = [run for run in runs if run.has_fixed_word]
    for sorted_runs in {
        tuple(sorted(subset)) for subset in (plain_runs, fixed_word_runs, runs)
    }:
        group: list[_MatchRun] = []
        for run, next_run in itertools.pairwise([*sorted_runs, None]):
            group.append(run)
            if next_run is None or next_run.shift - run.shift >= rules.min_fixed_words:
                yield {
                    pos: pos + shift
                    for shift, start, size, *_ in sorted(group, key=lambda r: r.size)
                    for pos in range(start, start + size)
                }
                group = []


def _count_consistent_slots(substitutions: Counter) -> int:
    """Count the slots that follow a single substitution in which distinct names stay distinct."""
    replaced = set()
    used_replacements = set()
    num_consistent = 0
    for (kind, original, replacement), count in substitutions.most_common():
        if original not in replaced and not (
            kind == _NAME and replacement in used_replacements
        ):
            replaced.add(original)
            used_replacements.add(replacement)
            num_consistent += count
    return num_consistent


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and benchmark ``matches`` (longest first) for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each match holds ``matched_words``, their
    ``coverage`` of the item, the number of ``changed_slots``, the 0-based word offset ``start`` and
    the ``item_id``. Case, punctuation and whitespace are ignored. Texts are never truncated. A null
    or empty text or item matches nothing. Items are deduplicated, and null ids are reported as
    null. Duplicate documents are all returned; other columns are ignored.
    """
    results = _with_matches(docs, F.col("doc_id"), benchmark, rules).toDF(
        "doc_id", "matches"
    )
    matches = F.sort_array("matches", asc=False).alias("matches")
    return results.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), matches
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    results = _with_matches(docs, F.struct("*"), benchmark, rules)
    return results.where(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame, row: Column, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the ``row`` and ``matches`` of each document.

    A benchmark that fits in one block is broadcast to avoid a shuffle. A larger one stays
    distributed, and its matches are joined back to the documents on the text digest.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES
    )
    if blocks == 1:
        index = docs.sparkSession.sparkContext.broadcast(
            vars(_Index.of(items.toArrow(), rules))
        )
        matches_type = from_arrow_type(pa.list_(_MATCH_TYPE))
        matches = apply_text_udf(
            lambda texts: _Index(**index.value).search(texts, rules), matches_type
        )
        return docs.select(row.alias("row"), matches.alias("matches"))
    digest = F.sha2(sanitize_text(), 256).alias("digest")
    candidates = _find_candidate_items(
        docs.select(digest, sanitize_text().alias("text")), items, blocks, rules
    )
    verified = candidates.mapInArrow(
        partial(_verify_candidates, rules=rules),
        from_arrow_schema(_MATCH_RESULT_SCHEMA),
    )
    matches_by_digest = verified.groupBy("digest").agg(
        F.collect_set("match").alias("matches")
    )
    keyed = docs.select(row.alias("row"), digest, "doc_id")
    joined = salted_join(
        keyed, store(matches_by_digest, "copying-texts"), ["digest"], "left", ["doc_id"]
    )
    return joined.select("row", F.coalesce("matches", F.array()).alias("matches"))


def _find_candidate_items(
    texts: DataFrame, items: DataFrame, blocks: int, rules: MatchRules
) -> DataFrame:
    """Pair each distinct text with the ``items`` sharing a window, at most one block per row.

    Texts and items are keyed by hash. A collision only adds a candidate pair to verify.
    """
    key = F.xxhash64("text")

    def get_windows(df: DataFrame, sizes: list[int] | None) -> DataFrame:
        extract_fn = partial(_extract_windows, rules=rules, sizes=sizes)
        keyed = df.select(key.alias("key"), "text")
        return keyed.mapInArrow(extract_fn, "key long, size long, hash long")

    items = store(items.repartition(blocks), "benchmark-items")
    item_windows = store(
        get_windows(items, None).toDF("item", "size", "hash"), "benchmark-windows"
    )
    sizes = [size for (size,) in item_windows.select("size").distinct().collect()]
    shared = salted_join(
        get_windows(texts, sizes).drop("size"), item_windows.drop("size"), ["hash"]
    )
    pairs = store(shared.select("key", "item").distinct(), "window-sharers")
    item_records = items.select(
        key.alias("item"), F.struct("item_id", "text").alias("whole")
    )
    block = F.pmod(F.xxhash64("whole"), F.lit(blocks)).alias("block")
    grouped_items = salted_join(pairs, item_records, ["item"]).groupBy("key", block)
    keys = pairs.select("key").distinct()
    candidate_texts = (
        texts.withColumn("key", key).join(keys, "key", "left_semi").distinct()
    )
    return candidate_texts.join(
        grouped_items.agg(F.collect_list("whole").alias("items")), "key"
    )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], rules: MatchRules, sizes: list[int] | None
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct windows of the given ``sizes``, or sized as for an item if None.

    Every copy shares a plain window or one with a fixed word, so placeholder-only windows can be
    left out of the join. They are still included in the slot consistency check.
    """
    for texts, keys in iter_text_chunks(batches, "key"):
        words = _Canonical.of(texts)
        text_idx = offsets_to_segment_ids(words.bounds)
        size_at = np.minimum(np.diff(words.bounds), rules.window)[text_idx]
        default_sizes = np.unique(size_at[size_at >= rules.min_fixed_words]).tolist()
        remaining = words.bounds[text_idx + 1] - np.arange(len(text_idx))
        fixed_cumsum = sizes_to_offsets(words.kinds[words.codes] == _WORD)
        for is_template, symbols in enumerate(words.hashed()):
            for size, hashes in _hash_windows(
                symbols, default_sizes if sizes is None else sizes
            ):
                positions = np.flatnonzero(
                    (remaining >= size) & ((size_at == size) | (sizes is not None))
                )
                if is_template:
                    # A window without placeholders is identical to its plain form.
                    num_fixed = fixed_cumsum[positions + size] - fixed_cumsum[positions]
                    positions = positions[(num_fixed > 0) & (num_fixed < size)]
                columns = {
                    "key": keys.take(text_idx[positions]),
                    "size": np.full(len(positions), size),
                    "hash": hashes[positions].view(np.int64),
                }
                distinct = pa.table(columns).group_by(list(columns), use_threads=False)
                yield from distinct.aggregate([]).to_batches()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    """Search each full text for its candidate items and emit one row per match."""
    for batch in batches:
        rows = []
        for digest, text, items in zip(batch["digest"], batch["text"], batch["items"]):
            index = _Index.of(pa.Table.from_struct_array(items.values), rules)
            (matches,) = index.search(Texts.of([text.as_py()]), rules).to_pylist()
            rows += [{"digest": digest.as_py(), "match": match} for match in matches]
        yield pa.RecordBatch.from_pylist(rows, _MATCH_RESULT_SCHEMA)
