"""Test tokenization, packing and token files against reference IDs from full-text encoding."""

import heapq
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from orderlake.llm import packing, queries, token_files
from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.huffman import HuffmanCode, compute_code_lengths
from orderlake.llm.packing import Piece, SumOfSquaresPacker
from orderlake.llm.texts import Texts
from orderlake.llm.tokenizing import CachingWordEncoder
from tests import building
from tests.comparing import assert_rows, get_physical_plan, rows_of
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ROWS = [
    *EDGE_CASE_DOCS,
    *((n, generate_text(Random(n).randint(1, 120), n)) for n in range(20, 200)),
]
WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, *"asZ7.,'!\u0301éàΣİ语😀", "'ll", "  "]
LATIN = st.text("   \n\t\x00\x7fadlsT7'.-éÉß×", min_size=20)
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=9).map("".join)
    | LATIN
    | st.text()
)


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


@cache
def word_encoder(name: str) -> CachingWordEncoder:
    return CachingWordEncoder(tokenizer(name).to_str())


def compute_reference_token_ids(
    name: str, text: str | None, *end_ids: int
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, *end_ids]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, strings):
    ids, offsets = word_encoder(name).encode(Texts.of(strings))
    assert word_encoder(name).splits_words
    for text, start, end in zip(strings, offsets, offsets[1:]):
        assert ids[start:end].tolist() == compute_reference_token_ids(name, text)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = CachingWordEncoder(prefix_tokenizer.to_str()).encode(
        Texts.of(["one.\ntwo"])
    )
    assert ids.tolist() == prefix_tokenizer.encode("one.\ntwo").ids


def test_token_ids_stay_aligned_when_normalizer_shortens_words():
    reference = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    reference.normalizer = normalizers.Sequence(
        [normalizers.NFD(), normalizers.StripAccents()]
    )
    encoder = CachingWordEncoder(reference.to_str())
    for text in ("x éé q z ö j", "x j z q"):
        assert (
            encoder.encode(Texts.of([text]))[0].tolist() == reference.encode(text).ids
        )


def test_piece_placement_minimizes_sum_of_squared_counts():
    rng = Random(1)
    packer = SumOfSquaresPacker(capacity=20, max_padding=0)
    for _ in range(500):
        size, costs = rng.randint(1, 20), []
        for level in range(21 - size):
            if level == 0 or packer.levels[level]:
                candidate_levels = packer.levels.copy()
                candidate_levels[level] -= 1
                candidate_levels[level + size] += 1
                costs.append((candidate_levels[1:-1] ** 2).sum())
        packer.place(Piece(0, size, 0, np.zeros(size)))
        assert (packer.levels**2).sum() == min(costs)


def test_open_windows_and_padding_stay_bounded_for_pieces_over_half_capacity(
    monkeypatch,
):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 5_000)
    packer = SumOfSquaresPacker(capacity=100, max_padding=3)
    window_sizes = []
    for window in packer.pack(
        Piece(doc_id, 51, 0, np.zeros(51)) for doc_id in range(1_000)
    ):
        assert packer.levels.sum() <= 51
        window_sizes.append(sum(len(piece.ids) for piece in window))
    assert (
        sum(window_sizes) == 51_000
        and max(window_sizes) == 100
        and len(window_sizes) < 535
    )


def test_packed_sequences_contain_each_token_exactly_once(spark):
    docs = documents(spark, ROWS)
    sequences = rows_of(
        packing.pack_documents(docs, tokenizer_path(WORD_BPE), 1, 512, 4, pad_id=9)
    )
    expected = Counter(
        (doc_id, serialize_token_ids(compute_reference_token_ids(WORD_BPE, text, 1)))
        for doc_id, text in ROWS
    )
    ids_by_key = {(doc_id, len(ids) // 4): ids for doc_id, ids in expected}
    coverage = {key: np.zeros(key[1], int) for key in ids_by_key}
    for sequence in sequences:
        joined = b""
        for piece in sequence["pieces"]:
            key = piece["doc_id"], piece["doc_tokens"]
            start = piece["start"]
            end = piece["start"] + piece["length"]
            assert piece["offset"] == len(joined) // 4
            joined += ids_by_key[key][4 * start : 4 * end]
            coverage[key][start:end] += 1
        size = sequence["n_tokens"]
        assert size == len(joined) // 4 <= 512
        assert sequence["ids"] == joined + serialize_token_ids(
            [9] * (512 - size) * (size.bit_count() > 1)
        )
    assert all(
        (coverage[key] == expected[key[0], ids]).all()
        for key, ids in ids_by_key.items()
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] < 508 for sequence in sequences) <= 3


def test_sample_packs_with_high_utilization_and_few_splits(spark, small_shop):
    pieces = queries.packed_pieces(spark, small_shop)
    sizes = Counter()
    splits = defaultdict(list)
    assert "Exchange" not in get_physical_plan(pieces)
    docs = pq.read_table(f"{small_shop}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: compute_reference_token_ids(WORD_BPE, row["text"], 1)
        for row in docs
    }
    for piece in pieces.collect():
        piece_ids = ids[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(serialize_token_ids(piece_ids))
        sizes[piece.sequence_id] += piece.length
        splits[piece.doc_id].append(piece.start)
    assert sizes.total() == sum(map(len, ids.values())) > 0.98 * 2_048 * len(sizes)
    assert sum(
        any(pos % 2_048 for pos in starts) for starts in splits.values()
    ) < 0.15 * len(ids)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, limit):
    candidates = product(range(1, limit + 1), repeat=len(counts))
    costs = (
        np.dot(counts, lens)
        for lens in candidates
        if sum(2.0**-bits for bits in lens) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), limit).astype(int)
    assert lengths.max() <= limit and (2.0**-lengths).sum() == 1
    assert np.dot(counts, lengths) == min(costs)


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 1_000, 500)
    heap, bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        bits += merged
    assert counts @ compute_code_lengths(counts, 25) == bits


def test_codes_are_canonical():
    # The codes for IDs 0 to 4 are 10, unassigned, 0, 110 and 111.
    code = HuffmanCode(np.array([2, 0, 1, 3, 3], np.uint8))
    data, _ = code.encode(np.array([2, 0, 3, 4, 4]), np.array([0, 4, 5]))
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000, 0b111_00000]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1),
    st.sampled_from([6, 18, 25]),
)
def test_huffman_encoding_round_trips(blocks, limit):
    code = steep_code(limit)
    ids = np.concatenate(blocks)
    sizes = np.array([len(block) for block in blocks])
    data, offsets = code.encode(ids, sizes_to_offsets(sizes))
    assert (
        code.decode(data.tobytes(), offsets[sizes_to_offsets(sizes)[:-1]], sizes) == ids
    ).all()


@cache
def steep_code(limit: int) -> HuffmanCode:
    return HuffmanCode(compute_code_lengths(2 ** np.arange(40), limit))


def test_token_files_round_trip_edge_cases_in_order_and_support_range_reads(
    spark, tmp_path
):
    docs = documents(spark, ROWS)
    path = tokenizer_path(BYTE_BPE)
    with building.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        token_files.write_token_files(
            docs,
            str(tmp_path),
            path,
            end_id=0,
            max_bits=10,
            block_ids=7,
            shard_bytes=30_000,
        )
    rows = rows_of(token_files.read_token_files(spark, str(tmp_path)).orderBy("start"))
    expected = Counter(
        (doc_id, serialize_token_ids(compute_reference_token_ids(BYTE_BPE, text, 0)))
        for doc_id, text in ROWS
    )
    assert Counter((row["doc_id"], row["ids"]) for row in rows) == expected
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    sizes = [len(row["ids"]) // 4 for row in rows]
    assert [row["n_tokens"] for row in rows] == sizes
    assert [row["start"] for row in rows] == [0, *accumulate(sizes[:-1])]

    all_ids = np.frombuffer(b"".join(row["ids"] for row in rows), "<u4")
    shards = sorted(Path(tmp_path).glob("shards/*"))
    assert shards[1].name.startswith("0000000000001") and len(shards) > 3
    first_shard = token_files.Shard(pa.BufferReader(shards[0].read_bytes()))
    for start, end in [(0, 1), (5, 6), (7, 14), (3_000, 9_001)]:
        assert (first_shard.ids(start, end) == all_ids[start:end]).all()
    with pytest.raises(ValueError, match="not as long"):
        token_files.Shard(pa.BufferReader(shards[0].read_bytes()[:-1]))


@pytest.mark.parametrize("count", [0, 3])
def test_token_files_handle_empty_input_and_empty_documents(spark, tmp_path, count):
    documents(spark, EDGE_CASE_DOCS[:1] * count).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(1, start, 1, zlib.crc32(bytes(4))) for start in range(count)]
    assert_rows(queries.stored_token_ids(spark, str(tmp_path)), expected)
