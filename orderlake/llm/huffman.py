"""Length-limited canonical Huffman coding with vectorized encoding and decoding."""

import numpy as np

from orderlake.llm.arrays import sizes_to_offsets

# A code must fit in the 32-bit window that starts at its first byte.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, JACM 1990). Among equally frequent
    ids, a lower id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.append(counts[used_ids], weights[:-1:2] + weights[1::2])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.lengths = lengths
        self._width = int(lengths.max())
        # The lookup table maps every maximum-length bit string to the code that is its prefix.
        spans = 1 << (self._width - lengths[used_ids].astype(np.int64))
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: spans.sum()] = np.repeat(used_ids << 5 | lengths[used_ids], spans)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = sizes_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty id sequences, returning bytes and the bit offsets of each id and the end.

        Bits are written most significant first, and each sequence is padded to a byte boundary.
        """
        sizes = self.lengths.take(ids).astype(np.int64)
        sizes[bounds[1:] - 1] += -np.add.reduceat(sizes, bounds[:-1]) % 8
        offsets = sizes_to_offsets(sizes)
        # Codes never overlap, so pack them by summing in a 64-bit window at their first 32-bit word.
        word_idx = offsets[:-1] >> 5
        shifted = self._left_aligned.take(ids) >> (offsets[:-1] & 31).view(np.uint64)
        word_starts = np.append(0, np.flatnonzero(word_idx[1:] != word_idx[:-1]) + 1)
        packed = np.zeros(word_idx[-1] + 3, np.uint64)
        packed[word_idx[word_starts] + 1] = np.add.reduceat(shifted, word_starts)
        data = (packed[1:] >> 32 | packed[:-1]).astype(">u4").view(np.uint8)
        return data[: offsets[-1] // 8], offsets

    def decode(self, data: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Decode the blocks with the given bit offsets and sizes in lockstep and return their ids."""
        padded = data + bytes(3)
        lookahead = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        entries = np.empty((sizes.max(), len(sizes)), np.uint32)
        offsets = offsets.copy()
        for row in entries:
            bits = lookahead.take(offsets >> 3, mode="clip") << (offsets & 7).astype(
                np.uint32
            )
            self._table.take(bits >> (32 - self._width), out=row, mode="clip")
            offsets += row & 31
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> 5
