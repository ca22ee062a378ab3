"""Length-limited canonical Huffman coding of token ids in independently decodable blocks."""

import numpy as np

from plantlake.llm.words import lengths_to_offsets

BLOCK_TOKENS = 512
# A code must fit in 32 bits regardless of its bit offset within the first byte.
MAX_CODE_LENGTH = 25

_ENCODE_BATCH_BLOCKS = 128
_DECODE_BATCH_BLOCKS = 8_192


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_length``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Among ids with equal frequency,
    a smaller id never gets a shorter code.
    """
    symbols = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(symbols) > 1 << max_length:
        raise ValueError(
            f"{len(symbols)} ids cannot be given codes of at most {max_length} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    levels, weights = [], counts[:0]
    for _ in range(max_length):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class Code:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.width = max(int(lengths.max(initial=0)), 1)
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        # The decoding table is indexed by the next ``width`` bits, so a short code fills many rows.
        n_rows = 1 << (self.width - lengths[symbols].astype(np.int64))
        self._table = np.zeros(1 << self.width, np.uint32)
        self._table[: n_rows.sum()] = np.repeat(symbols << 5 | lengths[symbols], n_rows)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = lengths_to_offsets(n_rows)[:-1].astype(
            np.uint64
        ) << (64 - self.width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded ids and the checkpoints (the starting bit offset of each block)."""
        data = bytearray()
        checkpoints = [np.zeros(0, np.int64)]
        batch_size = BLOCK_TOKENS * _ENCODE_BATCH_BLOCKS
        for start in range(0, len(ids), batch_size):
            batch = ids[start : start + batch_size].astype(np.intp)
            lengths = self.lengths[batch]
            if not lengths.all():
                raise ValueError("an id has no code")
            bit_offsets = lengths_to_offsets(lengths)
            checkpoints.append(8 * len(data) + bit_offsets[:-1:BLOCK_TOKENS])
            data += self._packed(batch, bit_offsets[:-1])[: (bit_offsets[-1] + 7) // 8]
        return bytes(data), np.concatenate(checkpoints)

    def decode(self, data: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """Decode the first ``n_ids`` ids from the blocks starting at ``checkpoints``.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        # Pad the input because the decoder reads past the end of a partial final block.
        padded = data + bytes(4 * (BLOCK_TOKENS + 1))
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((BLOCK_TOKENS, len(checkpoints)), np.uint32)
        for start in range(0, len(checkpoints), _DECODE_BATCH_BLOCKS):
            blocks = slice(start, start + _DECODE_BATCH_BLOCKS)
            bit_offsets = checkpoints[blocks].astype(np.int64)
            for row in ids:
                next_bits = lookahead[bit_offsets >> 3] << (bit_offsets & 7).astype(
                    np.uint32
                )
                entries = self._table.take(next_bits >> (32 - self.width))
                row[blocks] = entries >> 5
                bit_offsets += entries & 31
        return ids.T.ravel()[:n_ids]

    def _packed(self, ids: np.ndarray, bit_offsets: np.ndarray) -> bytes:
        """Pack codes into 32-bit words at their bit offsets, overflowing into the next word."""
        shifted = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(
            np.append(True, word_indices[1:] != word_indices[:-1])
        )
        word_pairs = np.bitwise_or.reduceat(shifted, word_starts)
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").tobytes()
