"""Canonical length-limited Huffman codes for token ids, packed and unpacked with NumPy.

Codes have at most ``MAX_BITS`` bits, so one table of 2**MAX_BITS entries decodes
any of them. A block notes the bit position of every ``STRIDE``-th id; decoding
starts at all of these positions at once.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` by package-merge; 0 for symbols that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    # Each level merges the single symbols with pairs of the level below.
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    # Going back down, the cheapest items are taken; the pairs among them open items below.
    take, depth = 2 * len(used) - 2, np.zeros(len(used) + 1, np.int64)
    for single in reversed(levels):
        singles = int(single[:take].sum())
        depth[0] += 1
        depth[singles] -= 1
        take = 2 * (take - singles)
    lengths[used] = np.cumsum(depth)[:-1]
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol); the lengths alone restore them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    # A code is the sum of the intervals before it, as a binary fraction.
    top = int(widths.max(initial=1))
    before = np.concatenate([[0], np.cumsum(1 << (top - widths))])[:-1]
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = before >> (top - widths)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(packed bits, bit position of every STRIDE-th id)."""
    widths = lengths[ids].astype(np.int64)
    ends = np.cumsum(widths)
    starts = ends - widths
    size = (int(ends[-1]) + 7) // 8 if len(ids) else 0
    # A code and its offset in the first byte span at most four bytes; bits never overlap, so sums act as "or".
    spread = codes[ids].astype(np.int64) << (32 - widths - (starts & 7))
    packed = np.zeros(size + 4)
    for k in range(4):
        packed += np.bincount((starts >> 3) + k, (spread >> (24 - 8 * k)) & 0xFF, minlength=size + 4)
    return packed[:size].astype(np.uint8).tobytes(), starts[::STRIDE].astype(np.int64)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbol, code length) for every value of the next ``bits`` bits, and ``bits``."""
    codes, bits = canonical_codes(lengths), int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((codes[used], lengths[used]))]
    spans = 1 << (bits - lengths[used].astype(np.int64))
    symbol, width = np.repeat(used, spans).astype(np.uint32), np.repeat(lengths[used], spans)
    room = (1 << bits) - len(symbol)  # a lone symbol fills only half of the table
    return np.pad(symbol, (0, room)), np.pad(width, (0, room), constant_values=1), bits


def unpack(packed: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Decode ``count`` ids, all strides side by side."""
    return unpack_blocks([packed], [checkpoints], [count], table)[0]


def unpack_blocks(packed: list[bytes], checkpoints: list[np.ndarray], counts: list[int],
                  table: tuple[np.ndarray, np.ndarray, int]) -> list[np.ndarray]:
    """Decode the ids of several blocks, all strides of all blocks side by side."""
    symbol, width, bits = table
    begins = np.cumsum([0, *map(len, packed)])
    # A block's last stride runs on into what follows, by four bytes an id at most; these ids are cut off below.
    data = np.frombuffer(b"".join(packed) + bytes(4 * STRIDE + 8), np.uint8).astype(np.int64)
    four = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at = np.concatenate([8 * begin + places for begin, places in zip(begins, checkpoints)])
    out = np.zeros((STRIDE, len(at)), np.uint32)
    for k in range(min(STRIDE, max(counts))):
        peek = (four[at >> 3] >> (32 - bits - (at & 7))) & ((1 << bits) - 1)
        out[k] = symbol[peek]
        at += width[peek]
    out = out.T.reshape(-1)
    first = np.cumsum([0, *map(len, checkpoints)]) * STRIDE
    return [out[start:start + count] for start, count in zip(first, counts)]
