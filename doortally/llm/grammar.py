"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from dataclasses import dataclass

import numpy as np

from doortally.llm.arrays import lengths_to_offsets, run_offsets

_KEY_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and the compressed sequence of one shard.

    Symbols below ``terminals`` are token ids; symbol ``terminals + r`` expands to ``left[r], right[r]``.
    ``lengths[r]`` is the number of ids that rule ``r`` expands to, and ``sequence`` expands to the shard.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(stop)
        base = offsets[first]
        ids = np.empty(offsets[last] - base, np.uint32)
        symbols = self.sequence[first:last]
        offsets = offsets[first:last] - base
        while len(symbols):
            # A nonterminal written here is overwritten by its leftmost token id in a later iteration.
            ids[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            offsets = offsets[nonterminal_indices]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[left]])
        return ids[start - base : stop - base]


def compress(ids: np.ndarray, min_uses: int = 4, min_gain: float = 0.01) -> Grammar:
    """Replace frequent pairs with new symbols until a pass shortens the sequence by less than ``min_gain``.

    Each pass creates many rules. Where two frequent pairs overlap, the more frequent one takes priority,
    as in sequential Re-Pair. A rule is created only if it is used at least ``min_uses`` times.
    """
    sequence = ids.astype(np.uint32)
    terminals = int(ids.max(initial=0)) + 1
    sizes = np.ones(terminals, np.uint32)
    rules = [np.zeros(0, np.uint64)]
    while len(sequence) > min_uses:
        pairs, positions, pair_indices = _choose_pairs(sequence, min_uses)
        sequence[positions] = len(sizes) + pair_indices
        sequence = np.delete(sequence, positions + 1)
        sizes = np.concatenate([sizes, sizes[pairs & 0xFFFFFFFF] + sizes[pairs >> 32]])
        rules.append(pairs)
        if len(positions) <= min_gain * len(sequence):
            break
    pairs = np.concatenate(rules)
    return Grammar(
        terminals,
        pairs.astype(np.uint32),
        (pairs >> 32).astype(np.uint32),
        sizes[terminals:],
        sequence,
    )


def _choose_pairs(
    sequence: np.ndarray, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs to replace in one pass, their non-overlapping positions, and the pair index at each position.

    Each pair is packed with its left symbol in the low 32 bits. Pairs are counted by 32-bit hash keys,
    which sort twice as fast. On a hash collision, only one of the colliding pairs is replaced.
    """
    keys = (sequence[:-1] * _KEY_MULTIPLIER + sequence[1:]) * _KEY_MULTIPLIER
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[min_uses - 1 :][
        sorted_keys[min_uses - 1 :] == sorted_keys[: len(sorted_keys) - min_uses + 1]
    ]
    runs = run_offsets(repeated_keys)
    frequent_keys = repeated_keys[runs[:-1]][np.argsort(-np.diff(runs), kind="stable")]
    ranks = _lookup_ranks(keys, frequent_keys)

    is_selected = ranks < len(frequent_keys)
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    # Selected pairs overlap only in a run of the same symbol; keep every second position there.
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    runs = run_offsets(overlaps - np.arange(len(overlaps)))
    is_selected[
        overlaps[(overlaps - np.repeat(overlaps[runs[:-1]], np.diff(runs))) % 2 == 0]
    ] = False

    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks[positions]
    selected_pairs = np.ndarray(len(keys), "<u8", sequence, strides=(4,))[positions]
    pairs = np.zeros(len(frequent_keys), np.uint64)
    pairs[selected_ranks] = selected_pairs
    is_exact_match = pairs[selected_ranks] == selected_pairs
    meets_min_uses = (
        np.bincount(selected_ranks[is_exact_match], minlength=len(frequent_keys))
        >= min_uses
    )
    should_replace = is_exact_match & meets_min_uses[selected_ranks]
    return (
        pairs[meets_min_uses],
        positions[should_replace],
        (np.cumsum(meets_min_uses) - 1)[selected_ranks[should_replace]],
    )


def _lookup_ranks(keys: np.ndarray, frequent_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``frequent_keys``, or ``len(frequent_keys)`` if not found.

    A key displaced by a hash slot collision is treated as not found, which defers it to a later pass.
    """
    count = len(frequent_keys)
    shift = 32 - (count.bit_length() + 3)
    hash_table = np.full(2 ** (32 - shift), count, np.int32)
    np.minimum.at(hash_table, frequent_keys >> shift, np.arange(count, dtype=np.int32))
    ranks = hash_table.take(keys >> shift)
    return np.where(
        np.append(frequent_keys, np.uint32(0)).take(ranks) == keys, ranks, count
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack values at the width of the largest. The layout is count, width, byte planes, then bit planes."""
    width = int(values.max(initial=0)).bit_length()
    aligned_bits = width - width % 8
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, aligned_bits, 8)]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(aligned_bits, width)
    ]
    return b"".join(
        [
            len(values).to_bytes(4, "little"),
            bytes([width]),
            *(plane.tobytes() for plane in planes),
        ]
    )


def unpack_bits(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    width = packed[4]
    aligned_bits = width - width % 8
    payload = np.frombuffer(packed, np.uint8)[5:]
    byte_planes, bit_planes = np.split(payload, [aligned_bits // 8 * count])
    values = np.zeros(count, np.uint32)
    for index, plane in enumerate(byte_planes.reshape(aligned_bits // 8, count)):
        values |= plane.astype(np.uint32) << 8 * index
    for index, plane in enumerate(
        bit_planes.reshape(width - aligned_bits, -(-count // 8))
    ):
        values |= (
            np.unpackbits(plane, count=count).astype(np.uint32) << aligned_bits + index
        )
    return values
