"""Counting quotient filters (Pandey, Bender, Johnson and Patro, 2017) for exact word n-gram counts.

An n-gram's word ids are packed into a *key* of one or more 64-bit limbs, and an invertible permutation makes the key's
leading bits uniform. Those bits, the *quotient*, index the key's home slot and are not stored. All other bits, the
*remainder*, are stored in full, so a filter has no false positives and its n-grams can be recovered.

Keys are arrays with one row per limb and one column per key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from dealsift.llm.arrays import mix64, lengths_to_offsets, concat_ranges

MAX_LOAD = 0.95
# Minimum slot width, so that counters need few slots even when remainders are very short.
MIN_SLOT_BITS = 4
MAX_DIGIT_BITS = 32
# A key's first limb is padded to this width to leave enough bits for partitioning.
MIN_HEAD_BITS = 32

# SplitMix64 finalizer multipliers. They are odd, and therefore invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class NgramKeyCodec:
    """A bijective mapping between keys and n-grams of ``words`` ids with ``id_bits`` bits each."""

    words: int
    id_bits: int

    @property
    def widths(self) -> tuple[int, ...]:
        """The bit width of each limb."""
        head, *tails = (
            len(positions) * self.id_bits for positions in self._limb_places()
        )
        return max(head, MIN_HEAD_BITS), *tails

    def permute(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys. ``ids[i]`` holds the i-th word id of each n-gram."""
        keys = np.zeros((len(self.widths), len(ids[0])), np.uint64)
        for limb, positions in zip(keys, self._limb_places()):
            for pos in positions:
                limb <<= self.id_bits
                limb |= ids[pos].astype(np.uint64)
        head = keys[0] ^ self._tweak(keys)
        for multiplier in _MULTIPLIERS:
            head = self._folded(head) * np.uint64(multiplier) & _mask(self.widths[0])
        keys[0] = head
        return keys

    def invert(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into word ids, with one row per n-gram position."""
        head = keys[0]
        for multiplier in reversed(_MULTIPLIERS):
            head = self._folded(
                head * np.uint64(pow(multiplier, -1, 2**64)) & _mask(self.widths[0])
            )
        limbs = zip([head ^ self._tweak(keys), *keys[1:]], self._limb_places())
        shifted = [
            limb >> self.id_bits * (positions[-1] - pos)
            for limb, positions in limbs
            for pos in positions
        ]
        return (np.stack(shifted) & _mask(self.id_bits)).astype(np.int64)

    def _limb_places(self) -> list[range]:
        per_limb = 64 // self.id_bits
        return [
            range(start, min(start + per_limb, self.words))
            for start in range(0, self.words, per_limb)
        ]

    def _tweak(self, keys: np.ndarray) -> np.ndarray:
        """Hash the trailing limbs. They are stored unchanged, so the XOR is reversible, as in a Feistel network."""
        tail_hash = np.zeros(keys.shape[1], np.uint64)
        for limb in keys[1:]:
            tail_hash = mix64(tail_hash + limb)
        return tail_hash & _mask(self.widths[0])

    def _folded(self, head: np.ndarray) -> np.ndarray:
        """Apply an xorshift, which is its own inverse because the shift is at least half the width."""
        return head ^ head >> (self.widths[0] + 1) // 2


@dataclass(frozen=True)
class Segment:
    """The key range covered by one filter: keys with these limb ``widths`` whose first ``bits`` bits are ``prefix``."""

    widths: tuple[int, ...]
    prefix: int = 0
    bits: int = 0

    @property
    def free_bits(self) -> int:
        """The number of bits in the first limb that are not fixed by the prefix."""
        return self.widths[0] - self.bits

    def split(
        self, keys: np.ndarray, counts: np.ndarray, split_bits: int
    ) -> Iterator["QuotientFilter"]:
        """Partition sorted keys into ``2 ** split_bits`` subsegments and yield a filter for each non-empty one."""
        prefixes = keys[0] >> self.free_bits - split_bits
        starts = np.flatnonzero(_differs_from_previous(prefixes[None])).tolist()
        for start, end in zip(starts, [*starts[1:], len(counts)]):
            subsegment = Segment(
                self.widths, int(prefixes[start]), self.bits + split_bits
            )
            yield QuotientFilter.build(
                subsegment, keys[:, start:end], counts[start:end]
            )


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter in rank-and-select layout: a table of ``slots`` with three metadata bits each.

    Remainders with the same quotient form a sorted *run*, which starts in the home slot or, if that is taken, right
    after the previous run. The i-th set bit of ``occupieds`` marks the home slot of the run that ends at the i-th set
    bit of ``runends``. A key with a count of 1 takes one slot. Other keys are followed by the digits of ``count - 1``,
    least significant first, in slots flagged by ``counters``.
    """

    segment: Segment
    quotient_bits: int
    occupieds: np.ndarray
    runends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, segment: Segment, keys: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        """Build the smallest filter that fits the given distinct, sorted keys and their positive counts."""
        quotient_bits = _quotient_bits_for(len(counts), segment)
        while True:
            digit_bits = _digit_bits(segment, quotient_bits)
            n_digits = -(-np.frexp(counts - 1)[1] // digit_bits)
            needed_bits = _quotient_bits_for(len(counts) + int(n_digits.sum()), segment)
            if needed_bits == quotient_bits:
                break
            quotient_bits = needed_bits
        remainder_bits = segment.free_bits - quotient_bits
        quotients = (keys[0] >> remainder_bits & _mask(quotient_bits)).astype(np.int64)
        offsets = lengths_to_offsets(n_digits + 1)
        starts = offsets[:-1] + np.maximum.accumulate(quotients - offsets[:-1])
        size = max(1 << quotient_bits, int((starts + n_digits).max(initial=0)) + 1)

        occupieds, runends, counters = np.zeros((3, size), bool)
        slots = np.zeros((len(keys), size), np.uint64)
        occupieds[quotients] = True
        runends[(starts + n_digits)[np.diff(quotients, append=-1) != 0]] = True
        slots[0, starts], slots[1:, starts] = keys[0] & _mask(remainder_bits), keys[1:]
        digit_positions = concat_ranges(starts + 1, n_digits)
        shifts = (digit_positions - np.repeat(starts + 1, n_digits)) * digit_bits
        counters[digit_positions] = True
        slots[0, digit_positions] = (
            np.repeat(counts - 1, n_digits) >> shifts & (1 << digit_bits) - 1
        )
        return cls(segment, quotient_bits, occupieds, runends, counters, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys in ascending order, with their counts."""
        quotients, starts, lengths = self._runs()
        positions = concat_ranges(starts, lengths)
        is_key = ~self.counters[positions]
        keys = self.slots[:, positions[is_key]]
        keys[0] |= (
            np.repeat(quotients, lengths)[is_key].astype(np.uint64)
            << self._remainder_bits
        )
        keys[0] |= np.uint64(self.segment.prefix << self.segment.free_bits)
        return keys, self._counts_at(positions[is_key])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 if it is absent. The keys must belong to this filter's segment."""
        _, starts, lengths = self._runs()
        quotients = (
            keys[0] >> self._remainder_bits & _mask(self.quotient_bits)
        ).astype(np.int64)
        pending = np.flatnonzero(self.occupieds[quotients])
        runs = np.cumsum(self.occupieds)[quotients[pending]] - 1
        positions = starts[runs]
        ends = (starts + lengths)[runs]
        remainders = np.vstack([keys[0] & _mask(self._remainder_bits), keys[1:]])
        counts = np.zeros(keys.shape[1], np.int64)
        while len(pending):
            found = ~self.counters[positions] & (
                self.slots[:, positions] == remainders[:, pending]
            ).all(axis=0)
            counts[pending[found]] = self._counts_at(positions[found])
            keep_probing = ~found & (positions + 1 < ends)
            pending = pending[keep_probing]
            positions = positions[keep_probing] + 1
            ends = ends[keep_probing]
        return counts

    def to_bytes(self) -> bytes:
        """Serialize the three bit vectors and the used slots in bit-packed form."""
        _, starts, lengths = self._runs()
        used_slots = self.slots[:, concat_ranges(starts, lengths)]
        header = np.array(
            [self.quotient_bits, len(self.runends), used_slots.shape[1]], "<u4"
        )
        flags = np.packbits([self.occupieds, self.runends, self.counters])
        limbs = map(_pack, used_slots, _slot_widths(self.segment, self.quotient_bits))
        return b"".join(part.tobytes() for part in (header, flags, *limbs))

    @classmethod
    def from_bytes(cls, segment: Segment, data: bytes) -> "QuotientFilter":
        quotient_bits, size, n_used = np.frombuffer(data, "<u4", 3).tolist()
        widths = _slot_widths(segment, quotient_bits)
        ends = np.cumsum(
            [
                math.ceil(bits / 8)
                for bits in (3 * size, *(n_used * width for width in widths))
            ]
        )
        flags, *limbs = np.split(np.frombuffer(data, np.uint8, offset=12), ends[:-1])
        vectors = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        restored = cls(
            segment, quotient_bits, *vectors, np.zeros((len(widths), size), np.uint64)
        )
        _, starts, lengths = restored._runs()
        restored.slots[:, concat_ranges(starts, lengths)] = [
            _unpack(limb, width, n_used) for limb, width in zip(limbs, widths)
        ]
        return restored

    @property
    def _remainder_bits(self) -> int:
        return self.segment.free_bits - self.quotient_bits

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the quotient (home slot), start slot and length of each run."""
        quotients = np.flatnonzero(self.occupieds)
        ends = np.flatnonzero(self.runends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        return quotients, starts, ends - starts

    def _counts_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the counts of the keys at the given slot positions."""
        is_digit = np.append(self.counters, False)
        digit_bits = _digit_bits(self.segment, self.quotient_bits)
        counts = np.ones(len(positions), np.int64)
        pending = np.arange(len(positions))
        digit = 0
        while len(pending := pending[is_digit[positions[pending] + digit + 1]]):
            counts[pending] += (
                self.slots[0, positions[pending] + digit + 1].astype(np.int64)
                << digit * digit_bits
            )
            digit += 1
        return counts


def count_keys(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order with their summed ``counts``, or their frequencies if omitted."""
    # Keys with counts arrive as sorted runs from filters, which a stable sort detects and merges.
    order = np.argsort(keys[0], kind="quicksort" if counts is None else "stable")
    sorted_keys = keys[:, order]
    is_first = _differs_from_previous(sorted_keys)
    if (is_first != _differs_from_previous(sorted_keys[:1])).any():
        order = np.lexsort(keys[::-1])
        sorted_keys = keys[:, order]
        is_first = _differs_from_previous(sorted_keys)
    starts = np.flatnonzero(is_first)
    totals = (
        np.diff(starts, append=len(order))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return sorted_keys[:, starts], totals


def merge(filters: Sequence[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters of any size into sorted keys and summed counts."""
    keys, counts = zip(*(quotient_filter.items() for quotient_filter in filters))
    return count_keys(np.hstack(keys), np.concatenate(counts))


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    differs = np.ones(keys.shape[1], bool)
    differs[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return differs


def _quotient_bits_for(n_slots: int, segment: Segment) -> int:
    return min(int(n_slots / MAX_LOAD).bit_length(), segment.free_bits)


def _slot_widths(segment: Segment, quotient_bits: int) -> tuple[int, ...]:
    return max(segment.free_bits - quotient_bits, MIN_SLOT_BITS), *segment.widths[1:]


def _digit_bits(segment: Segment, quotient_bits: int) -> int:
    return min(_slot_widths(segment, quotient_bits)[0], MAX_DIGIT_BITS)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    as_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return np.packbits(np.unpackbits(as_bytes, axis=1, count=width, bitorder="little"))


def _unpack(data: np.ndarray, width: int, count: int) -> np.ndarray:
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :width] = np.unpackbits(data, count=count * width).reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u8")
