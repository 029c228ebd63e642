"""A counting quotient filter (Pandey et al., 2017) with vectorised construction and decoding.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted run at or after their home slot, so a sequential scan recovers all fingerprints in sorted
order. Filters of any size can therefore be merged losslessly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from barlake.llm.batches import concat_ranges


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter that stores a value and three metadata bits per slot.

    `occupied` marks home slots that have a run, and `run_end` marks the last remainder of each run. `counter` marks
    slots that store a digit of the preceding remainder's repeat count instead of a remainder.
    """

    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, num_bits: int
    ) -> "QuotientFilter":
        """Build a filter from sorted, distinct `fingerprints` of at most `num_bits` (<= 63) and positive `counts`."""
        quotient_bits = min(
            (len(counts) + int(np.count_nonzero(counts > 1))).bit_length(),
            max(num_bits - 1, 0),
        )
        width = max(num_bits - quotient_bits, 1)
        mask = (1 << width) - 1
        quotients = fingerprints >> width
        repeats = counts - 1
        num_digits = -(-np.frexp(repeats)[1].astype(np.int64) // width)

        # Place each entry in its home slot or directly after the previous entry, whichever comes later.
        offsets = np.cumsum(num_digits + 1) - (num_digits + 1)
        positions = offsets + np.maximum.accumulate(quotients - offsets)
        size = int((positions + num_digits + 1).max(initial=1 << quotient_bits))

        slots = np.zeros(size, np.int64)
        occupied, run_end, counter = np.zeros((3, size), bool)
        slots[positions] = fingerprints & mask
        occupied[quotients] = True
        run_end[positions[np.diff(quotients, append=-1) != 0]] = True
        digit_indices = concat_ranges(num_digits)
        digit_positions = np.repeat(positions + 1, num_digits) + digit_indices
        slots[digit_positions] = (
            np.repeat(repeats, num_digits) >> digit_indices * width & mask
        )
        counter[digit_positions] = True
        return cls(width, slots, occupied, run_end, counter)

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        width = data[0]
        size = int.from_bytes(data[1:5], "little")
        table = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=5), count=size * (width + 3)
        ).reshape(size, -1)
        values = np.zeros((size, 64), np.uint8)
        values[:, :width] = table[:, :width]
        return cls(
            width,
            np.packbits(values, bitorder="little").view("<i8"),
            *table[:, width:].T.astype(bool)
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter using `remainder_bits` + 3 bits per slot."""
        values = np.unpackbits(
            self.slots.astype("<i8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        table = np.column_stack(
            [
                values[:, : self.remainder_bits],
                self.occupied,
                self.run_end,
                self.counter,
            ]
        )
        return (
            bytes([self.remainder_bits])
            + len(table).to_bytes(4, "little")
            + np.packbits(table).tobytes()
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts."""
        # The k-th run belongs to the k-th occupied home slot. A slot is in use while at least one run is still open.
        run_ids = np.cumsum(self.run_end) - self.run_end
        positions = np.flatnonzero((np.cumsum(self.occupied) > run_ids) & ~self.counter)
        fingerprints = (
            np.flatnonzero(self.occupied)[run_ids[positions]] << self.remainder_bits
            | self.slots[positions]
        )

        counts = np.ones(len(positions), np.int64)
        digit_positions = np.flatnonzero(self.counter)
        entry_ids = np.searchsorted(positions, digit_positions) - 1
        np.add.at(
            counts,
            entry_ids,
            self.slots[digit_positions]
            << (digit_positions - positions[entry_ids] - 1) * self.remainder_bits,
        )
        return fingerprints, counts


def merge_filter_entries(
    filters: Iterable[QuotientFilter],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more `filters` into sorted, distinct fingerprints and their summed counts."""
    fingerprints, counts = map(
        np.concatenate, zip(*(quotient_filter.entries() for quotient_filter in filters))
    )
    # The stable sort detects presorted runs and merges them.
    order = np.argsort(fingerprints, kind="stable")
    group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
    return fingerprints[order[group_starts]], np.add.reduceat(
        counts[order], group_starts
    )
