"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split for multi-index Hamming search.

Each code consists of a 64-bit head followed by one substring per hash table. Two vectors form a candidate pair if any
substring matches exactly and their heads are within a Hamming radius (based on Norouzi et al., 2012).
"""

from itertools import count
from typing import NamedTuple

import numpy as np

_HEAD_BITS = 64
_SPARE_RADIUS = 2
_BITS_PER_ROTATION = 64
_MAX_SUBSTRING_BITS = 32
_MAX_TABLES = 64
_ROTATION_STEPS = 20
_TRIAL_PAIRS = 4096
_ROWS_PER_BUCKET = 4


class Quantiser(NamedTuple):
    """Encodes unit vectors as codes with `tables` substrings. `recall` is measured on pairs at the cosine threshold."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int
    recall: float

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's head and substrings. Dimension indices wrap modulo the fitted dimensionality."""
        dim_indices = np.arange(vectors.shape[1]) % len(self.centre)
        head, tail = np.hsplit(
            (vectors - self.centre[dim_indices]) @ self.projection[dim_indices] > 0,
            [_HEAD_BITS],
        )
        width = tail.shape[1] // self.tables
        substrings = tail.reshape(len(tail), self.tables, width) @ (
            1 << np.arange(width)
        )
        return np.packbits(head).view(np.uint64), substrings.astype(np.uint32)


def fit_quantiser(
    sample: np.ndarray,
    num_rows: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> Quantiser:
    """Fit a quantiser on a `sample` of unit vectors, sized for an index of `num_rows` vectors.

    Half of the sample trains the rotations. The other half is paired with synthetic vectors at exactly `min_cosine`,
    and hash tables are added until recall on those pairs reaches `target_recall`. Substring width grows with
    `num_rows` to keep buckets small, and is reduced if needed to reach the target recall.
    """
    rng = np.random.default_rng(seed)
    training = sample[::2]
    validation = sample[1::2] if len(sample) > 1 else sample
    centre = training.sum(axis=0) / (len(training) + 1)
    centred = training - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    left, right = (
        vectors - centre
        for vectors in _generate_pairs_at_cosine(min_cosine, validation, rng)
    )

    projection = np.empty((len(centre), 0))
    bit_flips = np.empty((_TRIAL_PAIRS, 0), bool)
    # The search always terminates by width 0, because all vectors match on an empty substring.
    for width in count(
        min((num_rows // _ROWS_PER_BUCKET).bit_length(), _MAX_SUBSTRING_BITS), -1
    ):
        matched = np.zeros(_TRIAL_PAIRS, bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            num_bits = _HEAD_BITS + num_tables * width
            while projection.shape[1] < num_bits:
                rotated_axes = principal_axes @ fit_rotation(
                    centred @ principal_axes, rng
                )
                projection = np.hstack([projection, rotated_axes])
                bit_flips = np.hstack(
                    [bit_flips, (left @ rotated_axes > 0) != (right @ rotated_axes > 0)]
                )
            matched |= ~bit_flips[:, num_bits - width : num_bits].any(axis=1)
            if matched.mean() >= target_recall:
                radius = (
                    int(bit_flips[:, :_HEAD_BITS].sum(axis=1).max()) + _SPARE_RADIUS
                )
                return Quantiser(
                    centre,
                    projection[:, :num_bits],
                    num_tables,
                    radius,
                    float(matched.mean()),
                )


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation that aligns centred `points` with hypercube vertices, balancing their sign bits."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        # The regularisation term preserves the current rotation in directions that the points do not span.
        u, _, vt = np.linalg.svd(points.T @ vertices + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow or underflow. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to the given `cosine` similarity along directions of sample variance."""
    anchors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
    ]
    direction = (
        sample_a - sample_b + 0.05 * l2_normalise(rng.normal(size=anchors.shape))
    )
    direction -= np.sum(direction * anchors, axis=1, keepdims=True) * anchors
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * l2_normalise(direction)
