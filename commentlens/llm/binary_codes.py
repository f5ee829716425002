"""Binary quantisation of vectors for unbiased cosine similarity estimation (RaBitQ: Gao and Long, 2024).

Each vector is randomly rotated, normalised and encoded as the signs of its coordinates. Its correction factor is
its cosine similarity with that code. The code's inner product with a second unit vector, divided by the factor,
estimates their cosine similarity. The second vector is needed only as a 4-bit sketch with randomised rounding.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# DDL schema of an encoded vector.
CODE_FIELDS = "code binary, factor float, sketch binary, step float"

_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


class RandomRotation:
    """A random rotation of ``width``-dimensional vectors, padded to a multiple of the 64-bit word size."""

    def __init__(self, width: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        num_bits = -(-width // _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(rng.standard_normal((num_bits, width)))
        self._matrix = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(num_bits)

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Encode non-zero vectors as the ``CODE_FIELDS`` columns."""
        rotated = rescale_vectors(vectors) @ self._matrix
        rotated /= np.linalg.norm(rotated, axis=1, keepdims=True)
        step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.clip(
            rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + self._dither,
            0,
            _MAX_QUANTIZATION_LEVEL,
        ).astype(np.uint8)
        return {
            "code": _to_binary_array(np.packbits(rotated > 0, axis=1)),
            "factor": pa.array(
                np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]), pa.float32()
            ),
            "sketch": _to_binary_array(levels[:, ::2] << 4 | levels[:, 1::2]),
            "step": pa.array(step, pa.float32()),
        }


def estimate_cosines(codes: pa.Table, sketches: pa.Table) -> np.ndarray:
    """Return a matrix of unbiased cosine similarity estimates between ``codes`` (rows) and ``sketches`` (columns)."""
    signs = np.unpackbits(_matrix(codes["code"]), axis=1) * np.float32(2) - 1
    signs /= codes["factor"].to_numpy()[:, None] * math.sqrt(signs.shape[1])
    packed = _matrix(sketches["sketch"])
    levels = np.stack([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL], axis=2).reshape(
        len(packed), -1
    )
    return (
        signs
        @ (
            (levels - np.float32(_MAX_QUANTIZATION_LEVEL / 2))
            * sketches["step"].to_numpy()[:, None]
        ).T
    )


def may_reach_threshold(
    codes: pa.Table, sketches: pa.Table, threshold: float, false_negative_rate: float
) -> np.ndarray:
    """Check whether each cosine estimate's upper confidence bound reaches ``threshold``, which must be non-negative.

    A pair that meets the threshold is rejected with probability at most ``false_negative_rate``: the rotation and
    rounding errors are both sub-Gaussian, and the rotation error shrinks as the vectors become more similar.
    """
    factor = codes["factor"].to_numpy()[:, None]
    num_bits = 8 * len(codes["code"][0].as_py())
    variance = (1 - factor**2).clip(0) * (1 - threshold**2) / (
        num_bits - 1
    ) + sketches["step"].to_numpy() ** 2 / 4
    upper_bound = np.sqrt(variance, out=variance)
    upper_bound *= math.sqrt(-2 * math.log(false_negative_rate)) / factor
    upper_bound += estimate_cosines(codes, sketches)
    return upper_bound >= threshold


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    ).cast(pa.binary())


def _matrix(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_numpy()), np.uint8).reshape(len(blobs), -1)
