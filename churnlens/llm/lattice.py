"""Hashing of vectors to points of the E8 lattice."""

from __future__ import annotations

import numpy as np


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(1)
    row = np.flatnonzero(near.sum(1) % 2)
    near[row, worst[row]] += np.where(off[row, worst[row]] >= 0, 1, -1)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row of 8 numbers: whole or half-odd coordinates with an even sum."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def neighbours(x: np.ndarray, point: np.ndarray) -> list[np.ndarray]:
    """Two cells beside ``point`` that lie nearest to ``x``, one for each shape of shortest lattice vector."""
    off = x - point
    sign, size = np.where(off >= 0, 1.0, -1.0), np.abs(off)
    two = np.zeros_like(x)
    top = np.argsort(-size, axis=1)[:, :2]
    np.put_along_axis(two, top, np.take_along_axis(sign, top, 1), 1)
    eight = sign / 2
    odd = np.flatnonzero((sign < 0).sum(1) % 2)
    least = size[odd].argmin(1)
    eight[odd, least] *= -1
    return [point + two, point + eight]
