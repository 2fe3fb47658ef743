"""Compact sorted sequences."""

from __future__ import annotations

import numpy as np


class Monotone:
    """A sorted sequence in Elias-Fano form: low bytes as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray, top: int):
        """`values` are sorted and below `top`."""
        self.n = len(values)
        self.low_bytes = max(0, (int(top // max(1, self.n)).bit_length() + 3) // 8)
        values = values.astype("<u8")
        self.low = values.view(np.uint8).reshape(-1, 8)[:, : self.low_bytes].copy()
        high = self._shifted(values)
        bits = np.zeros(int(high[-1]) + self.n if self.n else 0, np.uint8)
        bits[high.astype(np.int64) + np.arange(self.n)] = 1
        self.high = np.packbits(bits)

    def _shifted(self, values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros_like(values)

    def values(self) -> np.ndarray:
        out = np.zeros((self.n, 8), np.uint8)
        out[:, : self.low_bytes] = self.low
        high = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        out = out.view("<u8").ravel()
        return out | high.astype(np.uint64) << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else out

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bytes], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data) -> Monotone:
        raw = np.frombuffer(data, np.uint8)
        self = cls.__new__(cls)
        self.n, self.low_bytes = raw[:16].view("<i8").tolist()
        cut = 16 + self.n * self.low_bytes
        self.low, self.high = raw[16:cut].reshape(self.n, self.low_bytes), raw[cut:]
        return self
