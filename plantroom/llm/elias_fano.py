"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 128
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``low`` packs each value's ``low_bits``; value ``i`` sets bit ``(value >> low_bits) + i`` of ``high``.

    ``samples`` holds the position of every 128th set bit, which ``select`` uses to locate the others.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2**30 unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any() or len(values) >= 1 << 30:
            raise ValueError(
                "the numbers must be in ascending order and fewer than 2**30"
            )
        low_bits = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        bit_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(bit_positions.max(initial=0) + 1, np.uint8)
        high[bit_positions] = 1
        return cls(
            len(values),
            low_bits,
            _words(low.ravel()),
            _words(high),
            bit_positions[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple["EliasFano", bytes]:
        """Deserialize the sequence at the start of ``data`` and return it with the remaining bytes."""
        count, low_bits, low_words, high_words = np.frombuffer(data, "<u4", 4).tolist()
        words = np.frombuffer(data, "<u8", low_words + high_words, 16)
        samples = np.frombuffer(
            data, "<u4", -(-count // _SAMPLE_STEP), 16 + words.nbytes
        )
        remaining = data[16 + words.nbytes + samples.nbytes :]
        return (
            cls(count, low_bits, words[:low_words], words[low_words:], samples),
            remaining,
        )

    def to_bytes(self) -> bytes:
        """Serialize as four 32-bit sizes followed by the low words, high words and samples, all little-endian."""
        header = np.array(
            [self.count, self.low_bits, len(self.low), len(self.high)], "<u4"
        )
        return b"".join(
            part.tobytes() for part in (header, self.low, self.high, self.samples)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks without decoding the rest of the sequence."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} numbers")
        width = np.uint64(self.low_bits)
        word_index, shift = np.divmod(ranks.astype(np.uint64) * width, np.uint64(64))
        low = self.low[word_index] >> shift | self.low[word_index + _ONE] << _ONE << (
            np.uint64(63) - shift
        )
        low &= (_ONE << width) - _ONE
        return (self._set_bits(ranks) - ranks).astype(np.uint64) << width | low

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        """Locate set bits by rank: skip words by popcount from the preceding sample, then binary search the last word."""
        sample_index, to_skip = np.divmod(ranks, _SAMPLE_STEP)
        word_index, shift = np.divmod(
            self.samples[sample_index].astype(np.uint64), np.uint64(64)
        )
        words = self.high[word_index] >> shift << shift
        while (in_later_word := to_skip >= np.bitwise_count(words)).any():
            to_skip[in_later_word] -= np.bitwise_count(words[in_later_word])
            word_index[in_later_word] += _ONE
            words[in_later_word] = self.high[word_index[in_later_word]]
        positions = word_index.astype(np.int64) * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = to_skip >= lower_count
            to_skip -= lower_count * in_upper_half
            positions += half_width * in_upper_half
            words[in_upper_half] >>= np.uint64(half_width)
        return positions


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so that a read can always span two words."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, (len(bits) // 64 + 2) * 8 - len(packed))).view("<u8")
