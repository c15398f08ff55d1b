"""Sets of partial sums, stored as a sorted array when sparse and as a bitmap when dense.

Both representations are exact. A bitmap shifts 64 sums per word operation and needs no search or insertion.
"""

import numpy as np

# Minimum set size for a bitmap, then the bits-per-sum thresholds for converting to a bitmap and back to an array.
_FEWEST_IN_BITMAP = 1024
_DENSE = 128
_SPARSE = 512

_WORD_DTYPE = np.dtype("<u8")
_WORD_MASK = (1 << 64) - 1


class SortedSums:
    """A non-empty set of sums, stored as an array in ascending order."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self.size = len(sums)
        self.lowest = int(sums[0])
        self.highest = int(sums[-1])

    def between(self, low: int, high: int) -> np.ndarray:
        return self.sums[
            self.sums.searchsorted(low) : self.sums.searchsorted(high, "right")
        ]

    def holds(self, wanted: np.ndarray) -> np.ndarray:
        return self.sums.take(self.sums.searchsorted(wanted), mode="clip") == wanted

    def suited_to(self, span: int) -> "SumSet":
        """Return this set in the cheaper representation for a value range of width ``span``."""
        if (
            self.size < _FEWEST_IN_BITMAP
            or span > _DENSE * self.size
            or self.sums.dtype == object
        ):
            return self
        first_word_idx = self.lowest >> 6
        words = np.zeros((self.highest >> 6) - first_word_idx + 1, _WORD_DTYPE)
        np.bitwise_or.at(
            words,
            (self.sums >> 6) - first_word_idx,
            np.uint64(1) << (self.sums & 63).astype(_WORD_DTYPE),
        )
        return BitmapSums(first_word_idx, words, self.size, self.lowest, self.highest)

    def moved(
        self, offset: int, low: int, high: int
    ) -> tuple["SumSet", "SortedSums | None"]:
        """Add each ``sum + offset`` in ``[low, high]``; return the resulting set and the new sums, if any."""
        new_sums = self.between(low - offset, high - offset) + offset
        new_sums = new_sums[~self.holds(new_sums)]
        if not len(new_sums):
            return self, None
        return SortedSums(
            np.insert(self.sums, self.sums.searchsorted(new_sums), new_sums)
        ), SortedSums(new_sums)


class SparseBitmap:
    """A bitmap that stores only non-zero words. Bit ``b`` of word ``n`` represents the sum ``64 * n + b``."""

    def __init__(self, word_indices: np.ndarray, words: np.ndarray) -> None:
        first_word = int(words[0])
        last_word = int(words[-1])
        self.numbers = word_indices
        self.words = words
        self.size = int.from_bytes(words.tobytes()).bit_count()
        self.lowest = (
            64 * int(word_indices[0]) + (first_word & -first_word).bit_length() - 1
        )
        self.highest = 64 * int(word_indices[-1]) + last_word.bit_length() - 1

    def between(self, low: int, high: int) -> np.ndarray:
        word_slice = slice(
            self.numbers.searchsorted(low >> 6),
            self.numbers.searchsorted(high >> 6, "right"),
        )
        bits = np.flatnonzero(
            np.unpackbits(
                self.words[word_slice].view(np.uint8), bitorder="little"
            ).view(bool)
        )
        sums = 64 * self.numbers[word_slice][bits >> 6] + (bits & 63)
        return sums[sums.searchsorted(low) : sums.searchsorted(high, "right")]


class BitmapSums:
    """Dense bitmap counterpart of ``SortedSums``, starting at word index ``first``. Updated in place."""

    def __init__(
        self, first: int, words: np.ndarray, size: int, lowest: int, highest: int
    ) -> None:
        self.first = first
        self.words = words
        self.size = size
        self.lowest = lowest
        self.highest = highest

    def holds(self, wanted: np.ndarray) -> np.ndarray:
        bits = self.words.take((wanted >> 6) - self.first, mode="clip") >> (
            wanted & 63
        ).astype(_WORD_DTYPE)
        return (bits & 1 == 1) & (wanted >= self.lowest) & (wanted <= self.highest)

    def suited_to(self, span: int) -> "SumSet":
        if span <= _SPARSE * self.size:
            return self
        nonzero = np.flatnonzero(self.words)
        return SortedSums(
            SparseBitmap(self.first + nonzero, self.words[nonzero]).between(
                self.lowest, self.highest
            )
        )

    def moved(
        self, offset: int, low: int, high: int
    ) -> tuple["SumSet", SparseBitmap | None]:
        (word_shift, bit_shift), start, stop = (
            divmod(offset, 64),
            low >> 6,
            (high >> 6) + 1,
        )
        self._cover(min(start, start - word_shift - 1), max(stop, stop - word_shift))
        source = self.words[
            start - word_shift - 1 - self.first : stop - word_shift - self.first
        ]
        target = self.words[start - self.first : stop - self.first]
        merged = source[1:] << bit_shift
        if bit_shift:
            merged |= source[:-1] >> (64 - bit_shift)
        merged[0] &= np.uint64(_WORD_MASK << (low & 63) & _WORD_MASK)
        merged[-1] &= np.uint64(_WORD_MASK >> (63 - (high & 63)))
        merged |= target
        if not len(changed := np.flatnonzero(merged != target)):
            return self, None
        new_sums = SparseBitmap(start + changed, merged[changed] ^ target[changed])
        target[:] = merged
        self.size += new_sums.size
        self.lowest, self.highest = min(self.lowest, new_sums.lowest), max(
            self.highest, new_sums.highest
        )
        return self, new_sums

    def _cover(self, start: int, stop: int) -> None:
        missing_words = self.first - start, stop - self.first - len(self.words)
        pad_before, pad_after = (
            count + len(self.words) // 4 if count > 0 else 0 for count in missing_words
        )
        if pad_before or pad_after:
            self.first, self.words = self.first - pad_before, np.pad(
                self.words, (pad_before, pad_after)
            )


SumSet = SortedSums | BitmapSums
