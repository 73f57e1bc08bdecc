"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
keeping only the low-order bits (Li and König, 2010). It is a column expression and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.llm.corpus import WORD_PATTERN, null_to_empty
from rosterline.llm.expressions import let

# After this many failed probes, densification falls back to ranking non-empty bins by hash, which is equally uniform.
_NUM_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of `bins` values of `bits` bits each. Comparing them requires identical settings."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, with at most 32 per bin"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint as an array of longs, ignoring case and the type of whitespace.

        Text shorter than `shingle_words` words forms a single shingle. Nulls and texts without words all have the
        same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
        )
        min_hashes = let(
            F.sort_array(let(words, self._shingle_hashes)), self._least_per_bin
        )
        return let(let(min_hashes, self._densified), self._packed)

    def similarity(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, correcting for chance collisions of the truncated hashes."""
        low_bit_mask = F.lit(
            sum(1 << offset for offset in range(0, 64, self.bits))
            - (2**64 if self.bits == 1 else 0)
        )

        def count_differing_bins(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            width = self.bits
            while width := width // 2:
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, width))
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        num_differing = F.aggregate(
            F.zip_with(a, b, count_differing_bins),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - num_differing / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin(self, hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 65 - self.bins.bit_length()).cast("int")

    def _least_per_bin(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. The top bits select the bin, so sorted hashes are grouped by bin."""
        minima = F.filter(
            hashes,
            lambda hashed, i: ~self._bin(hashed).eqNullSafe(
                self._bin(F.get(hashes, i - 1))
            ),
        )
        return F.map_from_entries(
            F.transform(
                minima, lambda min_hash: F.struct(self._bin(min_hash), min_hash)
            )
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return a value for every bin. Each empty bin uses the first non-empty bin in its own probe sequence."""

        def get_bin_value(bin_id: Column) -> Column:
            probed = (
                F.try_element_at(min_hashes, self._bin(F.xxhash64(bin_id, F.lit(-n))))
                for n in range(1, _NUM_PROBES + 1)
            )
            ranks = F.transform(
                F.map_keys(min_hashes),
                lambda source_bin: F.xxhash64(bin_id, source_bin),
            )
            fallback = let(
                ranks,
                lambda bin_ranks: F.get(F.map_values(min_hashes), _argmin(bin_ranks)),
            )
            # Rehash with the bin id so that bins that copy the same value do not have correlated collisions.
            return F.xxhash64(
                bin_id,
                F.coalesce(F.try_element_at(min_hashes, bin_id), *probed, fallback),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), get_bin_value)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def shift_in(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long), F.lit(0).cast("long"), shift_in
            ),
        )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def _argmin(values: Column) -> Column:
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")
