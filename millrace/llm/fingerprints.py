"""Compact MinHash fingerprints for estimating text similarity, in pure Spark SQL.

Each shingle is hashed once. The top bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, "One permutation hashing", 2012). An empty bin copies the first non-empty bin in its
own random probe sequence, which is the same for all texts (Shrivastava, "Optimal densification for
fast and accurate minwise hashing", 2017). Only a few low-order bits per bin are stored, and
estimates are corrected for chance collisions (Li and Koenig, "b-bit minwise hashing", 2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import stored, select_texts
from millrace.llm.expressions import let, lower_ascii
from millrace.operators.joins import lookup_join
from millrace.operators.reuse import quoted

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class FingerprintConfig:
    """MinHash settings: ``bins`` values of ``bits`` bits, with ``shingle_words``-word shingles."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 2
            or self.bins.bit_count() != 1
            or self.bits not in (4, 8, 12, 16)
        ):
            raise ValueError("bins must be a power of two, and bits 4, 8, 12 or 16")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed bins as a hex string.

        Text is ASCII-lowercased and split on whitespace. A text shorter than one shingle counts as
        a single shingle, so null, empty and blank texts all have the same fingerprint.
        """
        words = F.regexp_extract_all(
            lower_ascii(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        return let(
            let(let(words, self._sorted_hashes), self._filled_bins), self._packed
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        digits = self.bits // 4
        collision_prob = 2.0**-self.bits
        starts = F.lit(list(range(1, self.bins * digits, digits)))

        def find_matching_bins(pair: Column) -> Column:
            left_bin, right_bin = (
                partial(F.substring, pair[i], len=digits) for i in (0, 1)
            )
            return F.filter(starts, lambda pos: left_bin(pos) == right_bin(pos))

        # Binary values can be indexed directly; a string is scanned from the start for every bin.
        matching_bins = let(
            F.array(left, right).cast("array<binary>"), find_matching_bins
        )
        estimate = (F.size(matching_bins) / self.bins - collision_prob) / (
            1 - collision_prob
        )
        return F.when(
            F.isnotnull(left) & F.isnotnull(right), F.greatest(estimate, F.lit(0.0))
        )

    def _sorted_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda pos: F.xxhash64(F.slice(words, pos, self.shingle_words))
        )
        return F.sort_array(hashes)

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _filled_bins(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash, which comes first as hashes are sorted."""

        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(
                self._bin(F.get(hashes, index - 1))
            )

        min_hashes = F.filter(hashes, is_first_in_bin)
        return let(
            min_hashes,
            lambda values: F.map_from_arrays(F.transform(values, self._bin), values),
        )

    def _packed(self, filled_bins: Column) -> Column:
        def encode_bin(bin_id: Column) -> Column:
            value = F.coalesce(
                F.try_element_at(filled_bins, bin_id),
                self._borrowed(filled_bins, bin_id),
            )
            return F.lpad(
                F.hex(value.bitwiseAND((1 << self.bits) - 1)), self.bits // 4, "0"
            )

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), encode_bin), ""
        )

    def _borrowed(self, filled_bins: Column, bin_id: Column) -> Column:
        """Return the value of the first non-empty bin in the probe sequence for ``bin_id``.

        The sequence starts with a few independent probes, followed by a random permutation of all
        bins. The first non-empty bin in that permutation is found without probing empty bins.
        """
        probes = [
            self._bin(F.xxhash64(bin_id, F.lit(-1 - i))) for i in range(_DIRECT_PROBES)
        ]
        sort_keys = F.transform(
            F.map_keys(filled_bins),
            lambda source_bin: F.xxhash64(bin_id, source_bin)
            .bitwiseAND(-self.bins)
            .bitwiseOR(source_bin),
        )
        probes.append(F.array_min(sort_keys).bitwiseAND(self.bins - 1).cast("int"))
        return F.coalesce(
            *(F.try_element_at(filled_bins, source_bin) for source_bin in probes)
        )


def fingerprint_documents(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, without a shuffle.

    Rows are processed independently, so duplicate rows and rows with null IDs are preserved.
    """
    return select_texts(docs).select(
        "doc_id", config.fingerprint("text").alias("fingerprint")
    )


def compare_revisions(
    revisions: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Estimate each document's similarity to its edited version and to another document.

    ``revisions`` has ``doc_id``, ``text``, ``edited_text`` and ``other_id``. Each output row has
    ``doc_id``, the columns in ``keep_columns``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_other``. ``near_other`` is null if no document matches ``other_id``;
    if several match, the maximum fingerprint is used. Null texts are treated as empty. Only
    fingerprints are shuffled, not the texts.
    """
    fingerprints = revisions.select(
        "doc_id",
        *map(quoted, keep_columns),
        config.fingerprint("text").alias("fingerprint"),
        config.fingerprint("edited_text").alias("edited_fingerprint"),
        "other_id",
    )
    fingerprints = stored(fingerprints, "fingerprints")
    lookup = fingerprints.groupBy(F.col("doc_id").alias("other_id"))
    lookup = lookup.agg(F.max("fingerprint").alias("other_fingerprint"))
    similarity_columns = {
        "near_edited": config.likeness("fingerprint", "edited_fingerprint"),
        "near_other": config.likeness("fingerprint", "other_fingerprint"),
    }
    compared = lookup_join(fingerprints, lookup, ["other_id"]).withColumns(
        similarity_columns
    )
    return compared.drop("other_id", "other_fingerprint")
