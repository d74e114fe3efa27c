"""Fingerprints of texts that follow edit distance: order MinHash over word k-mers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: K-mers selected from each text.
SELECTED = 64
#: A k-mer's place in the text (its number modulo 2^PLACE_BITS) fills the low bits of its hash.
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE)))


def add_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """Add ``into``: an array of integers that describes the whole text.

    K-mers are three words that follow each other (words end at a space). Each is numbered by
    how often it occurred before, so repeats count. The ``SELECTED`` ones with the least hashes
    are put back in the order of the text, and each pair of neighbours is hashed to one element.
    Moved passages therefore change the fingerprint although the set of words stays the same.

    Equal texts have equal fingerprints; a null text counts as empty. Each row stands for itself,
    so repeated rows and ids don't matter.
    """
    words = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), " "), lambda word: F.xxhash64(word))
    df = df.withColumn("_words", words)
    df = df.withColumn("_kmers", F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
    df = df.withColumn("_sorted", F.sort_array(F.transform("_kmers", _placed)))
    # Equal k-mers stand next to each other now, the first in the text first.
    df = df.withColumn("_hashes", F.when(
        F.size(F.array_distinct("_kmers")) < F.size("_kmers"), F.transform("_sorted", lambda x: F.shiftright(x, PLACE_BITS))
    ))

    # A k-mer's number is its distance from where its hash begins, counted from one start to the next.
    begins = F.filter(F.sequence(F.lit(0), F.size("_hashes") - 1), lambda i: (i == 0) | (F.get("_hashes", i) != F.get("_hashes", i - 1)))
    df = df.withColumn("_begins", begins)
    upto = lambda i: F.coalesce(F.get("_begins", i + 1), F.size("_hashes"))
    df = df.withColumn("_numbers", F.flatten(F.transform("_begins", lambda begin, i: F.sequence(F.lit(0), upto(i) - begin - 1))))

    def numbered(x: Column, i: Column) -> Column:
        number = F.get("_numbers", i).cast("long")
        return F.when(number > 0, _placed(F.xxhash64(F.get("_hashes", i), number), x)).otherwise(x)

    counted = F.when(F.col("_hashes").isNull(), F.col("_sorted")).otherwise(F.sort_array(F.transform("_sorted", numbered)))
    by_place = lambda x: F.shiftleft(x, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS))
    df = df.withColumn("_least", F.sort_array(F.transform(F.slice(counted, 1, SELECTED), by_place)))
    kmer = lambda x: F.shiftleft(x, PLACE_BITS)
    df = df.withColumn(into, F.transform("_least", lambda x, i: F.hash(kmer(x), kmer(F.get("_least", i + 1)))))
    return df.drop("_words", "_kmers", "_sorted", "_hashes", "_begins", "_numbers", "_least")


def likeness(a: str, b: str) -> Column:
    """Share of elements that two fingerprints have in common, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string of hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
