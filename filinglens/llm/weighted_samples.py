"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs: as many units
as occurrences. In every round, each unit falls on one of the samples, by a hash
of the unit and the round. A sample keeps the unit of lowest hash in the first round
in which any falls on it, which is any of the text's units with equal chance. Two texts
then agree in a sample with a probability equal to their generalised Jaccard similarity:
the sum of the lesser weights of all words over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 64 samples, the likeness of two fingerprints strays from the true similarity by 0.06 at most on average.
SAMPLES = 64
# A sample takes this many hexadecimal digits of a fingerprint.
DIGITS = 4
# Units that fall for each sample: the few texts that leave a sample without any go through more rounds.
# A sample stays empty with a chance of e^-10, then of e^-200.
UNITS_A_SAMPLE, MORE_UNITS_A_SAMPLE = 10, 200
# A throw is a long: its first bits name the sample, its last 32 are a hash, and the round stands just before these.
HASH_BITS = 32


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is computed only once for each row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def units_of(text: Column) -> Column:
    """A hash for each occurrence of a word, by the word and how many of its occurrences are counted already.

    Words stand between white space of ASCII, with A to Z in lower case.
    """
    words = F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), r"\s+"), "")

    def numbered(hashes: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1),
                          lambda i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, i - 1)))
        return with_value(starts, lambda starts: F.flatten(F.transform(starts, lambda start, i: F.transform(
            F.sequence(F.lit(1), F.coalesce(F.get(starts, i + 1), F.size(hashes)) - start),
            lambda copy: F.xxhash64(F.get(hashes, start), copy)))))

    return with_value(F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
                      lambda hashes: F.when(F.size(hashes) > 0, numbered(hashes)))


def sampled(units: Column, samples: int, units_a_sample: int) -> Column:
    """The throw that each sample keeps, for those that any unit falls on. samples is a power of two."""
    rest = 65 - samples.bit_length()
    kept = (-1 << rest) | (1 << HASH_BITS) - 1
    step = F.lit(1 << HASH_BITS)
    rounds = F.sequence(step, F.ceil(F.lit(samples * units_a_sample) / F.size(units)) * step, step)
    throws = F.flatten(F.transform(rounds, lambda number: F.transform(
        units, lambda unit: F.xxhash64(unit, number).bitwiseAND(F.lit(kept)).bitwiseOR(number))))
    return with_value(F.sort_array(throws), lambda found: F.filter(
        found, lambda throw, i: ~F.shiftright(throw, rest).eqNullSafe(F.shiftright(F.get(found, i - 1), rest))))


def fingerprint_column(text: Column | str, samples: int = SAMPLES) -> Column:
    """Fingerprint of a text column, of up to 4,096 samples."""
    text = F.col(text) if isinstance(text, str) else text
    drawn = 1 << max(1, (samples - 1).bit_length())

    def digits(throw: Column) -> Column:
        return F.lower(F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(throw), 64 - 4 * DIGITS)), DIGITS, "0"))

    def fingerprint(units: Column) -> Column:
        throws = with_value(sampled(units, drawn, UNITS_A_SAMPLE), lambda found: F.when(
            F.size(found) == drawn, found).otherwise(sampled(units, drawn, MORE_UNITS_A_SAMPLE)))
        return F.array_join(F.transform(F.slice(throws, 1, samples), digits), "")

    return with_value(units_of(text), lambda units: F.when(units.isNotNull(), fingerprint(units))
                      .otherwise("0" * DIGITS * samples))


def fingerprint_texts(docs: DataFrame, text: str = "text", samples: int = SAMPLES,
                      into: str = "fingerprint") -> DataFrame:
    """All columns of docs plus the fingerprint of each whole text.

    Texts with the same words, equally often, have the same fingerprint. Null,
    empty and blank texts have no words and get zeros. An existing column
    named like the new one is replaced; an empty table stays empty.
    """
    return docs.withColumn(into, fingerprint_column(F.col(f"`{text}`").cast("string"), samples))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree: an estimate of the texts' similarity. Null if one is null."""
    def part(print_: Column, number: Column) -> Column:
        return F.substring(print_, number * DIGITS + 1, F.lit(DIGITS))

    agreeing = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda number: part(one, number) == part(other, number))
    return F.when(one.isNotNull() & other.isNotNull(), F.size(agreeing) / samples)
