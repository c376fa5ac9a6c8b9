"""Whether a run of characters was drawn at random, as keys are, from built-in functions alone."""

from __future__ import annotations

import math
import operator
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    btrim,
    cbrt,
    exp,
    expr,
    greatest,
    instr,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from milepost.functions.values import all_of, bind

_ALPHANUMERIC = ascii_uppercase + ascii_lowercase + digits
# The usual encodings of random bytes, smallest alphabet first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower_base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base58": "".join(sorted(set(_ALPHANUMERIC) - set("0OIl"))),
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}
TEST_STATISTICS = ("uniformity_z", "runs_z", "serial_z")
TEST_RESULT_SCHEMA = f"struct<encoding: string, {': double, '.join(TEST_STATISTICS)}: double, evidence: double>"

# Names and paths are modelled as words, Words, WORDS, numbers and separators, all equally likely.
_SEGMENT_PATTERN = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"
_NUM_SEGMENT_TYPES = 5
_SEGMENT_END_PROB = 0.2
_VOWEL_PROB = 0.4
_SEGMENT_CONTINUE_PROB = 1 - _SEGMENT_END_PROB
_TEXT_MODEL_PROBS = {
    _SEGMENT_PATTERN: _SEGMENT_END_PROB / _SEGMENT_CONTINUE_PROB / _NUM_SEGMENT_TYPES,
    "[AEIOUaeiou]": _SEGMENT_CONTINUE_PROB * _VOWEL_PROB / 5,
    "[A-Za-z&&[^AEIOUaeiou]]": _SEGMENT_CONTINUE_PROB * (1 - _VOWEL_PROB) / 21,
    "[0-9]": _SEGMENT_CONTINUE_PROB / 10,
    "[+/_-]": 1 / _NUM_SEGMENT_TYPES / 4,
}


def is_single_word_or_number(value: Column) -> Column:
    """Whether a run is a single word or number, which no encoding of random bytes yields."""
    return value.rlike(f"^(?:{_SEGMENT_PATTERN})$")


def run_randomness_tests(value: Column) -> Column:
    """Test two or more characters of the ``mixed`` alphabet for being uniformly random.

    The ``encoding`` is the first that has all of them. Each of the ``TESTS`` is a z-score, near 0
    for random draws from it. ``evidence`` is the log of how much likelier the value is as such
    draws than as a name or path, so it grows with the length of a key and falls with that of text.
    """
    encodings = expr("array({})".format(", ".join(map(_encoding_sql, ENCODINGS))))

    def within(encoding: Column) -> Column:
        size = length(encoding["alphabet"]).cast("double")
        as_random = -length(value) * log(size) - math.log(len(ENCODINGS))
        as_text = sum(
            regexp_count(value, lit(pattern)) * math.log(chance)
            for pattern, chance in _TEXT_MODEL_PROBS.items()
        )

        def of_digits(numbers: Column) -> Column:
            scores = (
                test(numbers, size)
                for test in (
                    _uniformity_z_score,
                    _runs_z_score,
                    _serial_correlation_z_score,
                )
            )
            return struct(
                encoding["name"].alias("encoding"),
                *(score.alias(name) for name, score in zip(TEST_STATISTICS, scores)),
                (as_random - as_text).alias("evidence"),
            )

        characters = regexp_extract_all(value, lit("."), 0)
        numbers = transform(
            characters, lambda each: instr(encoding["alphabet"], each) - 1
        )
        return bind(numbers, of_digits)

    return bind(
        F.filter(encodings, lambda each: btrim(value, each["alphabet"]) == "")[0],
        within,
    )


def text_p_value(result: Column, significance: float) -> Column:
    """A p-value for "this is no key" from a ``battery``: 1 if any of its tests rejects.

    The tests share the ``significance``, which is about the fraction of true keys they lose.
    Otherwise it is the inverse likelihood ratio, which Markov's inequality makes a p-value.
    """
    limit = NormalDist().inv_cdf(1 - significance / len(TEST_STATISTICS) / 2)
    looks_random = all_of(F.abs(result[test]) <= limit for test in TEST_STATISTICS)
    return when(looks_random, exp(-greatest(result["evidence"], lit(0.0)))).otherwise(
        1.0
    )


def benjamini_hochberg_cutoff(p_values: Column, rate: float) -> Column:
    """The largest p-value that is a discovery at a false-discovery ``rate``, or null if none is.

    This is the procedure of Benjamini and Hochberg. For inverse likelihood ratios it holds
    however they depend on each other (Wang and Ramdas, JRSS B 2022).
    """

    def is_small(p_value: Column, index: Column) -> Column:
        return p_value * F.size(p_values) <= (index + 1) * rate

    return array_max(F.filter(sort_array(p_values), is_small))


def _encoding_sql(name: str) -> str:
    return f"named_struct('name', '{name}', 'alphabet', '{ENCODINGS[name]}')"


def _uniformity_z_score(numbers: Column, size: Column) -> Column:
    """Pearson's chi-squared over the alphabet, made normal by the Wilson-Hilferty cube root."""
    n = F.size(numbers)
    seen = array_distinct(numbers)
    counts = transform(seen, lambda number: n - F.size(array_remove(numbers, number)))
    chi_squared = (
        size / n * _array_sum(transform(counts, lambda count: F.pow(count, 2))) - n
    )
    variance = 2 / (9 * (size - 1))
    return (cbrt(chi_squared / (size - 1)) - (1 - variance)) / sqrt(variance)


def _runs_z_score(numbers: Column, size: Column) -> Column:
    """The runs within either half of the alphabet: at random, every other digit starts one."""
    steps = F.size(numbers) - 1
    is_high = transform(numbers, lambda number: 2 * number >= size)
    changes = _array_sum(
        zip_with(*_adjacent_pairs(is_high), lambda a, b: (a != b).cast("double"))
    )
    return (2 * changes - steps) / sqrt(steps)


def _serial_correlation_z_score(numbers: Column, size: Column) -> Column:
    """The correlation of each digit with the next, by the mean and variance of the alphabet."""
    centred = transform(numbers, lambda number: number - (size - 1) / 2)
    products = _array_sum(zip_with(*_adjacent_pairs(centred), lambda a, b: a * b))
    return products / ((size * size - 1) / 12) / sqrt(F.size(numbers) - 1)


def _adjacent_pairs(values: Column) -> tuple[Column, Column]:
    return F.slice(values, 1, F.size(values) - 1), F.slice(
        values, 2, F.size(values) - 1
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), operator.add)
