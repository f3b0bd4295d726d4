"""Statistical tests for whether a token was drawn at random from its encoding's alphabet.

Each test returns a p-value: the probability that a random token looks at least this structured.
Words, names and paths get small p-values, while keys do not.
"""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    btrim,
    cbrt,
    coalesce,
    exp,
    get,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from reelbase.llm.expressions import array_sum, indices, let

# Alphabets of common encodings, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed base64": digits + ascii_letters + "+/-_",
}

# The runs test counts runs of consecutive characters from one of these classes.
_CHAR_CLASSES = (digits, ascii_lowercase, ascii_uppercase, "+/-_")
_RUN_PATTERN = "[0-9]+|[a-z]+|[A-Z]+|[+/_-]+"


def run_randomness_tests(token: Column) -> Column:
    """Return the token's ``encoding`` and its ``uniformity``, ``runs`` and ``correlation`` p-values.

    The encoding is the one with the smallest alphabet that contains all the token's characters.
    """

    def run_tests(encoding: Column) -> Column:
        return struct(
            encoding["name"].alias("encoding"),
            _uniformity_p_value(token, encoding["alphabet"]).alias("uniformity"),
            _runs_p_value(token, encoding["pair"], encoding["triple"]).alias("runs"),
            _serial_correlation_p_value(token, encoding["alphabet"]).alias(
                "correlation"
            ),
        )

    encodings = array(
        *(_encoding_struct(name, alphabet) for name, alphabet in ALPHABETS.items())
    )
    matching_encodings = F.filter(
        encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""
    )
    return let(get(matching_encodings, 0), run_tests)


def combined(results: Column) -> Column:
    """Combine the three p-values into one using Simes' method."""
    p_values = array(results["uniformity"], results["runs"], results["correlation"])
    return array_min(transform(sort_array(p_values), lambda p, i: 3 * p / (i + 1)))


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value rejected at false discovery rate ``fdr``, or -1 if none is."""

    def compute_cutoff(sorted_p_values: Column) -> Column:
        rejected = F.filter(
            sorted_p_values, lambda p, i: p * F.size(sorted_p_values) <= fdr * (i + 1)
        )
        return coalesce(array_max(rejected), lit(-1.0))

    return let(sort_array(p_values), compute_cutoff)


def _encoding_struct(name: str, alphabet: str) -> Column:
    """Build an encoding struct with the probabilities that 2 and 3 random characters share a class."""
    class_probs = [
        len(set(alphabet) & set(char_class)) / len(alphabet)
        for char_class in _CHAR_CLASSES
    ]
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit(sum(prob**2 for prob in class_probs)).alias("pair"),
        lit(sum(prob**3 for prob in class_probs)).alias("triple"),
    )


def _uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on character counts (Wilson-Hilferty approximation)."""
    length = octet_length(token)
    size = F.length(alphabet)
    sum_of_squares = array_sum(
        split(alphabet, ""),
        lambda char: (length - octet_length(replace(token, char))) ** 2,
    )
    statistic = sum_of_squares * size / length - length
    variance = 2 / (9 * (size - 1))
    return _normal_upper_tail(
        (cbrt(statistic / (size - 1)) - 1 + variance) / sqrt(variance)
    )


def _runs_p_value(token: Column, p_pair: Column, p_triple: Column) -> Column:
    """Return the two-sided p-value for the number of character-class runs in the token."""
    length = octet_length(token)
    mean = length - (length - 1) * p_pair
    variance = (length - 1) * p_pair * (1 - p_pair) + (length - 2) * (
        p_triple - p_pair * p_pair
    ) * 2
    return 2 * _normal_upper_tail(
        F.abs(regexp_count(token, lit(_RUN_PATTERN)) - mean) / sqrt(variance)
    )


def _serial_correlation_p_value(token: Column, alphabet: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of the characters' alphabet indices."""
    size = F.length(alphabet)
    num_pairs = octet_length(token) - 1
    mean_position = (size + 1) / 2
    centred = transform(
        split(token, ""), lambda char: position(char, alphabet) - mean_position
    )
    product_sum = let(
        centred,
        lambda values: array_sum(
            indices(num_pairs), lambda i: values[i] * values[i + 1]
        ),
    )
    return 2 * _normal_upper_tail(
        F.abs(product_sum) * 12 / (size * size - 1) / sqrt(num_pairs)
    )


def _normal_upper_tail(z: Column) -> Column:
    """Return ``P(Z > z)`` for a standard normal ``Z``, using Page's approximation (1977)."""
    return let(
        z, lambda x: 1 / (1 + exp(math.sqrt(8 / math.pi) * (x + 0.044715 * x**3)))
    )
