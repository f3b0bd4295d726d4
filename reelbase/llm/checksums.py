"""Checksum and format validators that reject false positive identifier matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from reelbase.llm.expressions import array_sum


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return length(extract_digits(value)).between(12, 19) & (
        _digit_sum(value, luhn_term) % 10 == 0
    )


def is_routing_number(value: Column) -> Column:
    """Return whether a nine-digit value passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        _digit_sum(value, lambda digit, position: digit * lit([1, 7, 3])[position % 3])
        % 10
        == 0
    )


def is_iban(value: Column) -> Column:
    """Return whether a bank account number passes the ISO 13616 mod-97 check."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_ip_address(value: Column) -> Column:
    """Return whether every dot-separated octet is at most 255."""
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def is_phone_number(value: Column) -> Column:
    """Return whether the value has the 9 to 15 digits of a full phone number."""
    return length(extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Return whether the SSN's area, group and serial numbers are in valid ranges."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _digit_sum(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over the digits, where the rightmost has position 0."""
    digits = split(reverse(extract_digits(value)), "")
    terms = transform(
        digits, lambda digit, position: term_fn(digit.cast("int"), position)
    )
    return array_sum(terms, lambda x: x)
