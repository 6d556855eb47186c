"""Column expressions for the CPF, Brazil's taxpayer number: nine digits followed by two check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CPF_LENGTH = 11


def cpf_digits(cpf: Column | str) -> Column:
    """Extract the digits and restore leading zeros. Return null if there are no digits or too many."""
    digits = F.regexp_replace(cpf, "[^0-9]+", "")
    return F.when(
        F.length(digits).between(1, CPF_LENGTH), F.lpad(digits, CPF_LENGTH, "0")
    )


def is_placeholder(digits: Column) -> Column:
    """Return whether all digits are equal. Such numbers pass the checksum but are never issued."""
    return digits == F.repeat(F.substring(digits, 1, 1), CPF_LENGTH)


def passes_check(digits: Column) -> Column:
    """Return whether both check digits are valid for the digits that precede them."""
    values = [
        F.ascii(F.substring(digits, index + 1, 1)) - ord("0")
        for index in range(CPF_LENGTH)
    ]

    def is_valid_check_digit(prefix_length: int) -> Column:
        weighted_sum = sum(
            value * (prefix_length + 1 - index)
            for index, value in enumerate(values[:prefix_length])
        )
        return weighted_sum * 10 % 11 % 10 == values[prefix_length]

    return is_valid_check_digit(9) & is_valid_check_digit(10)


def masked_digit_variants(digits: Column) -> Column:
    """Return the eleven variants with one digit masked.

    Two numbers share a variant if and only if their Hamming distance is at most one.
    """
    return F.array(
        *[F.overlay(digits, F.lit("?"), index + 1, 1) for index in range(CPF_LENGTH)]
    )
