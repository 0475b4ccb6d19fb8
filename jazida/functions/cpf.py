"""Masking, normalization and validation of the CPF, Brazil's 11-digit individual taxpayer ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, right, substring, translate, when

from jazida.functions.text import ascii_digits

MASK_PREFIX = "***.***.***-"


def mask_cpf(cpf: Column | str) -> Column:
    """Mask all but the last two characters, preserving nulls."""
    return concat(lit(MASK_PREFIX), right(cpf, lit(2)))


def is_masked(cpf: Column) -> Column:
    """Check whether a value has been masked by :func:`mask_cpf`."""
    return cpf.startswith(MASK_PREFIX)


def is_formatted(cpf: Column) -> Column:
    """Check whether a value matches the unmasked format ``NNN.NNN.NNN-NN``."""
    return cpf.rlike(r"\A\d{3}\.\d{3}\.\d{3}-\d{2}\z")


def normalize_cpf(cpf: Column | str) -> Column:
    """Return a CPF's 11 digits, or null for other lengths and repeated-digit placeholders."""
    digits = ascii_digits(cpf)
    return when(digits.rlike(r"\A(?!(\d)\1{10})\d{11}\z"), digits)


def classify_cpf(cpf: Column | str) -> Column:
    """Classify a CPF as ``missing``, ``malformed``, ``valid`` or ``wrong_check_digit``."""
    unformatted_cpf = translate(cpf, ".- ", "")
    return (
        when(unformatted_cpf.isNull() | (unformatted_cpf == ""), "missing")
        .when(~unformatted_cpf.rlike(r"\A\d{11}\z"), "malformed")
        .when(_has_valid_check_digits(unformatted_cpf), "valid")
        .otherwise("wrong_check_digit")
    )


def _has_valid_check_digits(unformatted_cpf: Column) -> Column:
    """Validate check digits 10 and 11 against all preceding digits, with weights descending to 2."""
    digits = [
        F.ascii(substring(unformatted_cpf, position, 1)) - ord("0")
        for position in range(1, 12)
    ]

    def is_valid_check_digit(position: int) -> Column:
        weighted_sum = sum(
            digit * weight for digit, weight in zip(digits, range(position, 1, -1))
        )
        return weighted_sum * 10 % 11 % 10 == digits[position - 1]

    return is_valid_check_digit(10) & is_valid_check_digit(11)
