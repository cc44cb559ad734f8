"""Column expressions shared by the jobs: SKU parsing, quantity text, money, time.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- SKUs -----------------------------------------------------------------------------

# A SKU ends in '-' and the decimal product id (ASCII digits only, leading zeros allowed).
SKU_SUFFIX = r"-([0-9]+)\z"


def sku_product_id(sku: Column) -> Column:
    """Product id named by a well-formed SKU, else null.

    Well formed: at least 2 bytes, contains '-', every character after the last '-'
    is an ASCII digit (so it ends in one), and that suffix fits a signed 64-bit
    integer.
    """
    return F.regexp_extract(sku, SKU_SUFFIX, 1).try_cast("long")  # without a suffix '', which is no number


def sku_code(text: Column) -> Column:
    """Two-letter code of a name or option used to build SKUs.

    The text itself when it has at most 2 bytes; else its first two ASCII consonants
    (Y counts as one) in upper case; with fewer than two, its first two characters.
    """
    consonants = F.regexp_replace(text, r"[^B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z]", "")
    return (
        F.when(F.octet_length(text) <= 2, text)
        .when(F.length(consonants) >= 2, F.upper(F.substring(consonants, 1, 2)))
        .otherwise(F.substring(text, 1, 2))
    )


# --- Quantity text --------------------------------------------------------------------

# A command quantity: optional sign then ASCII digits only, nothing else.
STRICT_INT = r"^[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """Signed 32-bit integer written as [+-]digits with nothing around it, else null."""
    return F.when(text.rlike(STRICT_INT), text.try_cast("int"))


# --- Money ----------------------------------------------------------------------------


def currency_ok(currency: Column) -> Column:
    return currency.isin("USD", "COP")


def round_half_up(amount: Column, places: int) -> Column:
    """Exact decimal rounding, half away from zero (Spark's ``round`` on decimals)."""
    return F.round(amount, places)


def round_to_currency(amount: Column, currency: Column) -> Column:
    """Round to the currency's scale: 2 places for USD, 3 for COP, null otherwise."""
    return F.when(currency == "USD", F.round(amount, 2)).when(currency == "COP", F.round(amount, 3))


def decimal_text(amount: Column) -> Column:
    """A decimal value written as plain text (no exponent, no separators)."""
    return amount.cast("string")


def plain_decimal(text: Column, precision: int = 18, scale: int = 4) -> Column:
    """Parse a plain decimal number text (digits with optional sign and fraction)."""
    number = F.regexp_extract(text, r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z", 0)  # '' for other text
    return number.try_cast(f"decimal({precision},{scale})")


# --- Time -----------------------------------------------------------------------------

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )
