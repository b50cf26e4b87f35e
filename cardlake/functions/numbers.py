"""Lenient number parsing and exact rounding, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number in ASCII: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer in ASCII digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Infinity spelled as text, any case, optional sign.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"

_TWO_63 = float(2 ** 63)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_text(col: Column) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL; zero loses its exponent, which casts refuse."""
    t = strip_space(col)
    has_exponent = t.contains("e") | t.contains("E")
    plain = F.when(has_exponent, F.regexp_replace(t, r"^([+-]?[0.]+)[eE].*", "$1")).otherwise(t)
    return F.when(t.rlike(DECIMAL_PATTERN), plain)


def integer_text(col: Column) -> Column:
    """The trimmed text when it is an integer, else NULL."""
    t = strip_space(col)
    return F.when(t.rlike(INTEGER_PATTERN), t)


def lenient_parts(col: Column | str) -> Column:
    """First stage of ``lenient_integer``: the trimmed text split into its pieces.

    Kept as its own projection so the second stage reads plain columns; the
    pieces are referenced several times there.
    """
    col = F.col(col) if isinstance(col, str) else col
    t = strip_space(col)
    digits = t.rlike(r"^[0-9]+\z")  # most numbers are nothing else and need no further look

    def unless_digits(value: str | Column | bool, other: Column) -> Column:
        return F.when(digits, value).otherwise(other)

    return F.struct(
        col.isNull().alias("missing"),
        t.alias("text"),
        unless_digits(True, t.rlike(DECIMAL_PATTERN)).alias("is_number"),
        unless_digits(False, t.rlike(INFINITY_PATTERN)).alias("is_infinity"),
        unless_digits("", F.regexp_extract(t, r"^([+-]?)", 1)).alias("sign"),
        unless_digits(t, F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)).alias("whole"),
        unless_digits("", F.regexp_extract(t, r"^[+-]?[0-9]*\.?([0-9]*)", 1)).alias("frac"),
        unless_digits("", F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1)).alias("exp_text"),
    )


def lenient_from_parts(parts: Column, via_double: bool = False) -> Column:
    """Second stage of ``lenient_integer``: struct ``(value, overflow)`` from ``lenient_parts``.

    Exact mode truncates as text: the exponent moves the decimal point, so for
    ``e >= 0`` the integer digits are followed by the first ``e`` fraction
    digits (zero-padded) and for ``e < 0`` the last ``-e`` integer digits are
    dropped; what is left is the truncated integer.
    """
    is_number, is_infinity = parts["is_number"], parts["is_infinity"]
    if via_double:
        d = parts["text"].try_cast("double")
        out_of_range = F.isnan(d) | (d >= F.lit(_TWO_63)) | (d < F.lit(-_TWO_63))
        overflow = is_infinity | (is_number & out_of_range)
        value = F.when(is_number & ~out_of_range, d.cast("long"))
    else:
        whole, frac = parts["whole"], parts["frac"]
        # Exponents are clamped to +-10^9; any value that far out is zero or an overflow.
        exp = F.greatest(F.least(F.coalesce(parts["exp_text"].try_cast("double"), F.lit(0.0)),
                                 F.lit(1e9)), F.lit(-1e9)).cast("int")
        # Fraction digits moved in front of the point; padding is capped at the
        # fraction's length plus 20, beyond which the value overflows anyway.
        moved = F.least(exp, F.length(frac) + 20)
        digits = F.substring(F.concat(whole, F.rpad(frac, F.greatest(moved, F.lit(0)), "0")),
                             F.lit(1), F.greatest(F.length(whole) + moved, F.lit(0)))
        # Leading zeros are harmless to the cast; a number beyond 64 bits casts to NULL.
        exact = F.concat(F.when(parts["sign"] == "-", F.lit("-")).otherwise(F.lit("")), F.lit("0"), digits
                         ).try_cast("long")
        overflow = is_infinity | (is_number & exact.isNull())
        value = F.when(is_number, exact)
    overflow = F.when(parts["missing"], F.lit(False)).otherwise(F.coalesce(overflow, F.lit(False)))
    return F.struct(value.alias("value"), overflow.alias("overflow"))


def lenient_integer(col: Column | str, via_double: bool = False) -> Column:
    """Struct ``(value bigint, overflow boolean)`` from loosely written integer text.

    Accepts exponent and fraction forms (``3.56637E+15``, ``12.9``) and truncates
    toward zero. Blank, ``nan`` and text that is not a number give NULL without
    overflow. Infinities and values outside the signed 64-bit range give NULL
    with ``overflow`` true. With ``via_double`` the number is first rounded to
    the nearest double, reproducing loaders that convert through a float.

    For wide projections prefer the two stages ``lenient_parts`` and
    ``lenient_from_parts`` in consecutive selects.
    """
    return lenient_from_parts(lenient_parts(col), via_double)


def half_away_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly, for den > 0.

    Both inputs are integral; the arithmetic runs in ``decimal(38,0)`` so no
    float rounding or long overflow can creep in.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def scaled_decimal(unscaled: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of ``10^-scale`` units into ``decimal(precision, scale)``."""
    value = unscaled.cast("decimal(38,0)") / F.lit(10 ** scale)
    return value.cast(f"decimal({precision},{scale})")


def rounded_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as a decimal.

    NULL when either input is NULL or ``den`` is zero.
    """
    return scaled_decimal(half_away_div(num.cast("decimal(38,0)") * (10 ** scale), den), scale, precision)
