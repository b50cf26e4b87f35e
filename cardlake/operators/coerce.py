"""Type the 22 text fields into raw-table columns, recording every refused field.

Two sets of limits exist. Profile ``A`` (the default) enforces the narrow
column definitions: amounts below 10^8, coordinates with six places below 1000,
one-character gender and two-character state padded with spaces. Profile ``B``
allows amounts below 10^10, keeps coordinates as the nearest double, keeps
gender and state as free text, and requires an event time.

A NULL field stays NULL and is never refused (except the event time under B).
A refused field becomes NULL and its name is listed, sorted, in
``rejected_fields``. Every rule is a built-in column expression, so the whole
step stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.numbers import (
    decimal_text, integer_text, lenient_from_parts, lenient_parts,
)
from cardlake.schemas import FIELDS

TEXT_COLUMNS = ("merchant", "category", "first", "last", "street", "city", "zip", "job", "trans_num")
COORDINATE_COLUMNS = ("lat", "long", "merch_lat", "merch_long")

ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
US_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Profile:
    """Limits one raw-table definition places on incoming text."""

    name: str
    amount_limit: int          # |amt| after rounding to cents must stay below this
    coordinate_places: int | None  # None keeps the nearest double
    coordinate_limit: int | None
    char_widths: dict | None   # fixed-width columns, None keeps free text
    event_time_required: bool


PROFILE_A = Profile("A", 10 ** 8, 6, 1000, {"gender": 1, "state": 2}, False)
PROFILE_B = Profile("B", 10 ** 10, None, None, None, True)
PROFILES = {"A": PROFILE_A, "B": PROFILE_B}


def get_profile(profile: str | Profile) -> Profile:
    return profile if isinstance(profile, Profile) else PROFILES[profile]


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` or ``M/d/yyyy H:mm[:ss]`` to ``timestamp_ntz``; else NULL."""
    iso = F.when(text.rlike(ISO_TIME_PATTERN), text).try_cast("timestamp_ntz")

    def part(i: int) -> Column:
        return F.regexp_extract(text, US_TIME_PATTERN, i).cast("int")

    seconds = F.when(F.regexp_extract(text, US_TIME_PATTERN, 7) == "", F.lit(0)).otherwise(part(7))
    us_text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", part(3), part(1), part(2), part(4), part(5), seconds)
    us = F.when(text.rlike(US_TIME_PATTERN), us_text).try_cast("timestamp_ntz")
    return F.coalesce(iso, us)


def parse_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` to ``date``; impossible dates give NULL."""
    return F.when(text.rlike(DATE_PATTERN), text).try_cast("date")


def _parse(name: str, text: Column, profile: Profile, via_double: bool) -> Column:
    """Candidate typed value of one field, before any limit is applied."""
    if name in TEXT_COLUMNS:
        return text
    if name in ("cc_num", "unix_time"):
        return lenient_parts(text)
    if name == "trans_date_trans_time":
        return parse_event_time(text)
    if name == "dob":
        return parse_date(text)
    if name == "amt":
        return decimal_text(text).try_cast("decimal(38,2)")
    if name in COORDINATE_COLUMNS:
        if profile.coordinate_places is None:
            return decimal_text(text).try_cast("double")
        return decimal_text(text).try_cast(f"decimal(38,{profile.coordinate_places})")
    if name == "city_pop":
        return integer_text(text).try_cast("int")
    if name == "is_fraud":
        return integer_text(text).try_cast("smallint")
    if name in ("gender", "state"):
        return text if profile.char_widths is None else F.rtrim(text)
    raise KeyError(name)


def _apply_limits(name: str, text: Column, v: Column, profile: Profile,
                  via_double: bool) -> tuple[Column, Column]:
    """(typed value, refused flag) from the text and its candidate ``v``; the flag is never NULL."""
    if name in TEXT_COLUMNS:
        return v, F.lit(False)
    if name in ("cc_num", "unix_time"):
        li = lenient_from_parts(v, via_double)
        return li["value"], li["overflow"]
    if name == "trans_date_trans_time":
        refused = text.isNotNull() & v.isNull()
        if profile.event_time_required:
            refused = refused | text.isNull()
        return v, refused
    if name in ("dob", "city_pop", "is_fraud"):
        return v, text.isNotNull() & v.isNull()
    if name == "amt":
        ok = F.coalesce(F.abs(v) < F.lit(profile.amount_limit), F.lit(False))
        return F.when(ok, v).cast("decimal(12,2)"), text.isNotNull() & ~ok
    if name in COORDINATE_COLUMNS:
        if profile.coordinate_places is None:
            ok = F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False))
        else:
            ok = F.coalesce(F.abs(v) < F.lit(profile.coordinate_limit), F.lit(False))
            # A compact decimal converts to the double nearest to its exact value.
            places = profile.coordinate_places
            digits = len(str(profile.coordinate_limit)) - 1 + places
            return F.when(ok, v).cast(f"decimal({digits},{places})").cast("double"), text.isNotNull() & ~ok
        return F.when(ok, v).cast("double"), text.isNotNull() & ~ok
    if name in ("gender", "state"):
        if profile.char_widths is None:
            return v, F.lit(False)
        width = profile.char_widths[name]
        fits = F.coalesce(F.char_length(v) <= width, F.lit(False))
        return F.rpad(v, width, " "), text.isNotNull() & ~fits
    raise KeyError(name)


def coerce(df: DataFrame, profile: str | Profile = "A", via_double: bool = False,
           keep: tuple[str, ...] = ("partition_id", "msg_offset")) -> DataFrame:
    """``keep`` columns, the 22 typed fields and ``rejected_fields`` (sorted names).

    Three narrow projections (parse, apply limits, assemble) rather than one: each
    parsed value is computed once and then referenced, which keeps every
    generated method small enough for whole-stage code generation.
    """
    prof = get_profile(profile)
    parsed = df.select(*keep, *FIELDS, *[_parse(n, F.col(n), prof, via_double).alias(f"_v_{n}") for n in FIELDS])
    limited_cols = []
    for n in FIELDS:
        value, refused = _apply_limits(n, F.col(n), F.col(f"_v_{n}"), prof, via_double)
        limited_cols += [value.alias(f"_f_{n}"), refused.alias(f"_r_{n}")]
    limited = parsed.select(*keep, *limited_cols)
    values = [F.when(~F.col(f"_r_{n}"), F.col(f"_f_{n}")).alias(n) for n in FIELDS]
    flags = [F.when(F.col(f"_r_{n}"), F.lit(n)) for n in FIELDS]
    rejected = F.array_sort(F.array_compact(F.array(*flags)))
    row = F.struct(*[F.col(k) for k in keep], *values, rejected.alias("rejected_fields"))
    # The typed row leaves through a one-row generator. A later filter on it
    # (accepted or refused) then runs on the typed values; without this barrier
    # the optimizer pushes the filter down to the scan and inlines the parse of
    # every field into it, re-reading each JSON payload once per field.
    return limited.select(F.inline(F.array(row)))
