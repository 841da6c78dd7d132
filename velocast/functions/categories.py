"""Category and code columns derived from readings.

Boundaries are kept exactly as the analysis defines them, including the
gaps: a felt temperature of exactly 10 or 25 falls in no named category
and gets the empty string, and a humidity of exactly 55 is Oppressive.
Labels are compared exactly, so case and space variants do not match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four weather labels of the input record and their text codes.
WEATHER_CODES = {
    "Clear or partly cloudy": "1",
    "Mist": "2",
    "Light snow or rain": "3",
    "heavy rain/ice pellets/snow + fog": "4",
}
WEATHER_LABELS = list(WEATHER_CODES)
# Yes/no flags and their text codes.
FLAG_CODES = {"No": "0", "Yes": "1"}
SEASONS = ["spring", "summer", "fall", "winter"]
# The labels that each text column of a record should hold.
KNOWN_LABELS = {"season": SEASONS, "holiday": list(FLAG_CODES), "workingday": list(FLAG_CODES), "weather": WEATHER_LABELS}
# Named felt-temperature categories, in order of temperature.
TEMP_CATEGORIES = ["Cold", "Mild", "Hot"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temp_category(temp_feel="temp_feel", low: float = 10.0, high: float = 25.0,
                  missing: str | None = None) -> Column:
    """Cold below ``low``, Mild strictly between, Hot above ``high``.

    Exactly ``low`` or ``high`` gives ''. Null gives ``missing`` (null by default).
    """
    c = _col(temp_feel)
    return (
        F.when(c.isNull(), F.lit(missing))
        .when(c < low, "Cold")
        .when((c > low) & (c < high), "Mild")
        .when(c > high, "Hot")
        .otherwise("")
    )


def humidity_category(humidity="humidity", low: float = 55.0, high: float = 65.0,
                      missing: str | None = None) -> Column:
    """Dry below ``low``, Sticky strictly between, Oppressive otherwise (``low`` included)."""
    c = _col(humidity)
    return (
        F.when(c.isNull(), F.lit(missing))
        .when(c < low, "Dry")
        .when((c > low) & (c < high), "Sticky")
        .otherwise("Oppressive")
    )


def _code(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for label, code in mapping.items():
        expr = (F.when(c == label, code) if expr is None else expr.when(c == label, code))
    return expr.otherwise("")


def weather_code(weather="weather", mapping: dict[str, str] | None = None) -> Column:
    """Text code '1'..'4' of an exact weather label, otherwise ''."""
    return _code(_col(weather), mapping or WEATHER_CODES)


def flag_code(flag) -> Column:
    """'0' for exactly No, '1' for exactly Yes, otherwise ''."""
    return _code(_col(flag), FLAG_CODES)


def decoded_weather(code="weather_code") -> Column:
    """The weather label of a text code, null for any other code."""
    label = F.lit(None).cast("string")
    for name, own in WEATHER_CODES.items():
        label = F.when(_col(code) == own, name).otherwise(label)
    return label


def known_label(value, labels: list[str]) -> Column:
    """The one of ``labels`` that equals ``value`` but for outer white space and the case of A to Z, else null."""
    fold = lambda c: F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    found = fold(F.regexp_replace(_col(value), r"(?U)\A\s+|\s+\z", ""))
    return F.coalesce(*(F.when(found == fold(F.lit(label)), label) for label in labels))
