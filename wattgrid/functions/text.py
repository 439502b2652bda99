"""Text column expressions: trimming, number text, geometry and markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WAITING_TEXT = "Waiting for stream"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white
    space, and the case of the text, are kept."""
    return F.trim(_col(c))


def is_missing_number(c: str | Column) -> Column:
    """NULL or NaN, the two ways a number can be absent."""
    return _col(c).isNull() | F.isnan(_col(c))


def to_double(c: str | Column) -> Column:
    """Metric or coordinate as a double; text that is not a number gives
    NULL instead of failing the job."""
    return _col(c).try_cast("double")


def _scientific_to_plain(s: Column) -> Column:
    """Rewrite scientific number text (``1.0E-4``, ``1.5e+07``) as plain
    decimal text trimmed to its significant digits, keeping at least one
    fractional digit (``0.0001``, ``15000000.0``).  ``s`` should be a cheap
    expression such as a lambda variable, since it is referenced often."""
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)[eE]", 1), r"\.", ""), r"0+$", "")
    exp = F.regexp_extract(s, r"[eE]([-+]?[0-9]+)$", 1).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit(".0"))
    split = F.concat(sign, F.left(digits, exp + 1), F.lit("."), F.right(digits, F.length(digits) - exp - 1))
    return (F.when(F.length(digits) == 0, F.concat(sign, F.lit("0.0")))
            .when(exp < 0, small)
            .when(F.length(digits) <= exp + 1, whole)
            .otherwise(split))


def _shortest_scientific(x: Column) -> Column:
    """Scientific text with the fewest digits that parses back to ``x``:
    precisions 0 to 16 are tried in order and the first exact one is kept."""
    options = F.transform(F.sequence(F.lit(0), F.lit(16)),
                          lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    return F.filter(options, lambda o: o.cast("double") == x)[0]


def shortest_decimal_text(c: str | Column) -> Column:
    """A double as its shortest round-trip decimal text, never with an
    exponent and with at least one fractional digit (``151.0``, ``-32.5``,
    ``0.0001``).  NaN gives ``nan`` and infinities ``inf`` / ``-inf``.

    The JVM's own rendering is used when it is plain and has fewer than 16
    significant digits, which covers nearly every value.  Otherwise (very
    small or large magnitudes, or long digit strings, where that rendering
    is not always the shortest) the shortest precision that reads back as
    the same double is searched and rewritten without an exponent; that
    slower branch binds its text to a lambda variable so the expression
    stays small.
    """
    x = _col(c).cast("double")
    java = x.cast("string")
    sig_digits = F.length(F.regexp_replace(F.regexp_replace(
        F.substring_index(java, "E", 1), r"[^0-9]", ""), r"^0+", ""))
    fast = ~java.contains("E") & (sig_digits < 16)
    sci = _shortest_scientific(x)
    slow = F.transform(F.array(sci), _scientific_to_plain)[0]
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(fast, java)
        .otherwise(slow)
    )


def point_geometry(lon: str | Column, lat: str | Column) -> Column:
    """``POINT(<lon> <lat>)`` WKT text, longitude first, no SRID."""
    return _point(F.col(lon) if isinstance(lon, str) else lon, F.col(lat) if isinstance(lat, str) else lat)


def _point(lon: str | Column, lat: str | Column) -> Column:
    return F.concat(F.lit("POINT("), shortest_decimal_text(lon), F.lit(" "),
                    shortest_decimal_text(lat), F.lit(")"))


def fixed3(c: str | Column) -> Column:
    """Three decimals, rounded half-to-even from the double's exact binary
    value, without grouping (``0.0625`` -> ``0.062``, ``-2.5`` -> ``-2.500``)."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.000"))


def value_text(value: str | Column, unit: Column) -> Column:
    """Value with three decimals and its unit, or the waiting text when the
    value is NULL or NaN."""
    v = _col(value)
    return F.when(is_missing_number(v), F.lit(WAITING_TEXT)).otherwise(F.concat(fixed3(v), F.lit(" "), unit))


def html_escape(c: str | Column) -> Column:
    """Escape text for HTML: ``& < > " '``; NULL becomes empty text."""
    t = F.coalesce(_col(c).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        t = F.replace(t, F.lit(raw), F.lit(entity))
    return t
