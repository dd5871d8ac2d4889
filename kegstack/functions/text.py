"""Column expressions for listing text. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def one_line(col: Column | str) -> Column:
    """Replace each CR and LF with one space, so a reply body lands as one line."""
    return F.translate(_c(col), "\r\n", "  ")


#: Strict JSON: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column | str) -> Column:
    """Whether a text is one JSON value and nothing else, of any size and with repeated keys.

    Spark's parser stops behind the first value. As a field's value and as an array's element, only a single
    whole value leaves the text around it valid.
    """
    ok = F.lit(True)
    for before, after in (('{"v":', "}"), ('{"v":[', "]}")):
        wrapped = F.concat(F.lit(before), _c(text), F.lit(after))
        # The value itself is not asked for, so the parser only passes over it.
        ok &= F.from_json(wrapped, "none string, _corrupt_record string", STRICT_JSON)["_corrupt_record"].isNull()
    return _c(text).isNotNull() & ~F.regexp_like(_c(text), F.lit(r"^\s*$")) & ok


def quote_numbers(text: Column | str) -> Column:
    """Turn numbers that parsing would spell anew, such as ``1.50`` or ``1e3``, into strings spelled the same."""
    string, number = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', r"(-0|-?[0-9]++[.eE][0-9.eE+-]*+)"
    quoted = F.regexp_replace(_c(text), f"(?s){string}|{number}", '"$1$2"')
    return F.when(F.regexp_like(_c(text), F.lit(rf"[:\[,]\s*{number}")), quoted).otherwise(_c(text))


def trim_spaces(col: Column | str) -> Column:
    """Strip U+0020 at both ends only; tabs, newlines and no-break spaces stay."""
    return F.trim(_c(col))


def lenient_double(col: Column | str) -> Column:
    """Text to double; text that is not a number gives NULL and the row stays."""
    return _c(col).try_cast("double")


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (no-break space included)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_name(col: Column | str) -> Column:
    """Lower-case, collapse every run of Unicode white space to one space, strip the ends."""
    collapsed = F.regexp_replace(F.lower(_c(col)), r"(?U)\s+", " ")
    return F.trim(collapsed)


def phone_digits(col: Column | str) -> Column:
    """Keep only the characters 0-9 of a phone number, in order."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def url_host(col: Column | str) -> Column:
    """Host of a website URL: lower-cased, scheme dropped, cut at / : ? #, no leading www."""
    lowered = F.lower(_c(col))
    no_scheme = F.when(F.instr(lowered, "://") > 0, F.regexp_replace(lowered, r"(?s)^.*?://", "")).otherwise(
        lowered
    )
    host = F.regexp_extract(no_scheme, r"^[^/:?#]*", 0)
    return F.regexp_replace(host, r"^www\.", "")


def normalize_op(col: Column | str) -> Column:
    """Change-feed operation trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_c(col)))


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_c(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
