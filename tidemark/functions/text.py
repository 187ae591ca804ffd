"""Text expressions: space tokenising with trailing-empty removal and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import ColumnOrName, _col


def split_drop_trailing(s: ColumnOrName, sep: str = " ") -> Column:
    """Split at every ``sep``; keep leading and inner empty tokens, drop trailing ones.

    ``" a  b  "`` gives ``["", "a", "", "b"]``, an empty string gives ``[""]`` and
    a string made only of separators gives ``[]``.  ``sep`` is one literal character.
    """
    c = _col(s)
    esc = "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


# Hex patterns of the well-formed UTF-8 byte sequences (Unicode Table 3-7).
_UTF8_SEQUENCE = "|".join(
    [
        "[0-7][0-9A-F]",
        "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",
        "E0[AB][0-9A-F][89AB][0-9A-F]",
        "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]",
        "ED[89][0-9A-F][89AB][0-9A-F]",
        "F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}",
        "F[1-3](?:[89AB][0-9A-F]){3}",
        "F48[0-9A-F](?:[89AB][0-9A-F]){2}",
    ]
)


def decode_utf8_per_byte(b: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, turning every byte outside a well-formed sequence into one U+FFFD.

    Valid input takes the fast path.  Otherwise the bytes are rewritten in hex:
    each run of well-formed sequences is kept and the single byte after it is
    replaced by EF BF BD, the encoding of U+FFFD.  Runs entirely in the JVM.
    """
    raw = _col(b)
    as_text = raw.cast("string")
    fixed_hex = F.regexp_replace(F.hex(raw), f"\\G((?:{_UTF8_SEQUENCE})*+)[0-9A-F]{{2}}", "$1EFBFBD")
    repaired = F.unhex(fixed_hex).cast("string")
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(as_text), as_text
    ).otherwise(repaired)
