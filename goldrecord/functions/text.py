"""Scalar derivations of the product feeds, as native column expressions.

Each takes a column and treats NULL as '' so that it is safe on raw rows. Only
`normalise_name` needs Python (Unicode normalisation has no SQL function); it
is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldrecord.functions.udfs import WHITE_SPACE_CHARS, normalise_name_udf

# Marker that starts the size text inside a catalogue size description.
SIZE_MARKER = "Medidas"

# A value is a video link only if the whole value, untrimmed, matches this
# pattern; group 1 is the 11-character id. Case-sensitive, ASCII \w and \s,
# greedy, so the last fitting 11-character token wins.
VIDEO_URL_PATTERN = (
    r"\Ahttps?://(?:[A-Za-z0-9-]+\.)?(?:youtu\.be/|youtube\.com\S*[^\w\s-])"
    r"([\w -]{11})(?:[?=&+%./][?=&+%\w./-]*)?\z"
)

# Hosts whose links should carry a video id.
VIDEO_HOST_MARKERS = ("youtube.com", "youtu.be")

# The same class for Java regular expressions, evaluated inside the JVM.
JAVA_WHITE_SPACE = r"\p{IsWhite_Space}"

def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def composite_label(group: Column | str, code: Column | str, description: Column | str) -> Column:
    """'<group> - <code> - <description>'; NULL parts read as '', separators kept."""
    return F.concat(_text(group), F.lit(" - "), _text(code), F.lit(" - "), _text(description))


def size_text(c: Column | str) -> Column:
    """Text from the first case-sensitive 'Medidas' to the end; the whole text without it."""
    t = _text(c)
    return t.substr(F.greatest(F.instr(t, SIZE_MARKER), F.lit(1)), F.length(t) + 1)


def video_id(c: Column | str) -> Column:
    """The video id when the whole value is a video URL, else the value unchanged ('' for NULL)."""
    t = _text(c)
    return F.coalesce(F.nullif(F.regexp_extract(t, VIDEO_URL_PATTERN, 1), F.lit("")), t)


def matches_video_url(c: Column | str) -> Column:
    return _text(c).rlike(VIDEO_URL_PATTERN)


def names_video_host(c: Column | str) -> Column:
    t = F.lower(_text(c))
    cond = F.lit(False)
    for host in VIDEO_HOST_MARKERS:
        cond = cond | (F.instr(t, host) > 0)
    return cond


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"^{JAVA_WHITE_SPACE}+|{JAVA_WHITE_SPACE}+$", "")


def is_white_space_only(c: Column | str) -> Column:
    """True for a non-empty value made only of Unicode white space."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.length(col) > 0) & col.rlike(f"^{JAVA_WHITE_SPACE}+$")


def normalise_name(c: Column | str) -> Column:
    """Unicode NFC, case folding, white-space runs to one space, trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return normalise_name_udf(col)


# The same derivations as SQL text over a column expression, for wide projections.

def composite_label_sql(group: str, code: str, description: str) -> str:
    from goldrecord.functions.sql import text
    return f"concat({text(group)}, ' - ', {text(code)}, ' - ', {text(description)})"


def size_text_sql(expr: str) -> str:
    from goldrecord.functions.sql import lit, text
    t = text(expr)
    return f"substr({t}, greatest(instr({t}, {lit(SIZE_MARKER)}), 1))"


def video_id_sql(expr: str) -> str:
    from goldrecord.functions.sql import lit, text
    t = text(expr)
    return f"coalesce(nullif(regexp_extract({t}, {lit(VIDEO_URL_PATTERN)}, 1), ''), {t})"
