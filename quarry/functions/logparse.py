"""Column expressions that read the fields of a Common Log Format line.

A line looks like ``host ident user [dd/Mon/yyyy:HH:mm:ss zone] "request" status bytes``.  Each
field is read on its own and becomes NULL when it cannot be read, so one damaged field never
costs the others.  Everything is a native Spark expression (position arithmetic, short
substrings, anchored patterns and ``try_`` casts), so parsing stays inside whole-stage code
generation, stays cheap when Catalyst repeats an expression inside a pushed-down filter, and
does not depend on the session's ANSI setting or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used by the log's time stamp, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# First token, when the line starts with three space-free tokens and then an opening bracket.
HOST_PATTERN = r"^([^ ]+) [^ ]+ [^ ]+ \["
# dd/Mon/yyyy:HH:mm:ss, the first 20 characters of the bracketed text.
STAMP_PATTERN = r"^[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Text between the first and the last double quote.
REQUEST_PATTERN = r'(?s)^[^"]*"(.*)"'
# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Unsigned decimal digits, the only byte count a well-formed line carries besides '-'.
DIGITS_PATTERN = r"^[0-9]+\z"


def log_host(line: Column) -> Column:
    """The host, or NULL when the line does not start like a log line."""
    return F.nullif(F.regexp_extract(line, HOST_PATTERN, 1), F.lit(""))


def log_stamp_text(line: Column) -> Column:
    """At most the first 20 characters of the bracketed time text (the part that is parsed)."""
    open_at = F.instr(line, "[")
    close_at = F.call_function("locate", F.lit("]"), line, open_at + 1)
    length = F.least(close_at - open_at - 1, F.lit(20))
    return F.when((open_at > 0) & (close_at > 0), F.substr(line, open_at + 1, length)).otherwise(F.lit(""))


def parse_log_stamp(text: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of ``dd/Mon/yyyy:HH:mm:ss`` at the start of ``text``.

    The zone offset that follows is ignored on purpose: times stay as written.  The month name
    is case-sensitive, and impossible dates or clock times give NULL.  One pattern check
    validates the layout; the fields are then read at their fixed offsets.  ``text`` is referred to
    once for each field, so it should be a plain column.
    """

    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 4, 3)).cast("int")
    seconds = field(19, 2)
    return F.when(
        text.rlike(STAMP_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(field(8, 4), month, field(1, 2), field(13, 2), field(16, 2), seconds),
    )


def log_request(line: Column) -> Column:
    """The request between the first and last double quote, quotes inside kept."""
    return F.nullif(F.regexp_extract(line, REQUEST_PATTERN, 1), F.lit(""))


def integer_token(token: Column, type_name: str) -> Column:
    """``token`` as an integer of ``type_name`` when it is a signed decimal in range, else NULL."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast(type_name))


def log_second_last_token(line: Column) -> Column:
    """The second-last space-separated token, NULL when the line has no space."""
    return F.when(F.instr(line, " ") > 0, F.substring_index(F.substring_index(line, " ", -2), " ", 1))


def log_status(line: Column) -> Column:
    """HTTP reply code: the second-last space-separated token as INT."""
    return integer_token(log_second_last_token(line), "int")


def log_last_token(line: Column) -> Column:
    """The last space-separated token (the byte count of a well-formed line)."""
    return F.substring_index(line, " ", -1)


def log_bytes(line: Column) -> Column:
    """Bytes in the reply: the last token as BIGINT; '-' and anything unreadable give NULL."""
    return integer_token(log_last_token(line), "bigint")


def bytes_token_ok(line: Column) -> Column:
    """True when the last token is unsigned digits or a single dash."""
    last = log_last_token(line)
    return last.rlike(DIGITS_PATTERN) | (last == F.lit("-"))
