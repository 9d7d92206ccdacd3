"""Expressions over a raw access-log line.

Two readings of a line are supported:

* the loose reading of the counting reports: the client host is the text
  before the first space, and the URL is the second space-separated piece of
  the first double-quoted field;
* the strict reading of the typed log table: the whole line must follow the
  combined log format
  ``host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "method url protocol" status bytes``
  with an optional ``"referrer" "user-agent"`` suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of the bracketed log timestamp, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Strict pattern of a complete log line: host, ident, user, bracketed time,
# quoted "method url protocol", status, bytes, and optionally a quoted
# referrer and user agent. No field may contain a double quote, and the
# first six none of a space either.
# {sizes} stands for the digits of the response size.
_RECORD = (
    r'^[^ "]+ [^ "]+ [^ "]+ '
    r"\[[0-9]{2}/(?:" + "|".join(MONTH_ABBREVIATIONS) + r")/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "
    r'"[^ "]+ [^ "]+ [^ "]+" [0-9]{3} (?:{sizes}|-)'
    r'(?: "[^"]*" "[^"]*")?\z'
)
LOG_RECORD_PATTERN = _RECORD.replace("{sizes}", "[0-9]+")
#: Only lines whose response size fits a long for certain.
ORDINARY_RECORD_PATTERN = _RECORD.replace("{sizes}", "[0-9]{1,18}")
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def has_host(line: Column) -> Column:
    """True when the line yields a client host: not NULL and not only spaces."""
    return line.isNotNull() & ~line.rlike(r"^ +\z")


def host_of(line: Column) -> Column:
    """Text before the first space, or the whole line when it has none."""
    return F.substring_index(line, " ", 1)


def request_url(line: Column) -> Column:
    """Second space-separated piece of the first quoted field, trailing spaces
    removed; NULL when the line has no quote or the request has one piece."""
    request = F.get(F.split(line, '"', 3), 1)
    return F.get(F.split(F.rtrim(request), " ", 3), 1)


def is_well_formed_record(line: Column) -> Column:
    """True when the line matches the strict log pattern (date not yet checked)."""
    return F.coalesce(line.rlike(LOG_RECORD_PATTERN), F.lit(False))


def is_log_record(line: Column, size: Column) -> Column:
    """True when the line matches the strict log pattern and its response size fits
    ``size``, the parsed value. Ordinary lines are settled by the pattern alone, so
    jobs that don't need the size don't parse it."""
    large = line.rlike(LOG_RECORD_PATTERN) & size.isNotNull()
    return F.coalesce(line.rlike(ORDINARY_RECORD_PATTERN) | large, F.lit(False))


def parsed_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a strictly formed line.

    Only meaningful where ``is_well_formed_record`` holds: the pattern fixes
    where every field sits, so the fields are cut out with plain string
    functions rather than further regular expressions. ``event_time`` is NULL
    for an impossible calendar date.
    """
    head = F.split(line, " ", 4)                       # host, ident, user, rest
    rest = F.get(head, 3)                              # [timestamp] "request" status bytes ...
    stamp = F.substring(rest, 2, 26)                   # dd/Mon/yyyy:HH:MM:SS +hhmm
    after = rest.substr(F.lit(31), F.length(rest))     # text after the request's opening quote
    request = F.substring_index(after, '"', 1)
    pieces = F.split(request, " ", 3)                  # method, url, protocol
    tail = after.substr(F.length(request) + 3, F.length(after))
    tail_pieces = F.split(tail, " ", 3)                # status, bytes, optional suffix
    suffix = F.split(F.get(tail_pieces, 2), '"', 5)    # '', referrer, ' ', user agent, ''
    bytes_text = F.get(tail_pieces, 1)
    return {
        "host": F.get(head, 0),
        "ident": F.get(head, 1),
        "auth_user": F.get(head, 2),
        "event_time": F.try_to_timestamp(stamp, F.lit(TIMESTAMP_FORMAT)),
        "method": F.get(pieces, 0),
        "url": F.get(pieces, 1),
        "protocol": F.get(pieces, 2),
        "status": F.get(tail_pieces, 0).try_cast("int"),
        "bytes": F.when(bytes_text != "-", bytes_text.try_cast("bigint")),
        "referrer": F.get(suffix, 1),
        "user_agent": F.get(suffix, 3),
    }


def has_oversized_bytes(line: Column, size: Column) -> Column:
    """True when a well-formed line names a response size that does not fit
    ``size``, its parsed value (a size of ``-`` is NULL too, but not a fault)."""
    return size.isNull() & F.coalesce(line.rlike('^[^"]*"[^"]*" [0-9]{3} [0-9]'), F.lit(False))


def malformed_reason(line: Column, event_time: Column, size: Column) -> Column:
    """Short label of the first problem of a line that is not a log record,
    NULL for a good record (``event_time`` and
    ``size`` are the parsed time and response size of the line)."""
    request = F.get(F.split(line, '"', 3), 1)
    return (
        F.when(line.isNull(), "null line")
        .when(line == "", "empty line")
        .when(F.trim(line) == "", "blank line")
        .when(line.startswith(" "), "leading space")
        .when(~line.contains('"'), "no quoted request")
        .when(F.size(F.split(F.rtrim(request), " ")) != 3, "request is not method url protocol")
        .when(~is_well_formed_record(line), "does not match the log format")
        .when(event_time.isNull(), "invalid timestamp")
        .when(has_oversized_bytes(line, size), "response size out of range")
    )
