"""Column expressions shared by the operators; all are built-in Spark functions."""

from loglens.functions.logline import (
    has_host,
    host_of,
    request_url,
    parsed_fields,
    is_well_formed_record,
    malformed_reason,
)
from loglens.functions.messages import message_fields
from loglens.functions.text import token_array, word_of_token, word_array, nonempty_word_array
from loglens.functions.timecols import (
    utc_date,
    utc_hour_start,
    utc_hour_of_day,
    seconds_between,
)

__all__ = [
    "has_host",
    "host_of",
    "request_url",
    "parsed_fields",
    "is_well_formed_record",
    "malformed_reason",
    "message_fields",
    "token_array",
    "word_of_token",
    "word_array",
    "nonempty_word_array",
    "utc_date",
    "utc_hour_start",
    "utc_hour_of_day",
    "seconds_between",
]
