"""User records against their parsed messages: orphans, silent users,
duplicates and per-user counts. User ids are exact text throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import message_records
from loglens.operators.text import tokenize
from loglens.plans.reports import MESSAGE_RECORDS_SQL
from loglens.session import materialize


def orphan_messages(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid messages whose user id has no user record. The ids are stored
    first (an eager job), so that an id with very many messages can be split."""
    ids = materialize(users.select("user_id").distinct(), "user-ids")
    return message_records(lines).join(ids, "user_id", "left_anti").select("line_id", "user_id", "message")


ORPHAN_MESSAGES_SQL = f"""
WITH {MESSAGE_RECORDS_SQL}
SELECT line_id, user_id, message FROM message_records
WHERE user_id NOT IN (SELECT user_id FROM users)
"""


def users_without_messages(users: DataFrame, lines: DataFrame) -> DataFrame:
    """User ids that sent no valid message."""
    senders = message_records(lines).select("user_id").distinct()
    return users.select("user_id").distinct().join(senders, "user_id", "left_anti")


USERS_WITHOUT_MESSAGES_SQL = f"""
WITH {MESSAGE_RECORDS_SQL}
SELECT DISTINCT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM message_records)
"""


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids with more than one user record and their number of distinct names."""
    return (users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("name").alias("names"))
            .where(F.col("records") > 1))


DUPLICATE_USER_IDS_SQL = """
SELECT user_id, count(*)::BIGINT AS records, count(DISTINCT name)::BIGINT AS names
FROM users GROUP BY user_id HAVING count(*) > 1
"""


def messages_per_user(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user id: its greatest name and its number of valid messages (0 if none)."""
    names = users.groupBy("user_id").agg(F.max("name").alias("name"))
    counts = message_records(lines).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    return (names.join(counts, "user_id", "left")
            .select("user_id", "name", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


MESSAGES_PER_USER_SQL = f"""
WITH {MESSAGE_RECORDS_SQL},
names AS (SELECT user_id, max(name) AS name FROM users GROUP BY user_id),
counts AS (SELECT user_id, count(*) AS messages FROM message_records GROUP BY user_id)
SELECT n.user_id, n.name, coalesce(c.messages, 0)::BIGINT AS messages
FROM names n LEFT JOIN counts c USING (user_id)
"""


def duplicate_messages(lines: DataFrame) -> DataFrame:
    """(user_id, message) pairs sent more than once, with copies and first line_id."""
    return (message_records(lines).groupBy("user_id", "message")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") > 1))


DUPLICATE_MESSAGES_SQL = f"""
WITH {MESSAGE_RECORDS_SQL}
SELECT user_id, message, count(*)::BIGINT AS copies, min(line_id) AS first_line_id
FROM message_records GROUP BY user_id, message HAVING count(*) > 1
"""


def message_word_count(lines: DataFrame) -> DataFrame:
    """Word occurrences per (user_id, word) in the valid messages."""
    words = tokenize(message_records(lines), "message", ["user_id"])
    return words.groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))


MESSAGE_WORD_COUNT_SQL = f"""
WITH {MESSAGE_RECORDS_SQL},
tokens AS (SELECT user_id, unnest(regexp_split_to_array(message, '[ \\t\\n\\r\\f]+')) AS token
           FROM message_records)
SELECT user_id, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*)::BIGINT AS occurrences
FROM tokens WHERE token <> '' GROUP BY 1, 2
"""

MESSAGE_LINE_REJECTS_SQL = """
SELECT line_id, line,
       CASE WHEN line IS NULL THEN NULL
            ELSE len(string_split(regexp_replace(line, ',+$', ''), ','))::INTEGER END AS fields
FROM message_lines
WHERE line IS NULL OR len(string_split(regexp_replace(line, ',+$', ''), ',')) <> 2
"""
