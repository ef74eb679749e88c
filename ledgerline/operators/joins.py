"""Key-based filters written as semi and anti joins.

Only a counted ``key_list`` forces a broadcast. Adaptive execution converts any
other join to one after it has measured the smaller side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.vocab import BOT_AGENT_PATTERN

#: The longest list of keys that every executor gets whole; of text keys, it takes some 400 MB there.
LISTED_KEYS = 4_000_000


def key_list(keys: DataFrame, longest: int = LISTED_KEYS) -> DataFrame:
    """A stored table of distinct keys, which joins send to every executor unless it is too long.

    Spark's own limit for that is a few megabytes. Beyond it, a join with a
    short list would shuffle every row of the other table.
    """
    return F.broadcast(keys) if keys.count() <= longest else keys


def keep_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is a parent key; NULL keys drop."""
    keys = parent.select(F.col(parent_key or key).alias(key))
    return df.join(keys, key, "left_semi")


def keep_known_or_null(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows with a NULL ``key`` or one found among the parent keys."""
    known = parent.select(F.col(parent_key or key).alias(key)).distinct().withColumn("_known", F.lit(True))
    return df.join(known, key, "left").where(F.col(key).isNull() | F.col("_known")).drop("_known")


def bot_sessions(events: DataFrame, session: str = "session_id", agent: str = "user_agent",
                 pattern: str = BOT_AGENT_PATTERN) -> DataFrame:
    """Distinct sessions having any event with a bot user agent; a NULL agent is no bot."""
    return events.where(F.col(agent).rlike(pattern)).select(session).distinct()


def drop_bot_sessions(events: DataFrame, session: str = "session_id", agent: str = "user_agent",
                      pattern: str = BOT_AGENT_PATTERN) -> DataFrame:
    """Every event of a session that holds a bot event is removed."""
    return events.join(bot_sessions(events, session, agent, pattern), session, "left_anti")
