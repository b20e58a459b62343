"""Conversations from messages that quote each other, linked through the quoted passages.

Lines marked with ``>`` are quoted, with one mark per level. A message answers
the one whose own words stand at its first quote level, above the same deeper
quotes; of several, the latest before it. If that message is missing, deeper
levels name an older one. All steps are sorts, joins and aggregations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.ordering import sorted_layout
from sparkmine.session import checkpoint_dir

MARKS = r"^(\s*>)+"
NO_WORDS = hashlib.sha256(b"").hexdigest()


def _words(lines: Column) -> Column:
    """Hash of a passage, given without quote marks and capitals, whatever its spacing."""
    return F.sha2(F.trim(F.regexp_replace(F.array_join(lines, " "), r"\s+", " ")), 256)


def _once(**columns: Column) -> Column:
    """Columns computed once a row: a plain projection would be copied into every lambda that reads it."""
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def _key(passages: Column, kind: str) -> Column:
    """One key for passages in a row; null if all are empty."""
    return F.when(F.exists(passages, lambda x: x != NO_WORDS), F.unhex(F.sha2(F.concat(F.lit(kind), F.array_join(passages, ",")), 256)))


def _latest_before(events: DataFrame) -> DataFrame:
    """For every question (key, message_id, asks), the last message before it that offers the key: rows whose ``asks`` is null.

    Rows are sorted by key and id over all tasks, so a common passage spans
    several of them; each task takes over what the ones before found for its first key.
    """
    laid = sorted_layout(events, ["key", "message_id", F.col("asks").asc_nulls_last()])
    offer = F.when(F.col("asks").isNull(), F.col("message_id"))
    here = Window.partitionBy("_pid", "key").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    # A key that goes on in the next task is the last one of its own.
    ends = laid.groupBy("_pid").agg(F.max(F.struct("key", offer.alias("offer"))).alias("end")).select("_pid", "end.*")
    tasks = laid.groupBy("_pid").agg(F.min("key").alias("key"))
    carried = (
        tasks.join(ends.withColumnRenamed("_pid", "before"), "key").where("before < _pid").groupBy("_pid", "key").agg(F.max("offer").alias("carried"))
    )
    found = laid.withColumn("original", F.max(offer).over(here)).where("asks is not null").join(F.broadcast(carried), ["_pid", "key"], "left")
    return found.select("message_id", "asks", F.coalesce("original", "carried").alias("original")).where("original is not null")


def _replies(lines: DataFrame) -> DataFrame:
    """The message each message answers: message_id, reply_to."""
    level = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 0), r"\s", ""))
    marked = F.transform("lines", lambda x: F.struct(level(x).alias("level"), F.lower(F.regexp_replace(x, MARKS, "")).alias("words")))
    lines = lines.where("message_id is not null").select("message_id", _once(marked=marked))
    levels = F.sequence(F.lit(0), F.array_max("marked.level"))
    parts = F.transform(levels, lambda k: _words(F.filter("marked", lambda x: x["level"] == k)["words"]))
    whole = F.transform(levels, lambda k: _words(F.filter("marked", lambda x: x["level"] >= k)["words"]))
    lines = lines.select("message_id", _once(parts=parts, whole=whole, deepest=F.array_max("marked.level"))).checkpoint()
    # A message offers its own words, alone and with each further level that it quotes, and its whole text.
    threads = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda n: _key(F.slice("parts", 1, n), "thread"))
    offers = F.concat(threads, F.array(_key(F.slice("whole", 1, 1), "whole")))
    offers = lines.select("message_id", F.explode_outer(offers).alias("key"), F.lit(None).cast("int").alias("asks"))

    # The nearest level counts; there, a passage with all that it quotes says more than the passage alone.
    def questions(depth: Column) -> Column:
        left = F.col("deepest") - depth + 1
        passages = lambda n: _key(F.slice("parts", depth + 1, n), "thread")
        keys = [passages(left), _key(F.slice("whole", depth + 1, F.lit(1)), "whole"), F.when(left > 2, passages(F.lit(2))), F.when(left > 1, passages(F.lit(1)))]
        return F.array(*[F.struct(key.alias("key"), (4 * depth + rank).alias("asks")) for rank, key in enumerate(keys)])

    asked = lines.where("deepest > 0").select("message_id", F.explode_outer(F.flatten(F.transform(F.sequence(F.lit(1), "deepest"), questions))).alias("x"))
    found = _latest_before(offers.unionByName(asked.select("message_id", "x.*")).where("key is not null"))
    return found.groupBy("message_id").agg(F.min_by("original", "asks").alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations without quotes.

    ``messages`` has message_id (ascending in time) and text; its other columns
    stay. Adds reply_to, conversation_id (the first message's id), depth (replies
    in between: the order within a conversation) and content, the message's own
    words. Messages that quote nothing known begin a conversation; so do null and
    empty ones. Of rows with the same id, all get the links of that id. A row
    without an id has no conversation.
    """
    checkpoint_dir(messages.sparkSession)
    messages = messages.withColumn("lines", F.split(F.coalesce("text", F.lit("")), r"\r?\n"))
    replies = _replies(messages.select("message_id", "lines")).checkpoint()
    # Each round doubles how far up a reply has looked; those that see the first message are done.
    climbing = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth"))
    done = climbing.limit(0)
    while not climbing.isEmpty():
        above = done.unionByName(climbing).select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("further"))
        climbing = climbing.join(above, "top", "left").select(
            "message_id",
            F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("climbs"),
        ).checkpoint()
        done = done.unionByName(climbing.where("not climbs").drop("climbs"))
        climbing = climbing.where("climbs").drop("climbs")
    links = replies.join(done, "message_id")
    own = F.trim(F.array_join(F.filter("lines", lambda x: ~x.rlike(MARKS)), "\n"))
    others = [c for c in messages.columns if c not in ("reply_to", "conversation_id", "depth", "content", "lines")]
    found = messages.select(*others, own.alias("content")).join(links, "message_id", "left")
    return found.select(*others, "reply_to", F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "content")
