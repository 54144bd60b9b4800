"""Conversations from messages that quote each other.

Mail and forum messages carry no reliable reply-to, but they quote what they answer.  Quote marks
(``>``, nested ``> >``) give each line its level.  What a message quotes at the first level, its parent
said; what it quotes at the second, its parent quoted.  Both passages together, normalised and hashed, are joined
to the messages that have them one level up, so a reply to "Thanks a lot" finds the right one of many.  Replies that
quote only parts are linked by single lines.  Following parents gives the conversation.  All of it is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.batches import stored

QUOTE_MARKS = r"^(?:[ \t]*>)+"


def plain_text(line: Column | str) -> Column:
    """A line without quote marks, case and repeated white space, so that a re-wrapped indent still matches."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"\s+", " "))


def quote_level(line: Column | str) -> Column:
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def message_lines(messages: DataFrame) -> DataFrame:
    """(id, sent, level, passage) per non-blank line; ``passage`` hashes its forum and normalised text."""
    lines = messages.select("id", "sent", "forum", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("id", "sent", "forum", quote_level("line").alias("level"), plain_text("line").alias("plain")).where("plain != ''")
    return lines.select("id", "sent", "level", in_forum("plain").alias("passage"))


def in_forum(*text: Column | str) -> Column:
    """Hash of texts and the forum they stand in, which may be null."""
    return F.xxhash64(F.coalesce("forum", F.lit("")), F.col("forum").isNull(), *text)


def passage_links(messages: DataFrame) -> DataFrame:
    """(id, parent) of the messages whose first two quote levels are another's own text and first quote level."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(quote_level(line).alias("level"), plain_text(line).alias("plain")))

    def passage(level: int) -> Column:
        said = F.filter("lines", lambda line: (line["level"] == level) & (line["plain"] != ""))
        return F.array_join(F.transform(said, lambda line: line["plain"]), "\n")

    levels = messages.select("id", "sent", "forum", lines.alias("lines")).select("id", "sent", "forum", *[passage(i).alias(f"level_{i}") for i in range(3)])
    keys = levels.select(
        "id", "sent", "level_0", "level_1", in_forum("level_0", "level_1").alias("said"), in_forum("level_1", "level_2").alias("quoted")
    )
    keys = stored(keys.select("id", "sent", "said", "quoted", (F.col("level_0") != "").alias("speaks"), (F.col("level_1") != "").alias("quotes")), "passages")
    # Of equal messages after equal ones the first counts.
    origin = keys.where("speaks").groupBy(F.col("said").alias("quoted")).agg(F.min(F.struct("sent", "id")).alias("first"))
    linked = keys.where("quotes").join(origin, "quoted").where(F.col("first") < F.struct("sent", "id"))
    return linked.select("id", F.col("first.id").alias("parent"))


def line_links(messages: DataFrame) -> DataFrame:
    """(id, parent) of the messages that quote a line of an earlier message.

    A line belongs to the message that said it first.  The parent is the latest message quoted at
    the outermost level that can be found; when the direct parent is missing from the table, an
    ancestor it quoted takes its place.
    """
    lines = stored(message_lines(messages), "message-lines")
    origin = lines.where("level = 0").groupBy("passage").agg(F.min(F.struct("sent", "id")).alias("first"))
    earlier = lines.where("level > 0").join(origin, "passage").where(F.col("first") < F.struct("sent", "id"))
    best = F.max(F.struct((-F.col("level")).alias("near"), F.col("first.sent").alias("sent"), F.col("first.id").alias("id")))
    return earlier.groupBy("id").agg(best.alias("best")).select("id", F.col("best.id").alias("parent"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(id, parent) of the messages that quote an earlier message of the same forum, by whole passages if possible."""
    by_passage = stored(passage_links(messages), "passage-links")
    rest = messages.join(by_passage, "id", "left_anti")
    # Messages linked already can still be what others quote.
    by_line = line_links(messages).join(rest.select("id"), "id", "left_semi")
    return by_passage.union(by_line)


def conversation_roots(links: DataFrame) -> DataFrame:
    """(id, root, depth) for every message with a parent, by repeatedly doubling the steps taken.

    Parents are always earlier, so there are no cycles; a chain of n replies takes log2(n) passes.
    Messages that have reached their root are only looked up, not followed again.
    """
    columns = ("id", "root", "depth")
    open_steps = stored(links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")), "reply-steps")
    settled = open_steps.limit(0)
    while True:
        onward = settled.union(open_steps).select(F.col("id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        after = stored(
            open_steps.join(onward, "root", "left").select(
                "id",
                F.coalesce("further", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("further").isNotNull().alias("moved"),
            ),
            "reply-steps",
        )
        settled = settled.union(after.where("NOT moved").select(*columns))
        open_steps = after.where("moved").select(*columns)
        if open_steps.isEmpty():
            return settled


def build_conversations(
    messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text", forum_col: str = "forum"
) -> DataFrame:
    """Messages without their quotes, in reply order within their conversation.

    Returns (conversation_id, depth, message_id, parent_id, sent, text), sorted by conversation, depth
    and time, so that a reply never precedes what it answers.  ``conversation_id`` is the id of the
    first message.  One row per message rather than one per conversation keeps a conversation of any
    size spread over many tasks.  Messages that quote nothing known start conversations; those with a
    null or empty text, or nothing but quotes, stay with an empty text.  A repeated id counts once,
    with its earliest and then smallest text; rows with a null id are left out.
    """
    base = messages.select(
        F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(forum_col).alias("forum"), F.coalesce(text_col, F.lit("")).alias("text")
    ).where("id IS NOT NULL")
    base = stored(base.groupBy("id").agg(F.min(F.struct("sent", "forum", "text")).alias("m")).select("id", "m.*"), "messages")
    links = stored(reply_links(base), "reply-links")
    own = F.filter(F.split("text", "\n"), lambda line: ~F.regexp_like(line, F.lit(QUOTE_MARKS)))
    text = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    placed = base.join(links, "id", "left").join(conversation_roots(links), "id", "left")
    return placed.select(
        F.coalesce("root", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        "sent",
        text.alias("text"),
    ).orderBy("conversation_id", "depth", "sent", "message_id")
