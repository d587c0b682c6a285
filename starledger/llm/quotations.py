"""Rebuild conversations from messages that quote each other.

In mail and forum threads a reply repeats what it answers on lines that begin with ``>``. The
quotes say who answers whom, but in training text they are repetition. Each quoted passage is
normalised, hashed as a whole and joined to the latest earlier message that says it; only a
passage that no message says is looked up line by line. The message most quoted lines lead to
is the one replied to. What remains are messages without quotes, each with its place in its
thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.naming import unused
from starledger.sources.extracts import written_once

QUOTE = r"^(?:\s*>)+"


def _lines(text: Column) -> Column:
    """Each line with its quote level (0: the author's own) and its words."""
    def parse(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", "")).cast("int")
        return F.struct(level.alias("level"), F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " "))).alias("words"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), parse)


def _without_quotes(text: Column) -> Column:
    own = F.filter(F.split(text, "\n", -1), lambda line: ~line.rlike(QUOTE))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _passages(lines: Column) -> Column:
    """The quoted passages: lines of one level without the author's own words in between, as (level, lines).

    Deeper quotes don't cut a passage in two, since what was quoted had them in between too.
    """
    marked = F.transform(lines, lambda x: F.when(x["level"] > 0, F.concat_ws(" ", x["level"].cast("string"), x["words"])).otherwise(""))

    def by_level(run: Column) -> Column:
        levels = F.array_distinct(F.transform(run, lambda x: F.substring_index(x, " ", 1)))
        return F.transform(
            levels,
            lambda level: F.struct(
                level.cast("int").alias("level"),
                F.transform(F.filter(run, lambda x: F.substring_index(x, " ", 1) == level), lambda x: F.substr(x, F.length(level) + 2)).alias("lines"),
            ),
        )

    runs = F.transform(F.split(F.array_join(marked, "\n"), "\n{2,}"), lambda run: F.filter(F.split(run, "\n"), lambda x: x != ""))
    return F.flatten(F.transform(runs, by_level))


def _hashes(lines: Column) -> list[Column]:
    return [F.xxhash64(lines).alias("h1"), F.hash(lines).alias("h2")]


def _latest_said(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """Add to ``quoted`` the latest earlier turn of the conversation that said the same, or null, as ``said_in``.

    Rows are sorted over all tasks, so words that a long conversation repeats all the time are
    spread too; what a part of the order needs from those before it is one turn for each hash.
    """
    same = ["conversation", "h1", "h2"]
    rows = quoted.withColumn("said", F.lit(None).cast(said.schema["turn"].dataType)).unionByName(said.withColumn("said", F.col("turn")), allowMissingColumns=True)
    rows = written_once(rows.repartitionByRange(*same, "turn").withColumn("part", F.spark_partition_id()), "said-and-quoted")
    parts = rows.groupBy(*same, "part").agg(F.max("said").alias("said"), F.min("turn").alias("from"))
    before = Window.partitionBy(*same).orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*same, "part", F.max("said").over(before).alias("said")).filter("said is not null").withColumn("turn", F.col("said"))
    up_to = Window.partitionBy(*same, "part").orderBy("turn", F.col("said").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(carried, allowMissingColumns=True).withColumn("said_in", F.max("said").over(up_to))
    return found.filter("level is not null").drop("said", "part")


def _replies(messages: DataFrame) -> DataFrame:
    """(conversation, turn, reply_to) for each message that quotes an earlier one of its conversation.

    A passage is one vote for each of its lines. The least deeply quoted level decides; then
    the number of lines, then the later message.
    """
    parsed = messages.select("conversation", "turn", F.filter(_lines(F.col("text")), lambda x: x["words"] != "").alias("lines"))
    parsed = written_once(parsed.distinct(), "message-lines")
    passages = parsed.filter(F.exists("lines", lambda x: x["level"] > 0)).select("conversation", "turn", F.inline(_passages(F.col("lines"))))
    passages = passages.select("conversation", "turn", "level", "lines", F.size("lines").alias("n"), F.xxhash64("lines").alias("passage"))
    passages = written_once(passages.distinct(), "quoted-passages")
    whole = passages.select("conversation", "turn", "level", "passage", "n", *_hashes(F.col("lines")))
    single = passages.filter("n > 1").select("conversation", "turn", "level", "passage", F.lit(0).alias("n"), F.explode(F.array_distinct("lines")).alias("line"))
    single = single.select("conversation", "turn", "level", "passage", "n", *_hashes(F.array("line")))

    lengths = passages.groupBy("conversation").agg(F.array_union(F.array(F.lit(1)), F.collect_set("n")).alias("lengths"))
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["words"])
    said = parsed.select("conversation", "turn", own.alias("own")).filter(F.size("own") > 0).join(lengths, "conversation")
    said = said.select("conversation", "turn", "own", F.explode(F.filter("lengths", lambda n: n <= F.size("own"))).alias("n"))
    starts = F.sequence(F.lit(1), F.size("own") - F.col("n") + 1)
    said = said.select("conversation", "turn", F.inline(F.transform(starts, lambda at: F.struct(*_hashes(F.slice("own", at, F.col("n"))))))).distinct()

    found = _latest_said(said, whole.unionByName(single)).filter("said_in is not null")
    found = found.groupBy("conversation", "turn", "level", "passage").agg(
        F.max(F.when(F.col("n") > 0, F.struct("said_in", "n"))).alias("whole"),
        F.collect_list(F.when(F.col("n") == 0, F.struct("said_in", F.lit(1).alias("n")))).alias("single"),
    )
    votes = found.select("conversation", "turn", "level", F.inline(F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.col("single"))))
    votes = votes.groupBy("conversation", "turn", "level", "said_in").agg(F.sum("n").alias("count"))
    return votes.groupBy("conversation", "turn").agg(F.max_by("said_in", F.struct(-F.col("level"), "count", "said_in")).alias("reply_to"))


def _threads(replies: DataFrame) -> DataFrame:
    """Add the first message of each reply's thread and the number of replies up to it.

    Every round follows links twice as far, so long threads take few rounds; each message
    is a key of its own, so a very long conversation is spread over all tasks.
    """
    links = written_once(replies.select("conversation", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")), "threads")
    while True:
        onward = links.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = links.join(onward, ["conversation", "thread"], "left")
        if joined.filter("next is not null").isEmpty():
            return links
        links = written_once(
            joined.select("conversation", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "threads",
        )


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Take quotes out of ``text`` and add ``reply_to``, ``thread`` and ``depth`` (replacing columns of these names).

    ``reply_to`` is the turn of the quoted message, or null; ``thread`` the turn that began
    the thread, the message's own if it answers nothing; ``depth`` the number of replies in
    between. Ordered by conversation, thread and turn, every message follows the one it
    answers. Every row stays. Rows that repeat conversation and turn share their links; rows
    without a conversation or a turn are linked to nothing. A null text stays null.
    """
    known = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(text).alias("text"))
    threads = _threads(_replies(known.filter("conversation is not null and turn is not null")))
    of, at = unused(messages, "linked_conversation"), unused(messages, "linked_turn")
    threads = threads.withColumnsRenamed({"conversation": of, "turn": at})
    kept = [c for c in messages.columns if c not in ("reply_to", "thread", "depth")]
    linked = messages.select(kept).join(threads, (F.col(conversation) == F.col(of)) & (F.col(turn) == F.col(at)), "left")
    return linked.select(
        *[_without_quotes(F.col(c)).alias(c) if c == text else c for c in kept],
        "reply_to", F.coalesce("thread", F.col(turn)).alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
