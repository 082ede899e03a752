"""Conversations from messages that quote each other.

Replies carry what they answer as lines marked with ``>``, nested a level
deeper with every reply.  Each quoted passage is normalised, hashed and joined
to the latest message before it that says the same.  That gives the reply tree,
and the quotes can go.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.session import ensure_checkpoint_dir


def _lines(text: Column) -> Column:
    """Each line, its quote level (number of ``>`` in front) and what follows the marks."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, r"^\s*(?:>\s?)+", 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, r"^\s*(?:>\s?)+", "").alias("body"),
            line.alias("whole"),
        ),
    )


def _passages() -> Column:
    """Runs of neighbouring lines with one quote level, from columns ``lines`` and ``begins``."""
    return F.expr(
        """transform(begins, (at, i) -> named_struct(
             'number', i, 'level', lines[at].level,
             'bodies', transform(slice(lines, at + 1, coalesce(get(begins, i + 1), size(lines)) - at), x -> x.body),
             'whole', transform(slice(lines, at + 1, coalesce(get(begins, i + 1), size(lines)) - at), x -> x.whole)))"""
    )


def normalised(text: Column) -> Column:
    """Small letters, one space for any white space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Adds ``passages`` (level, bodies) and ``own_text``, the message without its quotes."""
    return (
        messages.withColumn("lines", _lines(F.col("text")))
        .withColumn(
            "begins",
            F.expr(
                "filter(sequence(0, size(lines) - 1), i -> i = 0 OR lines[i].level <> lines[greatest(i - 1, 0)].level)"
            ),
        )
        .withColumn("passages", _passages())
        .withColumn("own_text", F.trim(F.array_join(F.expr("transform(filter(lines, x -> x.level = 0), x -> x.body)"), "\n")))
        .drop("lines", "begins")
    )


def find_quotations(parsed: DataFrame) -> DataFrame:
    """(thread_id, position, at, level, by_line, original): each quoted passage that an earlier message said.

    A message says all of its own words, each run of them between quotes, and
    each line.  Of several that say the same, the latest before the reply
    counts.  A passage found nowhere is looked up by its first line.
    """
    own = F.expr("transform(filter(passages, p -> p.level = 0), p -> array_join(p.bodies, ' '))")
    own_lines = F.expr("flatten(transform(filter(passages, p -> p.level = 0), p -> p.bodies))")
    said = parsed.select(
        "thread_id", "position", F.explode(F.concat(F.array("own_text"), own, own_lines)).alias("passage"),
        F.col("position").alias("said"),
    )
    quoted = (
        parsed.select("thread_id", "position", F.explode(F.expr("filter(passages, p -> p.level > 0)")).alias("p"))
        .select(
            "thread_id", "position", F.col("p.number").alias("at"), F.col("p.level").alias("level"),
            F.posexplode(F.array(
                F.array_join("p.bodies", " "),
                F.coalesce(F.expr("get(filter(p.bodies, b -> trim(b) <> ''), 0)"), F.lit("")),
            )).alias("by_line", "passage"),
        )
    )
    before = Window.partitionBy("thread_id", "hash").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    return (
        quoted.unionByName(said, allowMissingColumns=True)
        .withColumn("passage", normalised(F.col("passage")))
        .where("passage <> '' and thread_id is not null and position is not null")
        .select("thread_id", "position", "at", "level", "by_line", "said", F.xxhash64("passage").alias("hash"))
        .withColumn("original", F.max("said").over(before))
        .where("at is not null and original is not null")
        .select("thread_id", "position", "at", "level", "by_line", "original")
    )


def quotation_links(found: DataFrame) -> DataFrame:
    """(thread_id, position, replies_to): the message each one answers.

    Of several quoted messages the least nested one counts, and then the latest.
    """
    return (
        found.groupBy("thread_id", "position")
        .agg(F.min(F.struct("level", "by_line", -F.col("original"))).alias("best"))
        .select("thread_id", "position", (-F.col("best.col3")).alias("replies_to"))
    )


def reply_trees(links: DataFrame) -> DataFrame:
    """(thread_id, position, replies_to, root, depth) for every message that answers one.

    Each round lets a message jump to where its target points, so the number
    of rounds is the logarithm of the longest chain of replies.  Messages that
    have reached the beginning take no part in later rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    moving = links.select("thread_id", "position", "replies_to", F.col("replies_to").alias("root"),
                          F.lit(1).cast("long").alias("depth")).checkpoint()
    arrived = moving.limit(0)
    while not moving.isEmpty():
        target = arrived.unionByName(moving).select(
            "thread_id", F.col("position").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more")
        )
        jumped = moving.join(target, ["thread_id", "root"], "left").select(
            "thread_id", "position", "replies_to", F.coalesce("further", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNotNull().alias("moved"),
        ).checkpoint()
        arrived = arrived.unionByName(jumped.where("not moved").drop("moved"))
        moving = jumped.where("moved").drop("moved")
    return arrived


def build_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in its conversation.

    ``messages`` needs ``thread_id``, ``position`` (long, later messages have
    higher ones), ``role`` and ``text``; other columns are ignored.  Returns
    thread_id, conversation (position of the message that began it), position,
    replies_to, depth, role and text.  In the order of the first three columns
    every reply follows what it answers.  A message that quotes nothing known
    begins a conversation; a null text is an empty message, and one without
    thread or position is never linked.  Only quotes of known messages are
    taken out, so other lines that begin with ``>`` stay.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    parsed = parse_quotes(messages.select("thread_id", F.col("position").cast("long"), "role", "text"))
    found = find_quotations(parsed).checkpoint()
    quotes = found.groupBy("thread_id", "position").agg(F.collect_set("at").alias("quotes"))
    trees = reply_trees(quotation_links(found)).join(quotes, ["thread_id", "position"])
    left = F.expr("filter(passages, p -> p.level = 0 or quotes is null or not array_contains(quotes, p.number))")
    linked = parsed.join(trees, ["thread_id", "position"], "left").withColumn("left", left)
    own_text = F.trim(F.array_join(F.expr("flatten(transform(left, p -> p.whole))"), "\n"))
    return linked.select(
        "thread_id", F.coalesce("root", "position").alias("conversation"), "position", "replies_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", own_text.alias("text"),
    )
