"""Chat transcripts from trees of replies.

A prompt may have several replies, each of which may be answered again. Every
way from a first message to one without replies is a conversation. The paths
are scored by their messages' mean score; the best ones of each tree are
written in a chat template with the spans a model should learn from.

Paths are found by self-joins that double their reach: after n rounds each
message knows its ancestor 2**n steps up and the sum of scores between, so a
thread of a thousand replies takes ten rounds, the later ones over its own few
messages. Only then are the messages of
the chosen paths put together.

The template is ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break per turn. A text that contains ``<|`` gets a backslash in
between, one that has backslashes there gets one more; reading back removes
it. So no text can open or close a turn.

Null texts and roles count as empty, null scores as 0. A message whose parent
is missing starts a tree's path; messages on a circle of parents have no start
and are left out. Repeated message ids count once. Ties between paths go to
the smaller last message id. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.workspace import staged

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("<|line|>"))


def unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<|line|>"), F.lit("\n")))


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Messages of the best root-to-leaf paths: tree_id, leaf_id, depth, message_id.

    ``messages`` has tree_id, message_id, parent_id and score; ids are unique
    in the whole table. ``branches`` paths are kept per tree, all when None.
    """
    known = messages.select("message_id").distinct().withColumnRenamed("message_id", "up")
    scored = messages.select(
        "tree_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total")
    )
    # First messages have no parent to look up; joined as well, they would all meet in one task.
    firsts = scored.where("up is null").withColumn("length", F.lit(1))
    nodes = firsts.unionByName(
        scored.where("up is not null")
        .join(known.withColumn("known", F.lit(True)), "up", "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"), "total", F.lit(1).alias("length"))
    )
    # Each round holds the messages that were open before it; those without "up" are then done.
    jumps = [staged(nodes, "reply_jumps")]
    done = jumps[0].where("up is null")
    open_before = None
    while True:
        climbing = jumps[-1].where("up is not null")
        still_open = climbing.count()
        if not still_open or still_open == open_before:
            break
        open_before = still_open
        above = done.unionByName(climbing).select(
            F.col("message_id").alias("up"),
            F.col("up").alias("further"),
            F.col("total").alias("total_above"),
            F.col("length").alias("length_above"),
        )
        doubled = climbing.join(above, "up").select(
            "tree_id",
            "message_id",
            F.col("further").alias("up"),
            (F.col("total") + F.col("total_above")).alias("total"),
            (F.col("length") + F.col("length_above")).alias("length"),
        )
        jumps.append(staged(doubled, "reply_jumps"))
        done = done.unionByName(jumps[-1].where("up is null"))
    parents = messages.select(F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = done.join(parents, "message_id", "left_anti")
    if branches is not None:
        best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), "message_id")
        leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above_leaf"))
    for power, jump in reversed(list(enumerate(jumps[:-1]))):
        steps = jump.where("up is not null").select("message_id", "up")
        # Each message found so far leads to one 2**power steps up, if there is one.
        here = F.struct("message_id", "above_leaf")
        higher = F.struct(F.col("up").alias("message_id"), (F.col("above_leaf") + 2**power).alias("above_leaf"))
        found = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, higher))
        paths = paths.join(steps, "message_id", "left").select("tree_id", "leaf_id", F.inline(found))
    return paths


def format_chats(messages: DataFrame, branches: int | None = None, learned_role: str = "assistant") -> DataFrame:
    """One row per chosen path: tree_id, leaf_id, ``formatted`` and ``learned``,
    the spans (start from 1, length) of the texts written by ``learned_role``.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.
    """
    messages = staged(messages.where("message_id is not null").dropDuplicates(["message_id"]), "chat_messages")
    turns = messages.select("message_id", escaped_role(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    turn = F.struct((-F.col("above_leaf")).alias("at"), "role", "text")
    chats = (
        reply_paths(messages, branches)
        .join(turns, "message_id")
        .groupBy("tree_id", "leaf_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    written = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n"))
    head = len(START) + 1
    place = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "turns",
        place,
        lambda done, t: F.struct(
            (done["next"] + head + F.length(t["role"]) + F.length(t["text"]) + len(END) + 1).alias("next"),
            F.when(
                t["role"] == learned_role,
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["next"] + head + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length")
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )["spans"]
    return chats.select(
        "tree_id", "leaf_id", F.array_join(F.transform("turns", written), "").alias("formatted"), spans.alias("learned")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped_role(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text"),
        ),
    )


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the learned spans, as it was before formatting."""
    return F.array_join(F.transform(learned, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")
