"""Chat formatting: pick the best branch of each reply tree and write it as one conversation.

Iterative self-joins double the distance that every message sees towards its root, so a
thread of ``n`` replies takes about log2(n) rounds. Each branch's score is the mean score of
its messages. The best branches are then expanded and written with a template that marks
turns. Control strings inside texts are escaped with a backslash, which can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylanes.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
# Where a control string begins: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def as_replies(turns: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """View conversations stored as ordered turns as trees in which each turn answers the one before.

    Turns with the same number, or none, follow each other by role and text. Returns (tree, node,
    parent, role, text, score).
    """
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select(F.col(tree_col).alias("tree"), F.col(turn_col).alias("turn"), "role", "text")
    rows = rows.withColumn("node", F.row_number().over(order).cast("long"))
    return rows.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
                       F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Give the messages of the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has (tree, node, parent, role, text, score). A message without a parent in its tree
    is a root. Paths rank by mean score (null counts 0), then length, then leaf. Of messages with the same node
    the smallest is kept; messages without tree or node, and replies in a circle, belong to no path.
    Returns (tree, branch, depth, role, text) with depth 1 at the root.
    """
    content = F.min(F.struct("parent", "role", "text", "score")).alias("m")
    nodes = stored(messages.filter("tree is not null and node is not null").groupBy("tree", "node").agg(content)
                   .select("tree", "node", "m.*"), "messages")
    above = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    steps = nodes.join(above, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("depth"))
    steps = stored(steps, "steps")
    jumps = [steps.select("tree", "node", "up").filter("up is not null")]
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    ended = steps.filter("up is null")
    rounds = steps.filter("up is not null")
    while 2 ** (len(jumps) - 1) < most and rounds.take(1):
        reach = ended.union(rounds).select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                           F.col("total").alias("more"), F.col("depth").alias("further"))
        steps = stored(rounds.join(reach, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth")), "steps")
        ended, rounds = ended.union(steps.filter("up is null")), steps.filter("up is not null")
        jumps.append(rounds.select("tree", "node", "up"))

    answered = jumps[0].select("tree", F.col("up").alias("node"))
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")
    path = ended.join(answered, ["tree", "node"], "left_anti") \
        .withColumn("branch", F.row_number().over(rank)).filter(F.col("branch") <= branches) \
        .select("tree", "branch", "node")
    for jump in reversed(jumps):  # every distance is one sum of different powers of two
        path = path.join(jump, ["tree", "node"], "left") \
            .select("tree", "branch", F.explode(F.array("node", "up")).alias("node")).filter("node is not null")
    return path.join(ended.select("tree", "node", "depth"), ["tree", "node"]) \
        .join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree", "branch", "depth", "role", "text")


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best branches of each tree as conversations.

    Returns (tree, branch, formatted, loss_spans): the loss covers the characters of ``formatted`` in
    ``loss_spans``, an array of (start, stop), which hold the texts of assistant turns. A null text or
    role is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = best_branches(messages, branches).select(
        "tree", "branch", "depth", (role == "assistant").alias("learned"), head.alias("head"), escape(text).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start).withColumn("stop", F.col("start") + F.length("body"))
    ordered = F.array_sort(F.collect_list(F.struct("depth", "turn")))
    spans = F.array_sort(F.collect_list(F.when(F.col("learned"), F.struct("start", "stop"))))
    return turns.groupBy("tree", "branch").agg(
        F.array_join(F.transform(ordered, lambda t: t.turn), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, with their escapes undone."""
    parts = F.slice(F.split(formatted, r"<\|im_end\|>\n"), 1, F.size(F.split(formatted, r"<\|im_end\|>\n")) - 1)
    head = r"^<\|im_start\|>([^\\\n]*+(?:\\[\s\S][^\\\n]*+)*+)\n"
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"), unescape(F.regexp_replace(p, head, "")).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss, joined, with its escapes undone."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), (s.stop - s.start).cast("int")))), "")
