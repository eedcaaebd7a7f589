"""Reply trees to training conversations.

A reply tree holds messages that name the message they answer.  Every path
from a root to a leaf is a possible conversation.  Paths are enumerated with
self-joins over ancestor pointers of doubling length, so a thread of n replies
takes about 2*log2(n) joins instead of n, and no whole tree meets in one task.
The best branches are formatted with turn markers and a loss mask over the
assistant's text.

Template: every turn is ``<turn ROLE>TEXT</turn>`` and a newline, the role
percent-encoded.  Where a text itself contains ``<turn`` or ``</turn`` (with
any number of backslashes after the ``<``), one more backslash is put in;
reading takes one away, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def turns_as_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """Linear conversations as reply trees: each turn answers the one before.

    Rows of a conversation are ordered by turn number (missing numbers first),
    then role and text; repeated rows stay separate turns.
    """
    order = Window.partitionBy("tree").orderBy("_turn", "role", "text")
    return (turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("_turn"),
                         F.col(role).alias("role"), F.col(text).alias("text"))
                 .withColumn("message", F.row_number().over(order).cast("bigint"))
                 .select("tree", "message",
                         F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                         "role", "text", F.lit(None).cast("double").alias("score")))


def branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """Root-to-leaf paths as (tree, leaf, branch_rank, up, message) rows.

    ``messages`` has tree, message, parent and score; ``up`` counts the steps
    from the leaf.  Branches of a tree are ranked by their mean message score
    (missing scores count 0), ties to the smaller leaf; ``keep`` limits the
    branches per tree.  A message whose parent is absent is a root.  Messages
    that only lead back to themselves have no root and give no branch.
    """
    shared_dir(messages.sparkSession)
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    ids = nodes.select("tree", F.col("message").alias("ancestor"))
    links = (nodes.select("tree", "message", F.col("parent").alias("ancestor"))
                  .join(ids, ["tree", "ancestor"], "left_semi").select("tree", "message", "ancestor"))
    jumps = [links.checkpoint()]
    longest = max(1, nodes.count()).bit_length()
    while len(jumps) <= longest and not jumps[-1].isEmpty():
        far = jumps[-1].select("tree", F.col("message").alias("ancestor"), F.col("ancestor").alias("next"))
        jumps.append(jumps[-1].join(far, ["tree", "ancestor"])
                     .select("tree", "message", F.col("next").alias("ancestor")).checkpoint())
    rootless = jumps.pop()
    leaves = (nodes.select("tree", "message")
                   .join(links.select("tree", F.col("ancestor").alias("message")), ["tree", "message"], "left_anti")
                   .join(rootless.select("tree", "message"), ["tree", "message"], "left_anti"))
    steps = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("up"))
    for k, jump in reversed(list(enumerate(jumps))):
        above = steps.join(jump, ["tree", "message"]).select(
            "tree", "leaf", F.col("ancestor").alias("message"), (F.col("up") + 2 ** k).alias("up"))
        steps = steps.unionByName(above).checkpoint()
    scored = (steps.join(nodes.select("tree", "message", "score"), ["tree", "message"])
                   .groupBy("tree", "leaf").agg(F.avg("score").alias("branch_score")))
    best = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    ranked = scored.withColumn("branch_rank", F.row_number().over(best))
    if keep is not None:
        ranked = ranked.filter(F.col("branch_rank") <= keep)
    return steps.join(ranked, ["tree", "leaf"]).select("tree", "leaf", "branch_rank", "branch_score", "up", "message")


def format_branches(messages: DataFrame, keep: int | None = None, train_role: str = "assistant") -> DataFrame:
    """Each chosen branch as one formatted conversation.

    ``messages``: tree, message, parent, role, text, score; other columns are
    ignored.  Missing roles and texts read as empty.  (tree, message) names a
    message: of rows that share it, the smallest (parent, role, text) counts;
    rows without it are left out.  Returns tree, leaf, branch_rank,
    branch_score, formatted and ``loss``: start and length, in characters of
    ``formatted``, of every text that ``train_role`` wrote.
    """
    unique = (messages.filter(F.col("tree").isNotNull() & F.col("message").isNotNull())
              .groupBy("tree", "message")
              .agg(F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"), "score")).alias("m"))
              .select("tree", "message", "m.*").checkpoint())
    opening = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"))
    marked = unique.select("tree", "message", (F.col("role") == train_role).alias("train"),
                           opening.alias("opening"), escape(F.col("text")).alias("body"))
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("up"))
    before = path.rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("opening") + F.length("body") + len(TURN_END)
    placed = (branches(unique, keep).join(marked, ["tree", "message"])
              .withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("opening")))
    turn = F.struct("start", F.length("body").alias("length"), "train",
                    F.concat("opening", "body", F.lit(TURN_END)).alias("piece"))
    return (placed.groupBy("tree", "leaf", "branch_rank", "branch_score")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree", "leaf", "branch_rank", "branch_score",
                    F.array_join(F.col("turns.piece"), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["train"]),
                                lambda t: F.struct(t["start"], t["length"])).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, TURN_END)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ">", 1)
        return F.struct(F.url_decode(F.substring(role, 7, 1 << 30)).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` and digest what reads back."""
    chats = format_branches(turns_as_replies(turns))
    spoken = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.withColumn("spoken", spoken)
                 .withColumn("trained", read_trained_text(F.col("formatted"), F.col("loss")))
                 .select(F.col("tree").alias("conv_id"), F.size("spoken").cast("bigint").alias("n_turns"),
                         F.sha2(F.array_join("spoken", ""), 256).alias("turns_sha256"),
                         F.length("trained").cast("bigint").alias("loss_chars"),
                         F.sha2("trained", 256).alias("loss_sha256"),
                         F.length("formatted").cast("bigint").alias("formatted_chars")))
