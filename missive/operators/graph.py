"""Connected components of documents linked by shared sender contact details.

Documents and contact keys form a bipartite graph, so documents sharing one key are linked
through that key without ever emitting all pairs of the group. Components are found by
min-label propagation with pointer jumping: every round each key takes the least label of
its documents, each document the least label of its keys, then the label of its label.
Each round is a few aggregations and joins; lineage is cut with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import trim_space
from missive.session import checkpoint_root


def phone_key(phone):
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
                    ).otherwise(digits)
    return F.when(F.length(digits) >= 7, digits)


def contact_keys(senders: DataFrame) -> DataFrame:
    """Edges (document_id, key) for normalised emails and phone numbers."""
    email = F.lower(trim_space(F.col("email")))
    keys = F.array(F.when(email != "", F.concat(F.lit("e:"), email)),
                   F.concat(F.lit("p:"), phone_key(F.col("phone"))))
    return (senders.select("document_id", F.explode(keys).alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label of every node = least node id of its component.

    ``nodes``: one column ``node``; ``edges``: ``node, key`` (bipartite node-key links).
    Runs until no label changes; ``max_rounds`` only guards against a bug, never truncates
    a result silently (it raises).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    edges = edges.select("node", "key").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_label = (edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl")))
        via_keys = (edges.join(key_label, "key").groupBy("node").agg(F.min("kl").alias("nl")))
        merged = (labels.join(via_keys, "node", "left")
                  .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (merged.alias("m")
                  .join(merged.select(F.col("node").alias("parent"), F.col("label").alias("pl")),
                        F.col("m.label") == F.col("parent"), "left")
                  .select("node", F.least("label", F.coalesce("pl", "label")).alias("label")))
        new = jumped.checkpoint()
        changed = (new.alias("a").join(labels.alias("b"), "node")
                   .filter(F.col("a.label") != F.col("b.label")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def link_repeat_senders(sender_analysis: DataFrame) -> DataFrame:
    """Group documents by the same person: shared email or phone, transitively."""
    nodes = sender_analysis.select(F.col("document_id").alias("node"))
    edges = contact_keys(sender_analysis).select(F.col("document_id").alias("node"), "key")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("document_id"), F.col("label").alias("sender_group"),
                    "group_size"))
