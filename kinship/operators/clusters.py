"""Connected components of golden records that share match keys.

Pairs are never emitted.  Masters and key values form a bipartite graph with
one edge per (master, key value); a key held by a million masters is one
group, not a million squared pairs.  Components come from min-label
propagation through the key nodes, with pointer jumping (each label takes
its own label's label) so long chains collapse in logarithmically many
rounds.  Every round is two grouped minimums and a join, written to the
shared checkpoint folder to cut lineage; the driver only reads one count per
round to detect convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import cut_lineage


def key_memberships(master: DataFrame, links: DataFrame, rules) -> DataFrame:
    """(node, key) edges: each master to each of its non-null rule keys, and
    each master to the (source_id, uid) of the links pointing at it."""
    parts = []
    for rule in rules:
        key = F.to_json(F.array(*[F.col(k).cast("string") for k in rule.keys]))
        parts.append(master.where(rule.has_keys()).select(F.col("id").alias("node"),
                                                          F.concat(F.lit(rule.name + ":"), key).alias("key")))
    ids = master.select(F.col("id").alias("patient_id")).distinct()
    lk = (links.where(F.col("patient_id").isNotNull() & F.col("source_id").isNotNull() & F.col("uid").isNotNull())
          .join(ids, "patient_id", "left_semi")
          .select(F.col("patient_id").alias("node"),
                  F.concat(F.lit("link:"), F.to_json(F.array(F.col("source_id").cast("string"), F.col("uid"))))
                  .alias("key")))
    out = lk
    for p in parts:
        out = out.unionByName(p)
    return out.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of its component."""
    edges = cut_lineage(edges, "cc-edges")
    labels = cut_lineage(edges.select("node").distinct().withColumn("label", F.col("node")), "cc-labels")
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("_kmin"))
        offered = edges.join(key_min, "key").groupBy("node").agg(F.min("_kmin").alias("_offer"))
        step = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label"))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = cut_lineage(jumped, "cc-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def duplicate_clusters(master: DataFrame, links: DataFrame, rules) -> DataFrame:
    """Masters in components of two or more: id, cluster_id, cluster_size."""
    labels = connected_components(key_memberships(master, links, rules))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("id"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))
