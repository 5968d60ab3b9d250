"""Person alias groups: link a surname to full names ending with it, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.operators.mentions import chosen_mentions
from entityflow.schemas import MESSAGE_ID

PERSON = "PERSON"


def person_nodes(outputs: DataFrame) -> DataFrame:
    """Identity and ``entity`` of each distinct PERSON text per chosen response."""
    return (
        chosen_mentions(outputs)
        .where((F.col("category") == PERSON) & F.col("entity").isNotNull())
        .select(*MESSAGE_ID, "entity")
        .distinct()
    )


def alias_links(nodes: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` between a full name and the surname it ends with, in the same message.

    An equi-join on (message, last word) finds them without pairing every two
    names of a message.
    """
    full = nodes.select(
        *MESSAGE_ID,
        F.col("entity").alias("full"),
        F.element_at(F.split("entity", " "), -1).alias("last_word"),
    )
    short = nodes.select(*MESSAGE_ID, F.col("entity").alias("last_word"))
    links = full.join(short, [*MESSAGE_ID, "last_word"]).where(F.col("full") != F.col("last_word"))
    pairs = links.select(F.col("full").alias("a"), F.col("last_word").alias("b")).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Label propagation: each round a vertex takes the smallest label among
    itself and its neighbours, until no label changes (at most the graph's
    diameter plus one rounds; for alias stars that is three). Each round is
    checkpointed into the session's checkpoint folder, so lineage stays short
    and a lost executor recomputes at most one round. Minima combine
    map-side, so a vertex with many links is never gathered in one task.
    """
    labels = vertices.select(F.col("v"), F.col("v").alias("label")).checkpoint(eager=True)
    while True:
        offers = edges.join(labels, edges["src"] == labels["v"]).select(
            F.col("dst").alias("v"), F.col("label")
        )
        updated = (
            labels.unionByName(offers)
            .groupBy("v")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    return labels


def entity_alias_groups(outputs: DataFrame) -> DataFrame:
    """Per PERSON text: its group (smallest member by code point) and the group size."""
    nodes = person_nodes(outputs)
    vertices = nodes.select(F.col("entity").alias("v")).distinct()
    links = alias_links(nodes).checkpoint(eager=True)  # each round reads them again
    labels = connected_components(vertices, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("entity"), F.col("label").alias("group_id"), "size"
    )
