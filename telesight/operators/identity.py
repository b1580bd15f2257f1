"""Contact clean-up and identity clusters of leads.

Leads sharing a normalised phone or e-mail are the same person, and the
relation is transitive. Clusters are the connected components of the graph
leads <-> contact keys. No lead pairs are ever formed, so a phone shared by a
third of all leads costs one link per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.exprs import strip
from telesight.operators.components import connected_components


def normalize_contacts(leads: DataFrame) -> DataFrame:
    """Phone reduced to its last ten digits (null under ten), e-mail trimmed
    and lower-cased (null when empty)."""
    digits = F.regexp_replace(F.col("phone_normalized"), r"[^0-9]", "")
    email = F.lower(strip("email"))
    return leads.select(
        "lead_id",
        F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)).alias("phone_digits"),
        F.when(email != "", email).alias("email_norm"),
    )


def contact_edges(contacts: DataFrame) -> DataFrame:
    """Edges (lead_id, key) for every non-null normalised contact."""
    keys = F.array(
        F.when(F.col("phone_digits").isNotNull(), F.concat(F.lit("p:"), F.col("phone_digits"))),
        F.when(F.col("email_norm").isNotNull(), F.concat(F.lit("e:"), F.col("email_norm"))),
    )
    return contacts.select("lead_id", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("key"))


def shared_contacts(edges: DataFrame) -> DataFrame:
    """The edges of keys that several rows have; the others, which are most,
    link no leads."""
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return edges.join(shared, "key").select("lead_id", "key")


def contact_identity_clusters(leads: DataFrame) -> DataFrame:
    """Per lead: the smallest lead_id of its identity cluster and the size
    of that cluster."""
    nodes = connected_components(shared_contacts(contact_edges(normalize_contacts(leads))))
    members = leads.select("lead_id").distinct().join(nodes.withColumnRenamed("node", "lead_id"), "lead_id", "left")
    members = members.withColumn("root", F.coalesce("root", "lead_id"))
    clusters = members.groupBy("root").agg(F.min("lead_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "root").select("lead_id", "cluster_id", "cluster_size")
