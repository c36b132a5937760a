"""Hierarchies and groupings: parent chains and cross-company party matching.

Both are iterative graph computations written as repeated joins and
aggregations.  Each round's state is checkpointed to the shared checkpoint
folder, so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import shared_checkpoint_dir


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a parent forest, within each company.

    ``nodes`` has ``source_company, id, parent_id`` with one row per
    ``(source_company, id)``.  A NULL parent, or a parent that names no node,
    makes the node a root.  Roots are found by pointer doubling: each round
    every node jumps to its ancestor's ancestor, so a chain of length d takes
    about log2(d) rounds of one join each.  Nodes caught in a cycle (or
    leading into one) take the smallest id on that cycle as root; their depth
    is the number of links followed to reach it.

    Returns ``source_company, id, root_id, depth``.
    """
    shared_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select("source_company", F.col("id").alias("parent_id"), F.lit(True).alias("_exists"))
    linked = nodes.join(ids, ["source_company", "parent_id"], "left").select(
        "source_company", "id", F.when(F.col("_exists"), F.col("parent_id")).alias("parent")
    )
    linked = linked.checkpoint()
    # anc: current ancestor; dist: links from id to anc; done: anc is a root;
    # low: smallest id among the ancestors passed so far (for cycles).
    state = linked.select(
        "source_company",
        "id",
        F.coalesce(F.col("parent"), F.col("id")).alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("parent").isNull().alias("is_root"),
        F.col("parent").alias("low"),
    )
    roots = state.select("source_company", F.col("id").alias("anc"), F.col("is_root").alias("done"))
    state = state.join(roots, ["source_company", "anc"]).checkpoint()
    total = state.count()
    rounds = 0
    # after r rounds every unfinished node has followed 2**r links; once that
    # exceeds the node count, every node still unfinished leads into a cycle
    while (1 << rounds) <= 2 * total:
        pending = state.where(~F.col("done")).limit(1).count()
        if pending == 0:
            break
        hop = state.select(
            "source_company",
            F.col("id").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_dist2"),
            F.col("done").alias("_done2"),
            F.col("low").alias("_low2"),
        )
        state = (
            state.join(hop, ["source_company", "anc"], "left")
            .select(
                "source_company",
                "id",
                "is_root",
                F.when(F.col("done"), F.col("anc")).otherwise(F.col("_anc2")).alias("anc"),
                F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_dist2")).alias("dist"),
                F.when(F.col("done"), F.col("done")).otherwise(F.col("_done2")).alias("done"),
                F.when(F.col("done"), F.col("low")).otherwise(F.least("low", "_low2")).alias("low"),
            )
            .checkpoint()
        )
        rounds += 1
    resolved = state.where(F.col("done")).select("source_company", "id", F.col("anc").alias("root_id"), F.col("dist").alias("depth"))
    cyclic = state.where(~F.col("done"))
    if cyclic.limit(1).count() == 0:
        return resolved.withColumn("depth", F.col("depth").cast("int"))
    return resolved.withColumn("depth", F.col("depth").cast("int")).unionByName(_cycle_roots(cyclic, linked))


def _cycle_roots(cyclic: DataFrame, linked: DataFrame) -> DataFrame:
    """Roots and depths of nodes that lead into a parent cycle.

    After enough doubling rounds every such node's ancestor lies on its
    cycle, and that ancestor's running minimum covers the whole cycle.  The
    depth is then found by stepping single links from each node until the
    cycle's smallest id is reached; only these few nodes take part.
    """
    on_cycle = cyclic.select("source_company", F.col("id").alias("anc"), F.col("low").alias("_cycle_min"))
    targets = cyclic.join(on_cycle, ["source_company", "anc"]).select(
        "source_company", "id", F.col("_cycle_min").alias("root_id")
    )
    parents = linked.select("source_company", F.col("id").alias("cur"), F.col("parent").alias("_next"))
    walk = targets.select("source_company", "id", "root_id", F.col("id").alias("cur"), F.lit(0).cast("long").alias("depth"))
    finished = []
    limit = walk.count() + 1
    for _ in range(limit):
        here = walk.where(F.col("cur") == F.col("root_id"))
        finished.append(here.select("source_company", "id", "root_id", "depth").checkpoint())
        walk = (
            walk.where(F.col("cur") != F.col("root_id"))
            .join(parents, ["source_company", "cur"])
            .select("source_company", "id", "root_id", F.col("_next").alias("cur"), (F.col("depth") + 1).alias("depth"))
            .checkpoint()
        )
        if walk.limit(1).count() == 0:
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.withColumn("depth", F.col("depth").cast("int"))


def company_hierarchy(companies: DataFrame) -> DataFrame:
    """Ultimate parent company and depth of each legal entity within its database."""
    nodes = companies.select("source_company", "id", "parent_id")
    chains = resolve_parent_chains(nodes)
    return chains.select(
        "source_company", F.col("id").alias("company_id"), F.col("root_id").alias("root_company_id"), "depth"
    )


def partner_hierarchy_rollup(partners: DataFrame, ledger: DataFrame) -> DataFrame:
    """Top-level parent of every partner and ledger revenue rolled up to it.

    ``partners`` is the latest version of every partner, archived ones too.
    Revenue is credit minus debit on Revenue lines, summed per partner before
    it meets the hierarchy.
    """
    chains = resolve_parent_chains(partners.select("source_company", "id", "parent_id"))
    revenue = (
        ledger.where(F.col("financial_statement_section") == "Revenue")
        .groupBy("source_company", F.col("partner_id").alias("id"))
        .agg(F.sum(F.col("credit") - F.col("debit")).alias("_revenue"))
    )
    members = chains.join(revenue, ["source_company", "id"], "left")
    return members.groupBy("source_company", "root_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.max("depth").cast("int").alias("depth"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def normalized_tax_id(vat: str | Column) -> Column:
    """Tax id with all white space removed, upper case; empty becomes NULL."""
    col = F.col(vat) if isinstance(vat, str) else vat
    cleaned = F.upper(F.regexp_replace(col, r"\s+", ""))
    return F.when(cleaned != "", cleaned)


def normalized_email(email: str | Column) -> Column:
    """E-mail trimmed of white space and lower-cased; empty becomes NULL."""
    col = F.col(email) if isinstance(email, str) else email
    cleaned = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def cross_company_customer_match(partners: DataFrame) -> DataFrame:
    """Group partner records of all companies that share a normalized tax id or e-mail.

    Groups are connected components of the "shares a value" relation.  They
    are found by min-label propagation over partner-to-value links: each
    round every value takes the smallest label of its partners and every
    partner the smallest label of its values.  A value shared by very many
    partners is reduced by partial aggregation, and no pairs of partners are
    ever formed.  The group id is the smallest ``(source_company, id)`` of
    the component written as ``company:id``.
    """
    shared_checkpoint_dir(partners.sparkSession)
    node = F.struct(F.col("source_company").alias("co"), F.col("id").alias("pid"))
    base = partners.select("source_company", "id", node.alias("node"))
    links = (
        partners.select(
            node.alias("node"),
            F.explode(
                F.array(
                    F.concat(F.lit("vat:"), normalized_tax_id("vat")),
                    F.concat(F.lit("email:"), normalized_email("email")),
                )
            ).alias("value"),
        )
        .where(F.col("value").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = base.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        by_value = links.join(labels, "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = links.join(by_value, "value").groupBy("node").agg(F.min("vlabel").alias("offer"))
        proposed = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        updated = (
            proposed.join(hop, "label", "left")
            .select("node", "_old", F.least("label", F.coalesce("_hop", "label")).alias("label"))
            .checkpoint()
        )
        moved = updated.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = updated.select("node", "label")
        if moved == 0:
            break
    grouped = base.join(labels, "node").withColumn(
        "group_id", F.concat(F.col("label.co"), F.lit(":"), F.col("label.pid").cast("string"))
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select(
        "source_company", F.col("id").alias("partner_id"), "group_id", "group_size"
    )
