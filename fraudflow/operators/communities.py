"""Communities: accounts that pay each other more than chance would have it.

Every account starts as a community of its own.  In each round neighbouring
communities merge where that raises modularity, and the network shrinks to
links between communities, until no merge would raise it.  Only linked
communities merge, so each stays connected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.session import discard, fresh_work_path


def payment_links(silver: DataFrame) -> DataFrame:
    """(a, b, weight): payments between two different accounts, either way, with a < b."""
    a, b = F.col("sender_account"), F.col("receiver_account")
    pairs = silver.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("a").alias("weight"))


def _both_ways(links: DataFrame) -> DataFrame:
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight", *[
        F.col(c).alias(name) for c, name in (("b_total", "a_total"), ("a_total", "b_total")) if c in links.columns
    ])  # the totals change sides with their communities
    return links.unionByName(turned)


class _Tables:
    """Tables of one run in the shared folder.

    Unlike checkpoints they are read back without the history of their
    columns, which the planner would follow through all rounds.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.written = spark, fresh_work_path(spark, "communities"), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.root}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def choose_merges(links: DataFrame, ends: int, tables: _Tables) -> DataFrame:
    """(community, into, total): who merges into whom, and the merged link weight.

    Each community picks the neighbour it gains most with.  Where two pick each
    other, the heavier one becomes a centre.  Of the communities whose pick is
    no centre, every other one, by a hash, becomes a centre too.  All who picked
    a centre may join it at once: those whom it picked itself in any case, others
    if that still gains when all have joined.  So every round raises modularity.
    ``ends`` is the summed link weight of all accounts, twice that of all links.
    """
    gain = F.col("weight") * F.lit(float(ends)) - F.col("a_total").cast("double") * F.col("b_total")
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    best = F.min(F.struct((-gain).alias("loss"), low, high, "b", "weight", "a_total", "b_total")).alias("best")
    picks = tables.store(_both_ways(links).where(gain > 0).groupBy("a").agg(best).select("a", "best.*"))
    heavier = F.min(F.struct((-F.col("a_total")).alias("t"), "a"))["a"].alias("pair_centre")
    pairs = picks.groupBy("low", "high").agg(F.count("a").alias("n"), heavier).where("n = 2").select("pair_centre")
    waiting = picks.join(pairs, F.col("b") == F.col("pair_centre"), "left_anti")
    chosen = waiting.join(pairs, F.col("a") == F.col("pair_centre"), "left").where(
        F.col("pair_centre").isNotNull() | (F.xxhash64("a", F.lit(tables.written)) % 2 == 0)
    )
    centres = chosen.select(F.col("a").alias("centre"), F.col("low").alias("c_low"), F.col("high").alias("c_high"))
    centres = tables.store(centres)
    joining = picks.join(centres.select(F.col("centre").alias("a")), "a", "left_anti")
    joining = joining.join(centres, F.col("b") == F.col("centre"))
    wanted = joining.groupBy("centre").agg(F.sum("a_total").alias("wanted"))
    own_pick = (F.col("low") == F.col("c_low")) & (F.col("high") == F.col("c_high"))
    others = F.col("b_total") + F.col("wanted") - F.col("a_total")
    still = F.col("weight") * F.lit(float(ends)) > F.col("a_total").cast("double") * others
    joined = tables.store(joining.join(wanted, "centre").where(own_pick | still))
    totals = joined.groupBy("centre").agg((F.first("b_total") + F.sum("a_total")).alias("total"))
    movers = joined.select(F.col("a").alias("community"), "centre").join(totals, "centre")
    return movers.select("community", F.col("centre").alias("into"), "total").unionByName(
        totals.select(F.col("centre").alias("community"), F.col("centre").alias("into"), "total")
    )


def account_communities(silver: DataFrame) -> DataFrame:
    """(account, community_id, community_size, modularity) for every account that pays or is paid by another.

    ``community_id`` is the smallest account of the community.
    """
    tables = _Tables(silver.sparkSession)
    links = tables.store(payment_links(silver))
    totals = _both_ways(links).groupBy("a").agg(F.sum("weight").alias("total"))
    members = tables.store(totals.select(F.col("a").alias("account"), F.col("a").alias("community"), "total"))
    ends = members.agg(F.sum("total")).first()[0] or 0
    for side in ("a", "b"):
        links = links.join(members.select(F.col("account").alias(side), F.col("total").alias(f"{side}_total")), side)
    links = tables.store(links)
    while True:
        merges = tables.store(choose_merges(links, ends, tables))
        if merges.isEmpty():
            break
        for side in ("a", "b"):
            moved = merges.select(F.col("community").alias(side), "into", F.col("total").alias("merged"))
            links = links.join(moved, side, "left").withColumns({
                side: F.coalesce("into", side), f"{side}_total": F.coalesce("merged", f"{side}_total")
            }).drop("into", "merged")
        low_first = F.col("a") < F.col("b")
        links = tables.store(
            links.where("a != b")
            .select(
                "weight",
                *[F.when(low_first, F.col(f"a{c}")).otherwise(F.col(f"b{c}")).alias(f"a{c}") for c in ("", "_total")],
                *[F.when(low_first, F.col(f"b{c}")).otherwise(F.col(f"a{c}")).alias(f"b{c}") for c in ("", "_total")],
            )
            .groupBy("a", "b", "a_total", "b_total")
            .agg(F.sum("weight").alias("weight"))
        )
        into = merges.select("community", "into")
        members = tables.store(members.join(into, "community", "left").select(
            "account", F.coalesce("into", "community").alias("community"), "total"
        ))
    found = tables.store(members.groupBy("community").agg(
        F.min("account").alias("community_id"), F.count("account").alias("community_size"), F.sum("total").alias("total")
    ))
    between = links.agg(F.sum("weight")).first()[0] or 0
    squares = found.agg(F.sum((F.col("total") / F.lit(float(ends or 1))) ** 2)).first()[0] or 0.0
    modularity = 1 - 2 * between / ends - squares if ends else 0.0
    result = _Tables(silver.sparkSession).store(members.join(found.drop("total"), "community").select(
        "account", "community_id", "community_size", F.lit(modularity).alias("modularity")
    ))
    discard(silver.sparkSession, tables.root)
    return result
