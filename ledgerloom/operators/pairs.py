"""Items that the same owners have, found pair by pair without gathering an owner's items.

The number of an owner's pairs grows with the square of its items.  Three things keep that in
bounds.  Items with fewer owners than a pair needs are left out first.  A pair needs
``min_owners`` owners, so the ``min_owners - 1`` owners with the most items can't make one by
themselves: their pairs are never listed, they only add to pairs that others have.  And an
owner's items are dealt to blocks, each pair of which is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import fresh_dir, stage

BLOCK_ITEMS = 500


def owned_together(owned: DataFrame, owner: str, item: str, min_owners: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items that at least ``min_owners`` owners have both.

    Returns ``item_a`` and ``item_b`` (the smaller first), ``n_both``, and ``n_a`` and ``n_b``, the
    owners of each.  Repeated rows count once; rows with a NULL are ignored.
    """
    folder = fresh_dir(owned.sparkSession, "owned_together")
    owned = stage(owned.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().distinct(), f"{folder}/owned")
    sizes = stage(owned.groupBy("owner").agg(F.count(F.lit(1)).alias("n_items")), f"{folder}/sizes")
    largest = [r["owner"] for r in sizes.orderBy(F.desc("n_items"), "owner").limit(min_owners - 1).collect()]
    # Bit i of ``large``: whether the i-th of the largest owners has the item.
    has = [F.max(F.when(F.col("owner") == F.lit(o), F.lit(1 << i)).otherwise(F.lit(0))).cast("long") for i, o in enumerate(largest)]
    items = stage(owned.groupBy("item").agg(F.count(F.lit(1)).alias("n"), sum(has, F.lit(0).cast("long")).alias("large"))
                  .filter(F.col("n") >= min_owners).withColumn("number", F.monotonically_increasing_id()), f"{folder}/items")

    rest = stage(owned.filter(~F.col("owner").isin(largest)).join(items, "item").select("owner", "number", "large"), f"{folder}/rest")
    blocks = stage(rest.groupBy("owner").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                   .select("owner", F.ceil(F.col("n") / block_items).alias("blocks")), f"{folder}/blocks")
    dealt = rest.join(blocks, "owner").withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")))
    one = dealt.select("owner", F.col("number").alias("x"), F.col("large").alias("large_x"), F.col("block").alias("i"),
                       F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    other = dealt.select("owner", F.col("number").alias("y"), F.col("large").alias("large_y"), F.col("block").alias("j"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"))
    pairs = (one.join(other, ["owner", "i", "j"]).filter("i < j OR x < y")
             .groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.bit_count(F.col("large_x").bitwiseAND(F.col("large_y")))).alias("more"))
             .select("x", "y", (F.col("n") + F.col("more")).alias("n_both")).filter(F.col("n_both") >= min_owners))
    pairs = stage(pairs, f"{folder}/pairs")
    named = (pairs.join(items.select(F.col("number").alias("x"), F.struct("item", "n").alias("a")), "x")
             .join(items.select(F.col("number").alias("y"), F.struct("item", "n").alias("b")), "y")
             .select("n_both", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return named.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"), "n_both",
                        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
