"""Compare the members of groups with one another, without a row for every pair and without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged

#: A tile holds about so many members at most, however large its group.
TILE_ROWS = 4096


def tile_pairs(members: DataFrame, group: str) -> DataFrame:
    """``mine`` and ``theirs``: the further columns of ``members`` as lists of structs, tile by tile.

    A group of m rows is dealt into about sqrt(m) / 4 tiles, or more if those
    would outgrow ``TILE_ROWS``, and every two of its tiles come together in one row. ``theirs`` is null where a tile is to be
    compared within itself.
    """
    columns = [c for c in members.columns if c != group]
    sizes = staged(members.groupBy(group).agg(F.ceil(F.greatest(F.sqrt(F.count("*")) / 4, F.count("*") / TILE_ROWS)).cast("int").alias("tiles")), "group-sizes")
    dealt = members.join(sizes, group).select(group, "tiles", F.pmod(F.xxhash64(*columns), "tiles").cast("int").alias("tile"), F.struct(*columns).alias("member"))
    tiles = staged(dealt.groupBy(group, "tiles", "tile").agg(F.collect_list("member").alias("mine")), "tiles")
    within = tiles.select("mine", F.lit(None).cast(tiles.schema["mine"].dataType).alias("theirs"))
    others = tiles.select(group, F.col("tile").alias("other"), F.col("mine").alias("theirs"))
    later = tiles.where("tile < tiles - 1").select(group, "mine", F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias("other"))
    return within.union(later.join(others, [group, "other"]).select("mine", "theirs"))
