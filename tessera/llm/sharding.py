"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points ("nodes") on a ring of hash values, and a row
belongs to the next node clockwise from the hash of its key. A plain ring
leaves some shards several percent above the mean; here a shard holds no more
than its share, and the rows it cannot hold continue clockwise to the next
node whose shard has room. Shards come out level, yet only the few overflowing
rows leave their home, so most rows stay put when rows or shards are added.

The walk is not simulated row by row. All rows and nodes are sorted around the
ring once. Node by node, the running balance of overflow against free room
says how many rows pass each node, which is a handful of window sums over a
table of fixed size (shards times nodes per shard). A row then finds its place
from its rank alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import running_totals
from tessera.session import materialize, read_table, run_dir

_RING_END = 9223372036854775807


def _portion(upto: Column, part: Column, whole: Column) -> Column:
    """``part`` spread evenly over ``whole`` places: how much of it lies before place ``upto``."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.when(whole > 0, F.floor(wide(upto) * wide(part) / F.greatest(whole, F.lit(1)))).otherwise(0).cast("long")


def _ring(nodes: DataFrame, shards: int, slack: float) -> DataFrame:
    """Per node: the rows it keeps and the range of overflowing rows that it takes in.

    ``nodes`` has one row per node (``arc``, its rank on the ring, ``shard``, and
    ``upto``, the number of rows before it); all windows here run over that
    table, whose size does not depend on the data.
    """
    ring, own = Window.orderBy("arc"), Window.partitionBy("shard")
    total = F.ceil(F.max("upto").over(Window.partitionBy()) * (1 + slack))
    loads = nodes.withColumns(
        {"first": F.coalesce(F.lag("upto").over(ring), F.lit(0)), "capacity": F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")}
    ).withColumns({"load": F.col("upto") - F.col("first")})
    homes = loads.withColumns(
        {
            "home": F.sum("load").over(own),
            "home_upto": F.sum("load").over(own.orderBy("arc")),
            "turn": F.row_number().over(own.orderBy("arc")).cast("long"),
            "turns": F.count("arc").over(own),
        }
    ).withColumn("stay", F.least("home", "capacity"))
    before = F.col("home_upto") - F.col("load")
    room = F.col("capacity") - F.col("stay")
    split = homes.withColumns(
        {
            "slot": _portion(before, F.col("stay"), F.col("home")),
            "keeps": _portion(F.col("home_upto"), F.col("stay"), F.col("home")) - _portion(before, F.col("stay"), F.col("home")),
            "free": _portion(F.col("turn"), room, F.col("turns")) - _portion(F.col("turn") - 1, room, F.col("turns")),
        }
    ).withColumn("over", F.col("load") - F.col("keeps"))
    # Nothing is under way past the node where free room has gained most on overflow, so the walk starts behind it.
    balance = split.withColumn("balance", F.sum(F.col("over") - F.col("free")).over(ring))
    start = F.min_by("arc", F.struct("balance", "arc")).over(Window.partitionBy())
    turned = balance.withColumn("lap", (F.col("arc") <= start).cast("int"))
    walk = Window.orderBy("lap", "arc")
    flow = turned.withColumns(
        {"sent": F.sum("over").over(walk), "gap": F.sum(F.col("over") - F.col("free")).over(walk)}
    ).withColumn("taken_upto", F.col("sent") - F.col("gap") + F.least(F.min("gap").over(walk), F.lit(0)))
    taken = flow.withColumn("taken_from", F.coalesce(F.lag("taken_upto").over(walk), F.lit(0)))
    width = F.col("taken_upto") - F.col("taken_from")
    guests = F.sum(width).over(own.orderBy("lap", "arc")) - width
    return taken.select(
        "arc", "shard", "first", "keeps", "slot", "taken_from", "taken_upto",
        (F.col("sent") - F.col("over")).alias("sent_before"),
        (F.col("stay") + guests).alias("guest_slot"),
        # Overflowing rows look up their node by stretches of this length, of which there are no more than nodes.
        F.greatest(F.ceil(F.sum("over").over(Window.partitionBy()) / F.count("arc").over(Window.partitionBy())), F.lit(1)).alias("stretch"),
    )


def assign_shards(rows: DataFrame, key: str, shards: int, nodes_per_shard: int = 256, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard) to every row of ``rows``.

    With ``slack`` 0 the shards' row counts differ by one at most; a slack of
    0.05 lets a shard hold 5 % more than the mean, so fewer rows leave home.
    Equal keys share a hash and are told apart by the other columns; rows that
    are equal throughout may swap places. A null key is a key like any other,
    and an empty table stays empty. ``rows`` must not have columns of the
    names added here; keep only what identifies a row and join the rest later.
    """
    spark = rows.sparkSession
    own = rows.columns
    keys = rows.select("*", F.xxhash64(key).alias("_point"), F.lit(False).alias("_node"), F.lit(None).cast("int").alias("_shard"))
    # The last node closes the ring: no row lies behind it.
    point = F.when(F.col("id") == 0, F.lit(_RING_END)).otherwise(F.xxhash64(F.lit("node"), "id"))
    nodes = spark.range(shards * nodes_per_shard).select(
        point.alias("_point"), F.lit(True).alias("_node"), F.floor(F.col("id") / nodes_per_shard).cast("int").alias("_shard")
    )
    totals = {"_upto": (~F.col("_node")).cast("long"), "_arc": F.col("_node").cast("long")}
    order = ["_point", "_node", "_shard", key, *(c for c in own if c != key)]
    placed = materialize(
        running_totals(keys.unionByName(nodes, allowMissingColumns=True), order, totals),
        run_dir(spark, "ring"),
    )
    found = placed.where("_node").select(F.col("_arc").alias("arc"), F.col("_shard").alias("shard"), F.col("_upto").alias("upto"))
    ring = materialize(_ring(found, shards, slack), run_dir(spark, "nodes"))
    # Both tables below have a fixed number of rows (a few for each node), so they may be broadcast.
    home = ring.select(F.col("arc").alias("_arc"), "shard", "first", "keeps", "slot", "sent_before", "stretch")
    at_home = placed.where("NOT _node").drop("_shard").join(F.broadcast(home), "_arc")
    rank = F.col("_upto") - F.col("first")
    stays = rank < F.col("keeps")
    sent = at_home.withColumn("_sent", F.when(~stays, F.col("sent_before") + rank - F.col("keeps")))
    guests = ring.where("taken_upto > taken_from").select(
        F.explode(F.sequence(F.floor(F.col("taken_from") / F.col("stretch")), F.floor((F.col("taken_upto") - 1) / F.col("stretch")))).alias("_stretch"),
        "taken_from", "taken_upto", F.col("shard").alias("_to"), "guest_slot",
    )
    there = (
        (F.floor(F.col("_sent") / F.col("stretch")) == F.col("_stretch"))
        & (F.col("_sent") >= F.col("taken_from"))
        & (F.col("_sent") < F.col("taken_upto"))
    )
    return sent.join(F.broadcast(guests), there, "left").select(
        *own,
        F.when(stays, F.col("shard")).otherwise(F.col("_to")).alias("shard"),
        F.when(stays, F.col("slot") + rank).otherwise(F.col("guest_slot") + F.col("_sent") - F.col("taken_from")).alias("slot"),
    )


def documents_in_even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
