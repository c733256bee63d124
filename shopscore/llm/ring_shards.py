"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Documents and the shards' virtual nodes hash to cells of a ring. A document
belongs to the first node clockwise; once that shard holds its share of all
documents, later ones continue clockwise to the next shard with room. The
shares differ by at most one document, so the counts do too, and few documents
leave the shard that plain consistent hashing gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.sources.tables import read_table


def ring_cells(spark: SparkSession, shards: int, cells: int, virtual_nodes: int, seed: int) -> DataFrame:
    """Per cell of the ring, the shards in the order in which they are met clockwise.

    One row per cell: ``cell`` and ``clockwise`` (array of shard numbers). The
    size depends on the parameters alone.
    """
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells)).alias("at")
    ).agg(F.collect_list(F.struct("at", "shard")).alias("nodes")).withColumn("cell", F.explode(
        F.sequence(F.lit(0), F.lit(cells - 1)))).withColumn("cell", F.col("cell").cast("long"))
    by_distance = F.array_sort(F.transform("nodes", lambda n: F.struct(
        F.pmod(n["at"] - F.col("cell"), F.lit(cells)).alias("steps"), n["shard"].alias("shard"))))
    return nodes.select("cell", F.array_distinct(F.transform(by_distance, lambda n: n["shard"])).alias("clockwise"))


def _walk(cells: Column, capacity: Column) -> Column:
    """Send each cell's documents clockwise into the room that is left.

    Returns, per cell, its pieces in order: the shard, the number of the
    cell's documents placed so far, and the shard's slot of the piece's first.
    """
    piece = "struct<shard:int,upto:bigint,first_slot:bigint>"

    def fill(state, shard):
        room = F.get(state["room"], shard)
        moved = F.least(state["left"], room)
        first = F.get(capacity, shard) - room
        return F.struct(
            (state["left"] - moved).alias("left"), (state["upto"] + moved).alias("upto"),
            F.transform(state["room"], lambda free, i: F.when(i == shard, free - moved).otherwise(free)).alias("room"),
            F.concat(state["pieces"], F.array(F.struct(
                shard.alias("shard"), (state["upto"] + moved).alias("upto"), first.alias("first_slot")))
            ).alias("pieces"))

    def place(state, cell):
        start = F.struct(cell["docs"].alias("left"), F.lit(0).cast("long").alias("upto"),
                         state["room"].alias("room"), F.array().cast(f"array<{piece}>").alias("pieces"))
        done = F.aggregate(cell["clockwise"], start, fill)
        return F.struct(done["room"].alias("room"), F.concat(state["placed"], F.array(F.struct(
            cell["cell"].alias("cell"), done["pieces"].alias("pieces")))).alias("placed"))

    start = F.struct(capacity.alias("room"), F.array().cast(
        f"array<struct<cell:bigint,pieces:array<{piece}>>>").alias("placed"))
    return F.aggregate(cells, start, place)["placed"]


def shard_documents(docs: DataFrame, shards: int = 8, cells: int = 2048, virtual_nodes: int = 64,
                    seed: int = 11) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard). The
    shards' row counts differ by at most one. A null text counts as empty.
    Rows with equal ids are told apart by their texts; equal rows take
    neighbouring slots. An empty table gives an empty result.

    Only row counts per cell are gathered: the walk around the ring sees one
    row of ``cells`` counts, and each document's place in its cell comes from a
    window over that cell, a fixed small part of all documents.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("position")
                       ).withColumn("cell", F.pmod("position", F.lit(cells)))
    counts = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("docs"))
    ring = F.broadcast(ring_cells(docs.sparkSession, shards, cells, virtual_nodes, seed))
    capacity = F.array(*[F.floor((F.col("total") + shards - 1 - s) / shards) for s in range(shards)])
    pieces = (counts.join(ring, "cell")
              .agg(F.array_sort(F.collect_list(F.struct("cell", "docs", "clockwise"))).alias("ring"),
                   F.sum("docs").alias("total"))
              .select(F.explode(_walk(F.col("ring"), capacity)).alias("placed"))
              .select("placed.cell", "placed.pieces"))
    in_cell = Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1).join(F.broadcast(pieces), "cell")
    before = F.size(F.filter("pieces", lambda p: p["upto"] <= F.col("rank")))
    start = F.coalesce(F.get(F.col("pieces.upto"), before - 1), F.lit(0))
    return ranked.select("doc_id", "size", "text_crc32", F.get(F.col("pieces.shard"), before).alias("shard"),
                         (F.get(F.col("pieces.first_slot"), before) + F.col("rank") - start).alias("slot"))


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one."""
    placed = shard_documents(read_table(spark, base_dir, "documents"))
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
