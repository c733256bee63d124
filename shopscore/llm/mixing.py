"""Mix the sources of a corpus to target weights.

Every source gets a target number of words from its weight, then equal blocks
of words are apportioned to the sources, and within a source to its shards, by
the highest quotients (Sainte-Laguë). A shard lays its documents out in a
seeded order and takes its quota of blocks from the front; a quota beyond the
shard's own blocks repeats all of its documents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.llm.text import first_words, word_count
from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most_repeats`` times its
    source's size; what a source cannot take goes to the others by weight.

    Raising one common level until it uses up all words gives that result: a
    source is full once the level passes its room per unit of weight. Sources
    are a dimension, so the windows over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "room", F.col("source_size") * most_repeats)
    fullest_first = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("room").over(before), F.lit(0))
             ) / F.sum("weight").over(onward)
    full = F.col("level") > F.col("room") / F.col("weight")
    return (ranked.withColumn("level", level)
            .withColumn("common_level", F.max(F.when(~full, F.col("level"))).over(everyone))
            .select("source", "source_size",
                    F.when(full, F.col("room").cast("double"))
                    .otherwise(F.col("weight") * F.col("common_level")).alias("target")))


def apportion(units: DataFrame, votes: str, seats: str, by: list[str], name: list[str]) -> DataFrame:
    """Seats per unit by the highest quotients ``votes / (2 * seats_so_far + 1)``.

    ``seats`` is the number to hand out within each ``by`` group. Every unit's
    final count lies within half the number of units of its exact share, so
    only the few quotients in that range are listed and ranked, however many
    seats there are. Returns the ``by`` and ``name`` columns and ``quota``.
    """
    group = Window.partitionBy(*by)
    share = F.col(votes) / F.sum(votes).over(group)
    slack = F.count(F.lit(1)).over(group) / 2
    low = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - slack) - 1.5)).cast("long")
    high = F.ceil(share * (F.col(seats) + slack) + 1.5).cast("long")
    ranked = (units.where(F.col(votes) > 0)
              .select(*by, *name, votes, seats, low.alias("sure"), high.alias("most"))
              .withColumn("open", F.col(seats) - F.sum("sure").over(group))
              .withColumn("held", F.explode(F.sequence("sure", "most")))
              .withColumn("place", F.row_number().over(group.orderBy(
                  (F.col(votes) / (2 * F.col("held") + 1)).desc(), *[F.col(c) for c in name]))))
    return ranked.groupBy(*by, *name).agg(
        (F.min("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("quota"))


def _attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null, keeping the left copy of the keys."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"_right_{key}"))
    return left.join(renamed, condition, how).drop(*[f"_right_{k}" for k in keys])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most_repeats: int = 2, block_words: int = 16, rows_per_shard: int = 4096,
                seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``source``,
    ``text``): ``doc_id``, ``size`` (its words), ``source``, ``source_size``,
    ``target`` (of its source) and ``taken`` (repeats counted, at most
    ``most_repeats`` times ``size``). Null sources form a source of their own;
    null and empty texts have size 0 and take 0; an empty table gives an empty
    result. Equal rows are laid out side by side, so reruns agree. A source's
    taken words differ from its target by less than a few blocks per shard.
    Columns named in ``keep`` are handed through.

    The texts are read once: later steps work on a checkpoint of the sizes. Each
    source is spread over as many shards as its own rows need, so a small one
    fills its blocks however large the others are.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("digest"), *keep))
    shards = sized.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / rows_per_shard).alias("shards"))
    rows = _attach(sized, F.broadcast(shards), ["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards")).drop("shards")
    shard_sizes = cut_lineage(rows.groupBy("source", "shard").agg(F.sum("size").alias("words")))
    targets = source_targets(shard_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most_repeats)
    blocks = targets.withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    source_quota = apportion(blocks, "target", "blocks", [], ["source"]).withColumnRenamed("quota", "source_blocks")
    units = _attach(shard_sizes, source_quota, ["source"])
    quotas = _attach(_attach(shard_sizes, apportion(units, "words", "source_blocks", ["source"], ["shard"]),
                             ["source", "shard"], "left"), targets, ["source"])
    own_blocks = F.greatest(F.lit(1), F.ceil(F.col("words") / block_words))
    quota = F.least(F.coalesce("quota", F.lit(0)), own_blocks * most_repeats)
    quotas = quotas.select("source", "shard", "source_size", "target",
                           F.floor(quota / own_blocks).alias("passes"),
                           (quota % own_blocks * block_words).alias("front_words"))

    seeded = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", "digest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("end", F.sum("size").over(seeded))
    in_front = F.greatest(F.lit(0), F.least("end", "front_words") - (F.col("end") - F.col("size")))
    return _attach(placed, quotas, ["source", "shard"]).select(
        "doc_id", "size", "source", "source_size", "target",
        (F.col("passes") * F.col("size") + in_front).cast("long").alias("taken"), *keep)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document whose words are taken twice appears as two rows; one that is
    taken in part keeps its first words; one that is not taken is left out.
    ``n_chars``, where present, is set to the length of the text that remains.
    Every row counts on its own, also where ids are null or repeated: rows are
    numbered in a checkpoint, so the plan finds each of them again.
    """
    rows = cut_lineage(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    plan = mix_sources(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), keep=("row",), **options)
    size = F.greatest(F.col("size"), F.lit(1))
    part = F.col("taken") % size
    copies = F.concat(F.array_repeat(F.col("size"), F.floor(F.col("taken") / size).cast("int")),
                      F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    mixed = rows.join(plan.where("taken > 0").select("row", "size", copies.alias("copies")), "row").select(
        "doc", "size", F.explode("copies").alias("words"))
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(
        first_words(F.col("doc.text"), F.col("words")))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weight takes from each of them."""
    return mix_sources(read_table(spark, base_dir, "documents"))
