"""Fixity audit of web archives with Merkle trees.

Every record of an archive is hashed, then every range of offsets over the
hashes in it, range by range up to one root per replica. Two replicas are equal
if their roots are; otherwise only the branches that differ are followed down
to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscore.session import cut_lineage

#: Bytes covered by a node on each level within a file; the last covers any file.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 50)
FILE_GROUPS = 256
UNNUMBERED_FILES = 1024


def archive_pages(pages: DataFrame, pages_per_file: int = 1024) -> DataFrame:
    """WARC records of crawled pages (``page_id``, ``url``, ``html``), laid out in files.

    Returns ``file``, ``offset``, ``record_id`` and ``record`` (the bytes).
    Pages with neighbouring ids share a file. A null page is an empty record;
    pages without an id are spread over some files of their own.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
                    F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.length(body).cast("string"), F.lit("\r\n\r\n"))
    number = F.coalesce(F.floor(F.col("page_id") / pages_per_file).cast("string"), F.concat(
        F.lit("other-"), F.pmod(F.xxhash64("url", "html"), F.lit(UNNUMBERED_FILES)).cast("string")))
    records = pages.select(F.concat(F.lit("pages-"), number, F.lit(".warc")).alias("file"),
                           F.col("page_id").alias("record_id"),
                           F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    return lay_out(records)


def lay_out(records: DataFrame) -> DataFrame:
    """``records`` (``file``, ``record_id``, ``record``) with their ``offset``, one after the other in each file."""
    size = F.length("record").cast("long")
    before = Window.partitionBy("file").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, 0)
    return records.select("file", (F.sum(size).over(before) - size).alias("offset"), "record_id", "record")


def _hash_children(nodes: DataFrame, *keys: str) -> DataFrame:
    children = F.array_sort(F.collect_list(F.struct("file", "at", "hash")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["file"], c["at"].cast("string"), c["hash"])), ",")
    return nodes.groupBy(*keys).agg(F.sha2(text, 256).alias("hash"))


def fixity_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the tree over ``records`` (``file``, ``offset``, ``record_id``, ``record``), records first.

    Each level has ``file``, ``at`` (its place) and ``hash``. A node gathers
    the hashes of one range only: bytes of a file, then a group of files.
    Records are read once; upper levels come from the written hashes.
    """
    leaves = cut_lineage(records.select("file", F.col("offset").alias("at"), "record_id",
                                        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")))
    levels = [leaves]
    for width in RANGES:
        below = levels[-1] if len(levels) > 1 else leaves.drop("record_id")
        step = width // (RANGES[len(levels) - 2] if len(levels) > 1 else 1)
        ranged = below.withColumn("range", F.floor(F.col("at") / step))
        levels.append(cut_lineage(_hash_children(ranged, "file", "range").withColumnRenamed("range", "at")))
    grouped = levels[-1].withColumn("group", F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)))
    groups = _hash_children(grouped, "group").select(F.lit("").alias("file"), F.col("group").alias("at"), "hash")
    levels.append(cut_lineage(groups))
    levels.append(_hash_children(levels[-1], "file").select("file", F.lit(0).cast("long").alias("at"), "hash"))
    return levels


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Returns ``file``, ``offset``, ``record_id`` and ``damage``: ``changed``,
    ``missing`` (from the replica) or ``extra``. Equal replicas, empty ones
    included, give an empty result. Below a differing range, records are
    matched by id and content, so those that only moved, because one before
    them was lost, are not damaged. Records without an id are told apart by
    their offset.
    """
    ours, theirs = fixity_tree(original), fixity_tree(replica)
    steps = [1, *[w // v for w, v in zip(RANGES, (1, *RANGES), strict=False)]]
    top = len(ours) - 1
    suspects = _differing(ours[top], theirs[top])
    for level in range(top - 1, 0, -1):
        if suspects.isEmpty():
            break
        suspects = _differing(*(_below(tree[level], suspects, level, top, steps) for tree in (ours, theirs)))
    a, b = (_below(tree[0], suspects, 0, top, steps).withColumn("side", F.lit(side)) for tree, side in ((ours, 1), (theirs, -1)))
    own_place = F.when(F.col("record_id").isNull(), F.col("at")).alias("place")
    unmatched = a.unionByName(b).groupBy("file", "record_id", own_place, "hash").agg(
        F.sum("side").alias("surplus"), F.min("at").alias("at")).where("surplus <> 0")
    lost, added = F.max(F.col("surplus") > 0), F.max(F.col("surplus") < 0)
    return unmatched.groupBy("file", "record_id", "place").agg(
        F.coalesce(F.min(F.when(F.col("surplus") > 0, F.col("at"))), F.min("at")).alias("offset"),
        F.when(lost & added, "changed").when(lost, "missing").otherwise("extra").alias("damage")).select(
        "file", "offset", "record_id", "damage")


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places of the nodes in which two levels differ, written so that each level is compared once."""
    return cut_lineage(ours.join(theirs.withColumnRenamed("hash", "other"), ["file", "at"], "full").where(
        ~F.col("hash").eqNullSafe(F.col("other"))).select(F.col("file").alias("_file"), F.col("at").alias("_at")))


def _below(nodes: DataFrame, suspects: DataFrame, level: int, top: int, steps: list[int]) -> DataFrame:
    """The nodes of a level whose parents are among the suspects."""
    if level == top - 1:
        parent = [F.lit("").alias("_file"), F.lit(0).cast("long").alias("_at")]
    elif level == top - 2:
        parent = [F.lit("").alias("_file"), F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).alias("_at")]
    else:
        parent = [F.col("file").alias("_file"), F.floor(F.col("at") / steps[level + 1]).alias("_at")]
    return nodes.select("*", *parent).join(suspects, ["_file", "_at"], "left_semi").drop("_file", "_at")
