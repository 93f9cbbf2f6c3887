"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change; a small versioned map
says which shard holds each slot. Adding a shard or evening out bytes edits the
map, so only the records of re-assigned slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key. A null key has a slot of its own choosing too: all null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the slot map: slots dealt to the shards in turn."""
    return spark.range(slots).select(
        F.lit(1).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
        (F.col("id") % shards).cast("int").alias("shard"))


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """The next version with one more shard, numbered ``shards``.

    Every old shard hands over the same share of its slots and nothing moves
    between old shards. The choice depends on the map alone.
    """
    turn = F.row_number().over(Window.partitionBy("shard").orderBy("virtual_slot")) + F.col("shard")
    return slot_map.select(
        (F.col("version") + 1).alias("version"), "virtual_slot",
        F.when(turn % (shards + 1) == shards, F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("shard"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes per slot of ``records(virtual_slot, size)``: at most one row per slot."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def even_out_bytes(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version, edited so that the shards' bytes come close to their mean.

    Each shard above the mean gives up its smallest slots while they fit in its
    surplus. The slots given up are laid end to end, as are the gaps of the
    shards below the mean, and a slot goes to the gap that holds its middle.
    All windows run over the map, which has one row per slot.
    """
    sized = (slot_map.join(F.broadcast(sizes), "virtual_slot", "left")
             .withColumn("bytes", F.coalesce("bytes", F.lit(0))))
    mean = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    held = F.sum("bytes").over(Window.partitionBy("shard"))
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    marked = (sized.withColumn("surplus", held - mean)
              .withColumn("leaves", (F.col("bytes") > 0) & (running <= F.col("surplus"))))
    leaving = marked.filter("leaves").select(
        "virtual_slot", (F.sum("bytes").over(Window.orderBy("virtual_slot").rowsBetween(
            Window.unboundedPreceding, 0)) - F.col("bytes") / 2).alias("middle"))
    gaps = (slot_map.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(marked.groupBy("shard").agg(F.first("surplus").alias("surplus")), "shard")
            .filter("surplus < 0")
            .withColumn("until", F.sum(-F.col("surplus")).over(
                Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)))
            .select(F.col("shard").alias("to_shard"), (F.col("until") + F.col("surplus")).alias("since"), "until"))
    moves = (leaving.join(F.broadcast(gaps), (F.col("middle") >= F.col("since")) & (F.col("middle") < F.col("until")))
             .select("virtual_slot", "to_shard"))
    return slot_map.join(F.broadcast(moves), "virtual_slot", "left").select(
        (F.col("version") + 1).alias("version"), "virtual_slot", F.coalesce("to_shard", "shard").alias("shard"))


def save_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Add one version to the stored map at ``path`` and return it as read back."""
    slot_map.coalesce(1).write.mode("append").parquet(path)
    version = slot_map.select(F.max("version")).first()[0]
    return slot_map.sparkSession.read.parquet(path).filter(F.col("version") == version)


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Rows are numbered within their virtual slot and shifted by the rows of the
    shard's earlier slots, so no task sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(F.broadcast(slot_sizes(records)), "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (records.withColumn("inside", inside).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("start") + F.col("inside")).drop("start", "inside"))


def text_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, stored size, CRC-32 of the text and virtual slot of each document.

    The size is the text's UTF-8 bytes plus eight for the id. A null text has
    no bytes, as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"),
                            virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"))
