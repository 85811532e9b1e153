"""Spread documents over shards through fixed virtual slots.

A document's slot depends on the document alone. A small versioned table maps
slots to shards; changing the shards means editing that table, and only the
documents of the edited slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def with_slots(docs: DataFrame, slots: int = SLOTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every row; size is the text's UTF-8 bytes and ROW_BYTES.

    The slot is a hash of id and text, so rows with a null or repeated id
    spread too. Null texts count as empty. Other columns are left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    crc = F.crc32(text)
    return docs.select(F.col(id_column), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), crc.alias("text_crc32"), F.pmod(F.xxhash64(F.col(id_column), crc), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, n_docs) of rows with slots."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_docs"))


def _lightest(loads: Column) -> Column:
    return F.array_position(loads, F.array_min(loads)).cast("int") - 1


def _add(loads: Column, shard: Column, size: Column) -> Column:
    return F.transform(loads, lambda load, i: load + F.when(i == shard, size).otherwise(F.lit(0)))


def new_map(sizes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a map (version, virtual_slot, shard, bytes, n_docs): the largest slots first, each to the lightest shard so far.

    The map has as many rows as there are slots, at any number of documents; it
    is worked out in one row. Slots without documents are dealt in turn, so that
    later documents find a shard too.
    """
    every = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sizes = every.join(sizes, "virtual_slot", "left").na.fill(0, ["bytes", "n_docs"])
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    shard = lambda a, s: F.when(s["bytes"] == 0, F.size(a["shards"]) % shards).otherwise(_lightest(a["loads"]))
    deal = F.aggregate("slots", start, lambda a, s: F.struct(_add(a["loads"], _lightest(a["loads"]), s["bytes"]).alias("loads"), F.concat(a["shards"], F.array(shard(a, s))).alias("shards")), lambda a: a["shards"])
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "n_docs")), asc=False)
    dealt = sizes.agg(largest_first.alias("slots")).select(F.explode(F.arrays_zip("slots", deal.alias("shard"))).alias("s"))
    return dealt.select(F.lit(1).alias("version"), "s.slots.virtual_slot", "s.shard", "s.slots.bytes", "s.slots.n_docs")


def add_shard(current: DataFrame) -> DataFrame:
    """The next version of a map, with one more shard: it takes slots from the fullest shards up to its fair share; no other slot moves."""
    shards = F.max("shard").over(Window.partitionBy()) + 1
    fair = F.sum("bytes").over(Window.partitionBy()) / (shards + 1)
    # Every shard gives its smallest slots while what it has given stays within what it has too much.
    smallest_first = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    given = F.sum("bytes").over(smallest_first)
    surplus = F.sum("bytes").over(Window.partitionBy("shard")) - fair
    # Empty slots weigh nothing yet: of these it gives an equal part.
    moves = F.when(F.col("bytes") == 0, F.row_number().over(smallest_first) % (shards + 1) == 0).otherwise(given <= surplus)
    moved = current.withColumns({"_new": shards, "_moves": moves})
    return moved.select((F.col("version") + 1).alias("version"), "virtual_slot", F.when(F.col("_moves"), F.col("_new")).otherwise(F.col("shard")).alias("shard"), "bytes", "n_docs")


def assign(rows: DataFrame, slot_map: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows with slots, each with its shard and its position there, gapless from 0.

    Documents are numbered within their slot, and slots within their shard, so
    no task has to hold a shard. The rows may be other ones than the map was
    made from; positions count the given rows.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counted = slot_map.select("virtual_slot", "shard").join(slot_sizes(rows), "virtual_slot")
    offsets = counted.select("virtual_slot", "shard", F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32")
    numbered = rows.withColumn("_place", F.row_number().over(own) - 1)
    return numbered.join(offsets, "virtual_slot").withColumn("position", F.col("_first") + F.col("_place")).drop("_first", "_place")
