"""Deal documents into shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values, and a
document belongs to the first point clockwise of its own hash.  A shard takes
documents up to its quota; those that overflow a full shard continue clockwise
to the next shard with room.  The quotas add up to the number of documents and
differ by one at most, so the shards' row counts do as well.  When a shard
is added, documents move only to it or because a quota changed.

The ring is planned from counts per arc, a table whose size depends on the
number of shards and points alone.  Documents themselves are ranked within
their arc and never gathered by shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from notilake.llm.tables import load
from notilake.sources import storage

SHARDS = 40
POINTS_PER_SHARD = 64
# The ring has 2^63 positions, cut into 2^12 cells for equality joins.
CELL_SHIFT = 51
CELLS = 4096
# Bytes that a document costs beside its text.
ROW_OVERHEAD = 16


def ring_arcs(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """The ring as ranges [start, stop) within cells: (cell, start, stop, arc, shard)."""
    position = F.shiftrightunsigned(F.xxhash64((F.col("id") % shards), F.floor(F.col("id") / shards)), 1)
    nodes = spark.range(shards * points).select(position.alias("start"), (F.col("id") % shards).alias("shard"))
    # Windows over the whole ring: its size is fixed by the two parameters.
    ordered = nodes.withColumn("arc", F.row_number().over(W.orderBy("start", "shard")) - 1)
    marks = spark.range(CELLS).select(
        F.shiftleft("id", CELL_SHIFT).alias("start"), F.lit(None).cast("long").alias("shard"),
        F.lit(None).cast("int").alias("arc"),
    )
    ring = W.orderBy("start", F.col("arc").asc_nulls_first())
    after = ring.rowsBetween(1, W.unboundedFollowing)
    whole = ring.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    owner = F.struct("arc", "shard")
    owned = F.when(F.col("arc").isNotNull(), owner)
    return ordered.unionByName(marks).select(
        F.shiftright("start", CELL_SHIFT).alias("cell"),
        "start",
        F.coalesce(F.lead("start").over(ring), F.lit(2**63 - 1)).alias("stop"),
        F.coalesce(F.first(owned, ignorenulls=True).over(after), F.first(owned, ignorenulls=True).over(whole)).alias("o"),
    ).select("cell", "start", "stop", "o.arc", "o.shard")


def plan_ring(arcs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Which ranks of each arc go to which shard: (arc, first, last, shard, slot).

    ``counts`` has the documents of each arc (arc, n).  Ranks from ``first`` up
    to, not including, ``last`` go to ``shard``, filling its slots from ``slot``.
    """
    loads = arcs.select("arc", "shard").distinct().join(counts, "arc", "left").select(
        "arc", "shard", F.coalesce("n", F.lit(0)).alias("n")
    )
    total = F.sum("n").over(W.partitionBy())
    quota = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    own_shard = W.partitionBy("shard").orderBy("arc")
    earlier = F.sum("n").over(own_shard) - F.col("n")
    kept = loads.withColumn("quota", quota).withColumn(
        "own", F.greatest(F.lit(0), F.least("n", F.col("quota") - earlier))
    )
    # Overflowing documents form one queue in ring order; ``queued`` is where an arc's part starts.
    spill = F.col("n") - F.col("own")
    kept = kept.select(
        "arc", "shard", "n", "own",
        (F.sum("own").over(own_shard) - F.col("own")).alias("slot"),
        (F.sum(spill).over(W.orderBy("arc")) - spill).alias("queued"),
        (F.col("quota") - F.sum("own").over(W.partitionBy("shard"))).alias("room"),
        F.sum("own").over(W.partitionBy("shard")).alias("held"),
    )
    ring = kept.agg(F.array_sort(F.collect_list(F.struct("arc", "shard", "n", "own", "slot", "queued", "room", "held"))).alias("ring"))
    # Two turns of the ring hand the queue to shards with room, first come, first served.
    taken = F.expr("""
        aggregate(
          concat(transform(ring, a -> struct(a.shard AS shard, a.n - a.own AS spill, a.room AS room, a.held AS held)),
                 transform(ring, a -> struct(a.shard AS shard, 0L AS spill, a.room AS room, a.held AS held))),
          named_struct('waiting', 0L, 'served', 0L, 'given', map_from_arrays(array(-1L), array(0L)),
                       'takes', filter(array(named_struct('from', 0L, 'to', 0L, 'shard', 0L, 'slot', 0L)), x -> false)),
          (s, a) -> CASE WHEN least(s.waiting, a.room - coalesce(s.given[a.shard], 0L)) > 0 THEN
            named_struct(
              'waiting', s.waiting + a.spill - least(s.waiting, a.room - coalesce(s.given[a.shard], 0L)),
              'served', s.served + least(s.waiting, a.room - coalesce(s.given[a.shard], 0L)),
              'given', map_concat(map_filter(s.given, (k, v) -> k <> a.shard), map_from_arrays(array(a.shard),
                array(coalesce(s.given[a.shard], 0L) + least(s.waiting, a.room - coalesce(s.given[a.shard], 0L))))),
              'takes', concat(s.takes, array(named_struct('from', s.served,
                'to', s.served + least(s.waiting, a.room - coalesce(s.given[a.shard], 0L)),
                'shard', a.shard, 'slot', a.held + coalesce(s.given[a.shard], 0L)))))
          ELSE named_struct('waiting', s.waiting + a.spill, 'served', s.served, 'given', s.given, 'takes', s.takes) END,
          s -> s.takes)""")
    pieces = F.expr("""
        flatten(transform(ring, a -> concat(
          array(named_struct('arc', a.arc, 'first', 0L, 'last', a.own, 'shard', a.shard, 'slot', a.slot)),
          transform(filter(takes, t -> t.from < a.queued + a.n - a.own AND t.to > a.queued), t -> named_struct(
            'arc', a.arc,
            'first', a.own + greatest(t.from, a.queued) - a.queued,
            'last', a.own + least(t.to, a.queued + a.n - a.own) - a.queued,
            'shard', t.shard,
            'slot', t.slot + greatest(t.from, a.queued) - t.from)))))""")
    # One row, written so that the queue is worked off once and not once per arc.
    worked = ring.select("ring", taken.alias("takes")).checkpoint()
    return worked.select(F.inline(pieces)).where("first < last")


def assign_shards(docs: DataFrame, shards: int = SHARDS, points: int = POINTS_PER_SHARD) -> DataFrame:
    """Place every row in one of ``shards`` shards whose row counts differ by one at most.

    Returns (doc_id, size, text_crc32, shard, slot): ``size`` is the text's UTF-8
    bytes plus a fixed overhead, ``slot`` counts from 0 without gaps in each
    shard.  A null text counts as empty.  A row without id is placed by its
    text's checksum.  Repeated rows each get a slot.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    storage.checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    arcs = ring_arcs(spark, shards, points).checkpoint()
    place = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", "text_crc32")), 1)
    hashed = rows.withColumn("at", place).withColumn("cell", F.shiftright("at", CELL_SHIFT))
    # The ring has CELLS + shards * points ranges, whatever the number of documents.
    placed = hashed.join(
        F.broadcast(arcs.drop("shard")), ["cell"]
    ).where("at >= start AND at < stop").select("doc_id", "size", "text_crc32", "at", "arc").checkpoint()
    plan = plan_ring(arcs, placed.groupBy("arc").agg(F.count("*").alias("n")), shards)
    rank = F.row_number().over(W.partitionBy("arc").orderBy("at", "doc_id", "text_crc32", "size")) - 1
    return placed.withColumn("rank", rank).join(F.broadcast(plan), "arc").where("rank >= first AND rank < last").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("slot") + F.col("rank") - F.col("first")).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shards of all documents, balanced by rows."""
    placed = assign_shards(load(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
