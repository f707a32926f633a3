"""Even contiguous shards of documents that keep equal texts together.

Documents fall into units by a digest of their text, so equal texts share a
unit.  Units stand in digest order, and the smallest capacity at which that
order fits into the wanted number of shards is found by binary search, checking
each capacity by filling shards greedily; the shards are then cut there.  The
search runs over one bounded array of unit sizes, whatever the input size.

A unit larger than an even share of what remains takes a shard of its own
before the search, so one huge group of copies leaves the other shards even.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty

# Units that the texts fall into; this bounds the array the search runs over.
UNITS = 16384
# Row cells, by digest of the id, that number the rows of a shard in parallel.
CELLS = 1024
# Halvings of the capacity's range, enough for any 63-bit size.
HALVINGS = 63


def _needed(sizes: Column, capacity: Column) -> Column:
    """Shards that greedy filling at ``capacity`` takes."""
    start = F.struct(F.lit(1).alias("n"), capacity.alias("room"))

    def put(at: Column, size: Column) -> Column:
        fits = size <= at["room"]
        return F.struct(
            F.when(fits, at["n"]).otherwise(at["n"] + 1).alias("n"),
            F.when(fits, at["room"] - size).otherwise(capacity - size).alias("room"),
        )

    return F.aggregate(sizes, start, put, lambda at: at["n"])


def _smallest_capacity(sizes: Column, shards: Column) -> Column:
    """Binary search for the least capacity at which ``sizes`` fit into ``shards``."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, s: a + s)
    largest = F.coalesce(F.array_max(sizes), F.lit(0).cast("long"))
    low = F.greatest(largest, F.ceil(total / F.greatest(shards, F.lit(1))).cast("long"))
    start = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(at: Column, _: Column) -> Column:
        middle = F.shiftright(at["low"] + at["high"], 1)
        fits = _needed(sizes, middle) <= shards
        halved = F.struct(
            F.when(fits, at["low"]).otherwise(middle + 1).alias("low"),
            F.when(fits, middle).otherwise(at["high"]).alias("high"),
        )
        return F.when(at["low"] < at["high"], halved).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda at: at["low"])


def _giants(sizes: Column, shards: int) -> Column:
    """How many of the sizes, in falling order, pass an even share of what is left."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, s: a + s)
    start = F.struct(F.lit(0).alias("n"), total.alias("left"))

    def take(at: Column, size: Column) -> Column:
        alone = (at["n"] < shards - 1) & (size * (shards - at["n"]) > at["left"])
        return F.when(
            alone, F.struct((at["n"] + 1).alias("n"), (at["left"] - size).alias("left"))
        ).otherwise(at)

    return F.aggregate(sizes, start, take, lambda at: at["n"])


def _latest_starts(sizes: Column, capacity: Column, total: Column) -> Column:
    """Filling from the end: element j + 1 is the least offset from which the
    rest fits into j shards; shards beyond the array's end may start anywhere."""
    start = F.struct(
        F.array(total).alias("starts"), total.alias("at"), capacity.alias("room")
    )

    def put(at: Column, size: Column) -> Column:
        fits = size <= at["room"]
        return F.struct(
            F.when(fits, at["starts"])
            .otherwise(F.array_append(at["starts"], at["at"]))
            .alias("starts"),
            (at["at"] - size).alias("at"),
            F.when(fits, at["room"] - size).otherwise(capacity - size).alias("room"),
        )

    return F.aggregate(F.reverse(sizes), start, put, lambda at: at["starts"])


def _first_units(units: Column, capacity: Column, latest: Column, total: Column, shards: Column) -> Column:
    """The first unit of every shard.

    A shard closes when its next unit would pass the capacity.  It closes
    earlier, at the offset nearest its even share, where the rest still fits.
    """
    start = F.struct(
        F.array().cast("array<int>").alias("firsts"),
        F.lit(0).cast("long").alias("at"),
        F.lit(0).cast("long").alias("used"),
    )

    def put(at: Column, unit: Column) -> Column:
        n, size = F.size(at["firsts"]), unit["size"]
        rest_fits = at["at"] >= F.coalesce(F.get(latest, shards - n), F.lit(0).cast("long"))
        nearest = (at["at"] * 2 + size) * shards >= n * total * 2
        new = (n == 0) | (at["used"] + size > capacity) | ((n < shards) & rest_fits & nearest)
        return F.struct(
            F.when(new, F.array_append(at["firsts"], unit["unit"])).otherwise(at["firsts"]).alias("firsts"),
            (at["at"] + size).alias("at"),
            F.when(new, size).otherwise(at["used"] + size).alias("used"),
        )

    return F.aggregate(units, start, put, lambda at: at["firsts"])


def cut_units(units: DataFrame, shards: int) -> DataFrame:
    """(unit, shard) for a table of at most ``UNITS`` rows (unit, size)."""
    sized = "array<struct<unit:int,size:bigint>>"
    one = stage(
        units.agg(F.sort_array(F.collect_list(F.struct("unit", "size"))).cast(sized).alias("units"))
        .withColumn(
            "falling",
            F.reverse(F.array_sort(F.transform("units", lambda u: F.struct(u["size"].alias("size"), u["unit"].alias("unit"))))),
        )
        .withColumn("giants", _giants(F.transform("falling", lambda u: u["size"]), shards)),
        "shard-units",
    )
    alone = F.transform(
        F.slice("falling", F.lit(1), F.col("giants")), lambda u: u["unit"]
    )
    rest = stage(
        one.withColumn("alone", alone)
        .withColumn("units", F.filter("units", lambda u: ~F.array_contains("alone", u["unit"])))
        .withColumn("sizes", F.transform("units", lambda u: u["size"]))
        .select(
            "alone",
            "units",
            "sizes",
            (F.lit(shards) - F.col("giants")).alias("shards"),
            F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s).alias("total"),
        ),
        "shard-rest",
    )
    capacity = stage(
        rest.withColumn("capacity", _smallest_capacity(F.col("sizes"), F.col("shards"))),
        "shard-capacity",
    )
    latest = capacity.withColumn(
        "latest", _latest_starts(F.col("sizes"), F.col("capacity"), F.col("total"))
    )
    cut = stage(
        latest.withColumn(
            "firsts",
            _first_units(*map(F.col, ("units", "capacity", "latest", "total", "shards"))),
        ).select("alone", "units", "firsts"),
        "shard-cuts",
    )
    own = cut.select(F.posexplode("alone").alias("shard", "unit")).select("unit", "shard")
    shared = cut.select("alone", "firsts", F.explode("units").alias("u")).select(
        F.col("u.unit").alias("unit"),
        (
            F.size("alone") + F.size(F.filter("firsts", lambda f: f <= F.col("u.unit"))) - 1
        ).alias("shard"),
    )
    return own.unionByName(shared)


def even_shards(
    docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    A null text counts as empty.  Equal texts share a shard, whatever their
    ids.  Rows with the same id and text get slots of their own.  With fewer
    distinct texts than shards, some shards stay empty.  An empty table gives
    an empty result, and other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("unit"),
            F.pmod(F.xxhash64(F.col(id_col), F.lit("cell")), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"))
    # At most UNITS rows.
    placed = rows.join(F.broadcast(cut_units(units, shards)), "unit")
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * CELLS rows.
    offsets = cells.select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32")
    return placed.join(F.broadcast(offsets), ["shard", "cell"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("offset") + F.row_number().over(within) - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return even_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
