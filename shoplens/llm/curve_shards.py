"""Sharding along a Hilbert curve.

Several metadata columns are quantised and each row gets its position on a Hilbert curve
through that grid.  Rows sorted by position and cut into runs give shards that are narrow
in every dimension, so readers can skip files by any of the columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from shoplens.session import enable_checkpoints

BITS = 5


def _number(frame: DataFrame, name: str) -> Column:
    """A number in the order of the column; for strings, from their first seven bytes."""
    if isinstance(frame.schema[name].dataType, StringType):
        head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(-1.0))


def hilbert_position(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with coordinates below 2**bits."""
    n = len(cells)

    def turn(x: Column, step: Column) -> Column:
        """Undo one rotation or reflection of the curve, for one bit and one axis."""
        low, axis = step["bit"] - 1, step["axis"]
        x0, xi = x[0], F.element_at(x, axis + 1)
        high = xi.bitwiseAND(step["bit"]) != 0
        swap = x0.bitwiseXOR(xi).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(high, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .otherwise(F.when((i == 0) | (i == axis), v.bitwiseXOR(swap)).otherwise(v)))

    steps = F.array(*(F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)))
    grid = F.array(*(c.cast("int") for c in cells))
    turned = F.aggregate(steps, grid, turn)
    bits_down = F.array(*(F.lit(1 << b) for b in range(bits - 1, -1, -1)))

    def flip(gray: Column) -> Column:
        """The last axis' parity, which all axes take on."""
        last = F.element_at(gray, n)
        return F.aggregate(bits_down, F.lit(0), lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))

    def append(total: Column, bit: Column, axes: Column) -> Column:
        return F.aggregate(axes, total, lambda t, v: t * 2 + F.when(v.bitwiseAND(bit) != 0, 1).otherwise(0))

    gray = _once(turned, lambda x: F.transform(x, lambda v, i: F.aggregate(
        F.slice(x, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b))))
    axes = _once(gray, lambda g: _once(flip(g), lambda f: F.transform(g, lambda v: v.bitwiseXOR(f))))
    return _once(axes, lambda x: F.aggregate(bits_down, F.lit(0).cast("long"), lambda t, bit: append(t, bit, x)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def assign_shards(docs: DataFrame, n_shards: int, dimensions: list[str]) -> DataFrame:
    """Shard and slot of each document; row counts of shards differ by one at most.

    `docs` has a unique doc_id, text and the `dimensions`, numbers or strings (null sorts
    first).  Rows are ordered by curve position, then by the text's checksum, which puts
    equal texts side by side, then by doc_id.  Returns doc_id, size (UTF-8 bytes of the text
    and 1), text_crc32, curve, shard (from 0) and slot (the place in its shard, without gaps).
    """
    enable_checkpoints(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    numbers = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          *(_number(docs, d).alias(f"dimension_{i}") for i, d in enumerate(dimensions)))
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    parts = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = numbers.agg(*(F.percentile_approx(n, parts, 2000).alias(n) for n in names)).first()
    cells = [sum((F.when(F.col(n) > c, 1).otherwise(0) for c in cuts[n] or []), F.lit(0)) for n in names]
    ordered = (numbers.select("doc_id", "size", "text_crc32", hilbert_position(cells).alias("curve"))
               .orderBy("curve", "text_crc32", "doc_id").withColumn("spot", F.monotonically_increasing_id()).checkpoint())
    # The identifier's upper bits number the sorted partitions, its lower 33 bits the rows in each.
    piece, row = F.shiftright("spot", 33), F.col("spot").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(piece.alias("piece")).agg(F.count("*").alias("n"))
    before = counts.select("piece", (F.sum("n").over(Window.orderBy("piece")) - F.col("n")).alias("before"))
    total = ordered.count()
    placed = (ordered.withColumn("piece", piece).join(F.broadcast(before), "piece")  # one row for each partition
              .withColumn("at", F.col("before") + row)
              .withColumn("shard", F.floor(F.col("at") * n_shards / max(1, total)).cast("int")))
    return placed.select("doc_id", "size", "text_crc32", "curve", "shard",
                         (F.col("at") - F.ceil(F.col("shard").cast("long") * total / n_shards)).cast("long").alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder for each shard, in curve order."""
    (docs.join(shards.select("doc_id", "shard", "slot"), "doc_id").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
