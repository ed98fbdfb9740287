"""Mix sources to target weights by systematic sampling.

Each document of a source expects the same number of copies: the source's
target over its size.  With the documents of a source in a fixed order, the
expected copies are summed from the first document on, starting at one offset
per source that looks random but repeats; a document is emitted once for each
whole number its share passes.  Documents are ordered by size, so every size
is taken in proportion and a source's words come close to its target.  In a
source of few documents the offset matters, so the best of several is taken.

Positions are counted in chunks of similar size whose row counts are summed
apart, so a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Chunks: steps of document size per doubling, and slices of each step.
BANDS, SLICES = 8, 64
#: Offsets tried for each source.
OFFSETS = 32


def size_in_words(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_copies: float = 3.0) -> DataFrame:
    """Add target to one row per source with columns source, weight and source_size.

    The targets share the sum of all sizes by weight.  None exceeds
    most_copies times its source's size; the excess goes to the others by
    weight until none is above.  Sources are few, so one task orders them.
    """
    cap = F.col("source_size") * most_copies
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    rest = sizes.select(
        "*",
        F.sum("source_size").over(every).alias("_total"),
        F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_capped"),
        F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)).alias("_weights"),
        F.row_number().over(fill).alias("_place"),
    ).withColumn("_level", (F.col("_total") - F.col("_capped")) / F.col("_weights"))
    # The first source below its cap sets the level for itself and all after it.
    below = F.when(F.col("_level") * F.col("weight") < cap, F.col("_place"))
    level = F.min_by("_level", below).over(every)
    return rest.withColumn("_level", level).select(*sizes.columns, F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)).cast("double").alias("target"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh sources 1, 2, .. cycle, repeating, in the order of their names' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (place - 1) % cycle + 1)


def with_copies(
    docs: DataFrame,
    weights: Callable[[DataFrame], DataFrame] = cyclic_weights,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most_copies: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Every row of docs with its size, source_size, target and number of copies to take.

    weights turns one row per source (source, source_size) into the same with
    a weight above 0.  Null sources form one source.  Texts without words
    count as size 0 and are sampled like others.  Rows with equal key and text
    are interchangeable, so reruns give the same result.  Columns of docs
    named size, source_size, target or copies are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    size, mark = size_in_words(F.col(f"`{text}`")), F.xxhash64(f"`{key}`", f"`{text}`")
    named = F.coalesce(F.concat(F.lit("="), f"`{source}`"), F.lit(""))  # null as a name of its own
    step = F.coalesce(F.floor(F.log2(F.col("size") + 1) * BANDS), F.lit(0))
    # One half of the rows rises in size, the other falls: both ends of the order are small,
    # so the offset hardly moves the sum of the sizes taken.
    placed = (
        docs.select(*kept, size.alias("size"), mark.alias("_mark"), named.alias("_source"))
        .withColumn("_band", F.when(F.col("_mark") % 2 == 0, step - 1000).otherwise(1000 - step))
        .withColumn("_slice", F.pmod(F.shiftright("_mark", 1), F.lit(SLICES)))
    )
    chunk = ["_source", "_band", "_slice"]
    counts = placed.groupBy(*chunk).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words")).checkpoint()
    totals = counts.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    totals = totals.withColumn("source", F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30)))
    before = Window.partitionBy("_source").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*chunk, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    plan = starts.join(source_targets(weights(totals), most_copies).select("_source", "source_size", "target"), "_source")

    place = F.col("_before") + F.row_number().over(Window.partitionBy(*chunk).orderBy(F.when(F.col("_band") < 0, F.col("size")).otherwise(-F.col("size")), "_mark"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def laid(plan: DataFrame) -> DataFrame:
        return placed.join(plan, chunk).withColumn("_end", place * share).withColumn("_start", (place - 1) * share)

    def copies(offset: Column) -> Column:
        return F.least(F.floor(offset + F.col("_end")) - F.floor(offset + F.col("_start")), F.lit(most_copies)).cast("int")

    first = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1024)) / 1024
    offsets = [F.pmod(first + i / OFFSETS, F.lit(1.0)) for i in range(OFFSETS)]
    words = laid(plan).groupBy("_source").agg(F.first("target").alias("target"), *[F.sum(F.col("size") * copies(o)).alias(f"_{i}") for i, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("miss"), o.alias("offset")) for i, o in enumerate(offsets)]))
    chosen = words.select("_source", nearest["offset"].alias("_offset")).checkpoint()
    mixed = laid(plan.join(chosen, "_source")).withColumn("copies", copies(F.col("_offset")))
    return mixed.select(*kept, "size", "source_size", "target", "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of docs as often as with_copies says, in the columns of docs."""
    taken = with_copies(docs, **options).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select(*[f"`{c}`" for c in docs.columns])
