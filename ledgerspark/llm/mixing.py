"""Mix sources to target weights by systematic sampling of whole documents.

Every source has a target in words. A document's expected copies are its source's target
over its source's size. Within a source, running sums of these expected copies start at
one random offset; a document is emitted once for each whole number that its part of the
sum crosses. Documents run in order of size, so that what one gets too much a document of
much the same size gets too little, and the words taken miss the target by about one
document at most. One document of about the size of the miss is then taken once more or
once less.

Defined cases: a null source is a source of its own, last in order; a text without words
has size 0, counts as a document like any other and takes no words; rows that share an id
are sampled one by one; an empty table, or one without words, gives no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.plans.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
SPREAD = 256
STEPS_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    sizes: source and source_size. Weights go round the sources in order of name and share
    the whole size; no target exceeds most_repeats times its source, and what is over is
    shared again among the others by weight, until none is above.

    A source is capped exactly if its size over its weight is under the level at which the
    others' shares stand still, so one pass in the order of that ratio finds the cap line.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (turn + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_repeats))
    ratio = F.col("cap") / F.col("weight")
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    upto, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(after)
    shares = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("ratio", ratio).withColumn("level", level)
    line = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(Window.partitionBy())["level"]
    return shares.withColumn("line", line).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("line") * F.col("weight"), "cap")).alias("target")
    )


def sample_to_targets(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document: (key, source, size, source_size, target, copies) and the carried columns.

    carried: further columns that tell apart rows with one key. A source's documents are ranked in groups of similar size, each spread over many parts,
    so no source is ranked by one task. seed sets each source's offset; equal input gives equal output.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *carried)
    step = F.when(F.col("size") > 0, 1 + F.floor(F.log2("size") * STEPS_PER_DOUBLING)).otherwise(0).cast("int")
    part = F.pmod(F.xxhash64("id", "size", *carried), F.lit(SPREAD)).cast("int")
    sized = stored(rows.withColumn("step", step).withColumn("part", part), "sizes")

    parts = sized.groupBy("source", "step", "part").agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
    totals = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parts.select("source", "step", "part", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("before"))
    targets = source_targets(totals, weights, most_repeats)
    same_source = ranked["source"].eqNullSafe(targets["source"])
    plan = ranked.join(targets, same_source).drop(targets["source"])

    rank = F.row_number().over(Window.partitionBy("source", "step", "part").orderBy("size", "id", *carried)) - 1
    numbered = sized.withColumn("rank", rank)
    here = numbered["source"].eqNullSafe(plan["source"]) & (numbered["step"] == plan["step"]) & (numbered["part"] == plan["part"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(numbered["source"], F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("before") + F.col("rank")
    crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    placed = stored(
        numbered.join(plan, here).select("id", numbered["source"], "size", "source_size", "target", place.alias("place"), crossed.cast("long").alias("copies"), *carried),
        "places",
    )

    misses = placed.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("miss"))
    misses = misses.withColumnRenamed("source", "of")
    able = F.when(F.col("miss") > 0, F.col("copies") < F.least(F.lit(most_repeats), F.ceil(F.col("target") / F.col("source_size")) + 1)).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("miss") - F.col("size"))
    mended = placed.join(misses, placed["source"].eqNullSafe(misses["of"])).filter(able & (left < F.abs("miss")))
    change = mended.groupBy("of").agg(F.min(F.struct(left.alias("left"), "place", F.signum("miss").cast("long").alias("more"))).alias("change"))
    more = F.when(F.col("place") == F.col("change.place"), F.col("change.more")).otherwise(0)
    return placed.join(change, placed["source"].eqNullSafe(change["of"]), "left").select(
        F.col("id").alias(key), "source", "size", "source_size", "target", (F.col("copies") + more).alias("copies"), *carried
    )


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed documents with all their columns, each repeated as often as it is taken.

    Rows have a number of their own, so those that share an id or have none are taken one by one.
    """
    numbered = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")), "numbered")
    named = numbered.select("document.*", "_row")
    copies = sample_to_targets(named, key=key, carried=["_row"], **options).filter("copies > 0").select("_row", "copies")
    taken = numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("document.*")
