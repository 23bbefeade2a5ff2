"""Mixes the documents of several sources to target weights.

The mix is balanced by entropy: of all document rates that give each source its
target of words and stay under the limit of repeats, it takes those nearest to the
documents' prior rates in relative entropy. They are ``prior * exp(tilt * size)`` with
one tilt per source: a source that must shrink gives up its longest documents first,
one that must grow repeats them first. The tilts solve the convex dual problem; Newton
steps find them from sums over all documents. Rates then become whole numbers of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.llm.blocks import sent_if_small
from civicledger.session import cut_lineage
from civicledger.sources.tables import table_path

#: Sources in code-point order weigh so much, again and again.
WEIGHTS = (5, 2, 1)
#: How often the mix may hold a document.
MOST_COPIES = 3
#: Steps between two whole numbers in which rounding moves to meet a source's target.
STEPS = 4096
#: Passes that then bring the words taken of each source nearer to its target.
REPAIRS = 4
#: How near the words that a source's rates give come to its target, as a share of it.
EXACT = 1e-7


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources share the total by weight, none above ``most`` times its own size; what
    is above goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    shares = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                         .withColumn("weight", weight.cast("double")))
    total, level, full = shares.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        above = most * F.col("source_size") <= level * F.col("weight")
        capped, open_weight, count = shares.agg(
            F.coalesce(F.sum(F.when(above, most * F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if count == full or not open_weight:
            break
        level, full = (total - capped) / open_weight, count
    return shares.select("source", "source_size", F.least(
        most * F.col("source_size").cast("double"), F.lit(float(level)) * F.col("weight")).alias("target"))


def document_rate(most: int) -> Column:
    """How often the mix should hold a document of ``size`` and ``prior`` in a source of ``tilt``."""
    return F.least(F.lit(float(most)), F.col("prior") * F.exp(F.least(F.lit(700.0), F.col("tilt") * F.col("size"))))


def source_tilts(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's documents give its target of words.

    ``sizes`` has ``source``, ``size`` and ``prior``. Each pass sums the words taken over all
    documents and takes a Newton step for their logarithm. A step that leaves the bounds
    known so far goes to their middle instead, so the search always ends. Sources that need
    every document at the limit get the upper bound.
    """
    cells = cut_lineage(sizes.filter("size > 0 AND prior > 0").groupBy(F.col("source").alias("of"), "size", "prior")
                        .agg((F.count("*") * F.col("size")).alias("words")))
    same = F.col("of").eqNullSafe(F.col("source"))
    bounds = cells.groupBy("of").agg(F.sum("words").alias("all"), F.sum(F.col("words") * F.col("prior")).alias("given"),
                                     F.min("prior").alias("least"))
    low, high = F.least(F.lit(0.0), F.log(F.col("target") / F.col("given"))), F.log(most / F.col("least")) + 1e-6
    full = F.col("target") >= most * F.col("all") * (1 - EXACT)
    state = cut_lineage(targets.join(bounds, same, "left").select(
        "source", "source_size", "target", F.coalesce(low, F.lit(-700.0)).alias("low"), F.coalesce(high, F.lit(0.0)).alias("high"),
        F.when(full, high).when(F.col("target") > 0, 0.0).otherwise(-700.0).alias("tilt"),
        F.coalesce(~full & (F.col("target") > 0), F.lit(False)).alias("open")))
    while not state.filter("open").isEmpty():
        rate = document_rate(most)
        sums = (cells.join(state.filter("open").select("source", "tilt"), same).groupBy("of").agg(
            F.sum(F.col("words") * rate).alias("taken"),
            F.sum(F.when(rate < most * (1 - 1e-12), F.col("words") * F.col("size") * rate)).alias("slope")))
        short = F.col("taken") < F.col("target")
        met = F.abs(F.col("taken") - F.col("target")) <= EXACT * F.col("target")
        stepped = (state.join(sums, same, "left")
                   .withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low")))
                   .withColumn("high", F.when(~short, F.col("tilt")).otherwise(F.col("high")))
                   .withColumn("step", F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope"))
                   .withColumn("next", F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                               .otherwise((F.col("low") + F.col("high")) / 2)))
        # Bounds that no number lies between are as near as doubles come.
        done = met | (F.col("next") <= F.col("low")) | (F.col("next") >= F.col("high"))
        state = cut_lineage(stepped.select(
            "source", "source_size", "target", "low", "high",
            F.when(F.col("open") & ~done, F.col("next")).otherwise(F.col("tilt")).alias("tilt"),
            (F.col("open") & ~done).alias("open")))
    return state.select("source", "source_size", "target", "tilt")


def mix(documents: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, prior: str | None = None) -> DataFrame:
    """Every document as a struct ``row``, with its ``size`` in words, its source's
    ``source_size`` and ``target``, and its ``copies`` in the mix (0 to ``most``).

    A null text has no words; a null source is a source. Documents without words
    keep their prior rate. ``prior`` may name a column of prior rates, which are 1 without it.
    Which documents are rounded up depends on their IDs alone, so reruns agree; rows
    that share an ID are treated alike.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("of"), words.alias("size"),
                            (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior"))
    sizes = cut_lineage(rows.select("doc_id", F.col("of").alias("source"), "size", "prior"))
    tilts = sent_if_small(source_tilts(sizes, source_targets(sizes, weights, most), most))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 14) / float(1 << 50)
    rounded = F.floor(F.col("exact"))
    change = F.when(F.col("missing") > 0, 1).otherwise(-1)
    # The steps by which rounding has to move before a document gets one copy more, or one less.
    step = F.floor(STEPS * F.when(F.col("missing") > 0, rounded + 1 - F.col("exact")).otherwise(F.col("exact") - rounded))
    can_change = (rounded + change).between(0, most)

    def rated(df: DataFrame, table: DataFrame) -> DataFrame:
        return (df.join(table, F.col("of").eqNullSafe(F.col("source"))).drop("source")
                .withColumn("exact", F.coalesce(document_rate(most) + draw, F.lit(0.0))))

    drawn = cut_lineage(rated(sizes.filter("size > 0").withColumnRenamed("source", "of"), tilts)
                        .groupBy("of").agg((F.max("target") - F.sum(rounded * F.col("size"))).alias("missing")))
    shifts = tilts.join(drawn, F.col("of").eqNullSafe(F.col("source")), "left").drop("of")
    steps = (rated(sizes.filter("size > 0").withColumnRenamed("source", "of"), sent_if_small(shifts)).filter(can_change)
             .groupBy("of", "missing", step.alias("step")).agg(F.sum("size").alias("words"))
             .withColumn("words", F.sum("words").over(Window.partitionBy("of").orderBy("step")))
             .filter(F.col("words") <= F.abs("missing")).groupBy("of").agg((F.max("step") + 1).alias("reach")))
    shifts = sent_if_small(cut_lineage(shifts.join(steps, F.col("of").eqNullSafe(F.col("source")), "left").drop("of")))

    def copied(df: DataFrame) -> DataFrame:
        moved = F.when(can_change & (step < F.col("reach")) & (F.col("size") > 0), change).otherwise(0)
        return (rated(df, shifts).withColumn("copies", (rounded + moved).cast("int"))
                .drop("tilt", "exact", "missing", "reach"))

    counted = cut_lineage(copied(sizes.withColumnRenamed("source", "of")).filter("size > 0"))
    missing = cut_lineage(counted.groupBy("of").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")))
    fixes = None
    for _ in range(REPAIRS):
        left = missing.withColumnRenamed("of", "source")
        free = counted.filter("doc_id IS NOT NULL")
        if fixes is not None:
            free = free.join(sent_if_small(fixes.select("doc_id")), "doc_id", "left_anti")
        after = F.abs(F.col("missing") - change * F.col("size"))
        best = (free.join(sent_if_small(left), F.col("of").eqNullSafe(F.col("source")))
                .filter((after < F.abs("missing")) & (F.col("copies") + change).between(0, most))
                .groupBy("of").agg(F.min(F.struct(after.alias("after"), "doc_id", "size", change.alias("change"))).alias("best"))
                .select("of", "best.*"))
        best = cut_lineage(best)
        fixes = best.select("doc_id", "change") if fixes is None else fixes.union(best.select("doc_id", "change"))
        missing = cut_lineage(left.join(best, F.col("of").eqNullSafe(F.col("source")), "left").select(
            F.col("source").alias("of"),
            (F.col("missing") - F.coalesce(F.col("change") * F.col("size"), F.lit(0))).alias("missing")))
    return (copied(rows).join(sent_if_small(fixes), "doc_id", "left")
            .select("row", "size", "source_size", "target",
                    (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    return mix(documents).select("row.doc_id", "size", "source_size", "target",
                                 (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_targets(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    return (mix(documents).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
