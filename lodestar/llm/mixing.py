"""Mix sources to target weights along a curriculum.

Every source gets a target in words and a weight that changes over the training
run. The integral of its weight says how many of its words are due by any point
of the run; inverted, it gives each document the position at which its words are
due. Everything is a DataFrame expression. Running totals are taken in
blocks of documents, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.words import WORD

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
BUDGET = 1.5  # words of the mix, as a share of all words
MAX_REPEATS = 2
BLOCK_ROWS = 2_000

# How much a source's weight grows (or shrinks, below 0) over the run, as a share
# of its mean, by weight: heavy sources come late, light ones early.
SLOPES = {3: 0.5, 1: -0.5, 2: 0.0}


def source_targets(sizes: DataFrame) -> DataFrame:
    """Weight and target of each source, from its ``source`` and ``source_size``.

    Targets share the budget by weight. A source stops at MAX_REPEATS times its
    size, and the others share the rest by weight. In order of size per weight, the
    sources that stop come first; the level is what one unit of weight gets
    once all earlier sources have stopped, at the first source that it doesn't
    fill. This table has one row a source.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                          % len(WEIGHTS) + 1)
    fill = Window.orderBy("__ratio", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((BUDGET * F.sum("source_size").over(whole) - F.coalesce(F.sum("__most").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight).withColumn("__most", MAX_REPEATS * F.col("source_size"))
            .withColumn("__ratio", F.col("__most") / F.col("weight")).withColumn("__level", level)
            .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(whole))
            .select("source", "source_size", "weight",
                    F.least(F.col("__most").cast("double"), F.col("weight") * F.col("__level")).alias("target")))


def due_position(share: Column, slope: Column) -> Column:
    """The point of the run, 0 to 1, by which ``share`` of a source's words are due.

    The weight is linear, so the words due by point t are t + slope * (t*t - t).
    """
    rise = 1 - slope
    return F.when(slope == 0, share).otherwise(
        (F.sqrt(rise * rise + 4 * slope * share) - rise) / (2 * slope))


def plan_mix(documents: DataFrame, blocks: int) -> DataFrame:
    """All columns of ``documents`` with what the mix takes of each.

    ``size`` counts words (0 for null texts), ``positions`` has one point of the
    run for every time the document is taken: none, one or two. A source's
    documents are taken in a fixed pseudo-random order until its target is
    met as closely as whole documents allow, then again from the start.
    Rows with equal keys are separate documents. Null is a source of its own.
    Columns named like the added ones are replaced.
    """
    added = ["size", "source_size", "target", "positions"]
    sized = (documents.drop(*added)
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("__order", F.xxhash64("doc_id"))
             .withColumn("__block", F.pmod("__order", F.lit(blocks)))
             .withColumn("__source", F.struct(F.col("source").isNull().alias("none"),
                                              F.coalesce("source", F.lit("")).alias("name"))))
    sums = sized.groupBy("source", "__source", "__block").agg(F.sum("size").alias("__sum"))
    offsets = sums.withColumn("__before", F.sum("__sum").over(
        Window.partitionBy("__source").orderBy("__block")) - F.col("__sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("__sum").alias("source_size")))
    targets = targets.select(F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit(""))
                                      .alias("name")).alias("__source"), "source_size", F.col("weight").alias("__weight"), "target")
    plan = offsets.join(targets, "__source").select("__source", "__block", "__before", "source_size", "__weight", "target")
    within = Window.partitionBy("__source", "__block").orderBy("__order", "doc_id", "size")
    middle = F.col("__before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    slope = F.element_at(F.create_map(*(F.lit(v) for kv in SLOPES.items() for v in kv)), F.col("__weight"))
    due = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
                      lambda k: k * F.col("source_size") + F.col("__middle"))
    return (sized.join(plan, ["__source", "__block"]).withColumn("__middle", middle)
            .withColumn("positions", F.when(F.col("size") > 0, F.transform(
                F.filter(due, lambda at: at <= F.col("target")),
                lambda at: due_position(at / F.col("target"), slope))).otherwise(F.array().cast("array<double>")))
            .select(*documents.drop(*added).columns, *added))


def mix_documents(documents: DataFrame, blocks: int) -> DataFrame:
    """The training mix: every document as often as it is taken, in order of ``position``."""
    rows = plan_mix(documents.drop("position"), blocks)
    return (rows.select("*", F.explode("positions").alias("position")).orderBy("position", "doc_id")
            .drop("size", "source_size", "target", "positions"))


def block_count(documents: DataFrame) -> int:
    """Blocks of about BLOCK_ROWS documents for the running totals."""
    return documents.count() // BLOCK_ROWS + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document does the training mix take, and when is it first due?"""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_mix(documents.select("doc_id", "source", "text"), block_count(documents))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.size("positions") * F.col("size")).cast("long").alias("taken"),
                       F.get("positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")
