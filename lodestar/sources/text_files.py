"""Readers for exported text files: one file per segment, and CSV that may hold broken records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import shared_dir


def read_segment_files(spark: SparkSession, folder: str, value: str = "acoustic_data", key: str = "seg_id") -> DataFrame:
    """All lines of a folder's CSV files: ``key`` from the file's name, ``pos`` from 0 in the order of its lines, and ``value``.

    Each file has a header and a column of whole numbers. Names are percent-encoded where a segment's id has
    characters that file names can't hold. A large file may be read in parts by several tasks: lines are
    numbered within their part, and the parts' counts give each its start.
    """
    part = ["__file", "__start"]
    lines = spark.read.option("header", True).schema(f"{value} int").csv(f"{folder}/*.csv").select(
        F.col("_metadata.file_name").alias("__file"), F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__line"), value)
    placed = lines.withColumn("__at", F.row_number().over(Window.partitionBy(*part).orderBy("__line")) - 1)
    before = Window.partitionBy("__file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*part).agg(F.count("*").alias("__n")).select(
        *part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Spark gives file names in the form that a URI has, so that the name's own encoding is encoded once more.
    name = F.regexp_replace(decoded(F.col("__file")), r"\.csv$", "")
    return placed.join(starts, part).select(decoded(name).alias(key), (F.col("__first") + F.col("__at")).cast("int").alias("pos"), value)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    """Records of headerless CSV files in ``schema``, and ``rejected``, the raw text of those that don't fit it.

    A record doesn't fit if it has more or fewer fields, or if a number can't be read; its other columns are
    NULL then. Quoted fields keep commas, doubled quotes, line breaks and outer white space; empty text isn't
    NULL. Every record counts, repeated ones too. A file is read by one task, since a line break may
    belong to a field, so a large export should come in several files. Stored, since the reader only
    finds broken records where it needs all columns.
    """
    shared_dir(spark)
    fields = spark.createDataFrame([], schema).schema.fields
    read = (spark.read.schema(f"{schema}, rejected string").option("columnNameOfCorruptRecord", "rejected").option("mode", "PERMISSIVE")
            .option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"').option("encoding", encoding)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1)
            .csv(path).checkpoint())
    good = F.col("rejected").isNull()
    whole = [F.coalesce(f.name, F.lit("")) if f.dataType.simpleString() == "string" else F.col(f.name) for f in fields]
    return read.select(*[F.when(good, c).alias(f.name) for c, f in zip(whole, fields)],
                       F.regexp_replace("rejected", r"\r?\n$", "").alias("rejected"))
