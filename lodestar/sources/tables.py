"""Typed readers for the raw input tables.

Every table is read with a fixed schema, so a file whose types drift fails
loudly instead of being re-inferred, and Parquet reads only the columns and
row groups a plan actually needs (column pruning and filter pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "lab_signal": "run_id bigint, pos bigint, acoustic_data smallint, time_to_failure float",
    "segment_samples": "seg_id string, pos int, acoustic_data smallint, landed_at timestamp_ntz",
    "daily_quotes": ("symbol string, quote_date string, price double, open double, high double, "
                     "low double, volume string, change_pct string"),
    "movies": ("id bigint, belongs_to_collection string, budget double, genres string, homepage string, "
               "original_language string, original_title string, overview string, popularity double, "
               "production_companies string, production_countries string, release_date string, "
               "runtime double, spoken_languages string, status string, tagline string, title string, "
               "keywords string, cast string, crew string, revenue double"),
    "movie_fixes": "fix_id bigint, movie_id bigint, field string, value string, fixed_at timestamp_ntz",
    "short_messages": ("polarity int, msg_id bigint, posted string, query string, user_name string, "
                       "text string"),
    "cell_samples": ("sample_id bigint, clump_thickness int, unif_cell_size int, unif_cell_shape int, "
                     "marg_adhesion int, single_epith_cell_size int, bare_nuclei string, bland_chrom int, "
                     "norm_nucleoli int, mitoses int, class int"),
    "episode_steps": ("episode_id bigint, step int, observation array<double>, action int, "
                      "reward double"),
    "series_responses": ("response_id bigint, fetched_at timestamp_ntz, status string, "
                         "results struct<series: array<struct<seriesID: string, data: array<struct<"
                         "year: string, period: string, periodName: string, value: string, "
                         "footnotes: string>>>>>"),
    "lemmas": "word string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, data_dir: str, name: str) -> dict:
    """What identifies the present contents of an input table: its path, and the number,
    bytes and hashed names, sizes and modification times of its files. Only the
    files' listing is read."""
    path = table_path(data_dir, name)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.count("path").alias("files"), F.sum("length").alias("bytes"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return {"path": path, **state.asDict()}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
