"""Movie jobs: cell corrections, dates, text flags, nested lists, encodings,
imputation, the feature table and a boosted revenue model."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import md5_int
from lodestar.models.trees import fit_boosted
from lodestar.functions.nested import LIST_SCHEMAS, failed, parse_list, parsed_or_empty
from lodestar.operators.ordering import seeded_bucket
from lodestar.session import job_dir, path_exists, rename_path, run_dir, shared_dir
from lodestar.sources.sinks import fingerprint, upsert, write_keyed_csv
from lodestar.sources.tables import read_table, table_state

NUMERIC_FIELDS = ["budget", "revenue", "runtime", "popularity"]
TEXT_FIELDS = ["release_date", "status"]
PAST_BLOCK = 40_000  # movies that are compared with as many others by one task
PAST_STRIP = 64  # of them at a time
FIXED_COLUMNS = ["id", "budget", "revenue", "runtime", "popularity", "release_date", "status"]

# ---------------------------------------------------------------- corrections

APPLY_MOVIE_FIXES_SQL = """
WITH w AS (SELECT movie_id, field, arg_max(value, (fixed_at, fix_id)) AS value
           FROM movie_fixes WHERE value IS NOT NULL GROUP BY movie_id, field),
p AS (SELECT movie_id, """ + ", ".join(f"max(value) FILTER (WHERE field = '{f}') AS fix_{f}"
                                     for f in NUMERIC_FIELDS + TEXT_FIELDS) + """ FROM w GROUP BY movie_id)
SELECT m.id, """ + ", ".join(f"coalesce(TRY_CAST(p.fix_{f} AS DOUBLE), m.{f}) AS {f}" for f in NUMERIC_FIELDS) + """,
       coalesce(p.fix_release_date, m.release_date) AS release_date, coalesce(p.fix_status, m.status) AS status
FROM movies m LEFT JOIN p ON p.movie_id = m.id
"""


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """The latest non-NULL correction per (movie, field), ties by the larger fix id,
    one column per field. ``max_by`` aggregates partially before the shuffle, so
    a movie with many fixes is no hot spot."""
    win = fixes.filter(F.col("value").isNotNull()).groupBy("movie_id", "field").agg(
        F.max_by("value", F.struct("fixed_at", "fix_id")).alias("value"))
    return win.groupBy("movie_id").agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"fix_{f}")
                                         for f in NUMERIC_FIELDS + TEXT_FIELDS])


def corrected_movies(movies: DataFrame, fixes: DataFrame) -> DataFrame:
    """Movies with each corrected field overwritten (numbers only where the text
    parses as a number); fields and movies without fixes are unchanged. All
    other movie columns are kept."""
    p = winning_fixes(fixes)
    joined = movies.join(p, movies["id"] == p["movie_id"], "left").drop("movie_id")
    for f in NUMERIC_FIELDS:
        joined = joined.withColumn(f, F.coalesce(F.col(f"fix_{f}").try_cast("double"), F.col(f)))
    for f in TEXT_FIELDS:
        joined = joined.withColumn(f, F.coalesce(F.col(f"fix_{f}"), F.col(f)))
    return joined.drop(*[f"fix_{f}" for f in NUMERIC_FIELDS + TEXT_FIELDS])


def orphan_fixes(movies: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes naming a movie that is not in the table."""
    return fixes.join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")


def apply_movie_fixes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Overwrite single movie fields with their latest correction.

    The corrected rows are merged by id into a versioned table stored per input
    (applying the same fixes again yields the same table), and the number of
    fixes naming no movie is written to a report beside it. Returns the
    corrected rows of the movies that the input holds now; the stored table keeps earlier ones.
    """
    movies = read_table(spark, data_dir, "movies")
    fixes = read_table(spark, data_dir, "movie_fixes")
    corrected = corrected_movies(movies, fixes).select(*FIXED_COLUMNS)
    base = table_dir or f"{job_dir(spark, 'movies_corrected')}/fp={fingerprint({'input': data_dir})}"
    orphans = orphan_fixes(movies, fixes).count()
    spark.createDataFrame([(orphans,)], "orphan_fixes bigint").write.mode("errorifexists").parquet(
        f"{run_dir(spark, 'movie_fix_reports')}")
    merged = upsert(spark, corrected, f"{base}/table", ["id"])
    return merged.join(movies.select("id"), "id", "left_semi")


# ---------------------------------------------------------------- dates and text

MOVIE_DATES_SQL = """
WITH p AS (SELECT id, regexp_extract(release_date, '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 1) AS m,
                  regexp_extract(release_date, '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 2) AS d,
                  regexp_extract(release_date, '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 3) AS y FROM movies),
q AS (SELECT id, CASE WHEN y = '' THEN NULL
                      ELSE try_strptime((CASE WHEN CAST(y AS INTEGER) < 19 THEN 2000 ELSE 1900 END + CAST(y AS INTEGER))
                                        || '-' || m || '-' || d, '%Y-%m-%d') END AS t FROM p)
SELECT id, CAST(coalesce(t, DATE '1990-01-01') AS DATE) AS release, t IS NULL AS missing_date,
       CAST(isodow(coalesce(t, DATE '1990-01-01')) - 1 AS INTEGER) AS weekday,
       CAST(month(coalesce(t, DATE '1990-01-01')) AS INTEGER) AS month,
       CAST(year(coalesce(t, DATE '1990-01-01')) AS INTEGER) AS year
FROM q
"""


def release_date(text: F.Column, pivot: int = 19) -> F.Column:
    """m/d/yy as a date: a two-digit year below ``pivot`` is 20yy, else 19yy; NULL if it does not parse."""
    pattern = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$"
    m, d, y = (F.regexp_extract(text, pattern, i) for i in (1, 2, 3))
    yy = y.try_cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(y != "", F.try_to_date(F.concat_ws("-", year.cast("string"), m, d), "yyyy-M-d"))


def date_features(df: DataFrame, col: str = "release_date") -> DataFrame:
    parsed = release_date(F.col(col))
    release = F.coalesce(parsed, F.lit("1990-01-01").cast("date"))
    return (df.withColumn("release", release).withColumn("missing_date", parsed.isNull())
            .withColumn("weekday", F.weekday("release").cast("int"))
            .withColumn("month", F.month("release").cast("int")).withColumn("year", F.year("release").cast("int")))


def movie_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date with a century pivot, a missing flag, weekday (Monday 0), month and year."""
    return date_features(read_table(spark, data_dir, "movies")).select(
        "id", "release", "missing_date", "weekday", "month", "year")


_STRIP = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

MOVIE_TEXT_FLAGS_SQL = """
SELECT id, CAST(coalesce(length(title), 0) AS INTEGER) AS title_len,
       CAST(coalesce(length(tagline), 0) AS INTEGER) AS tagline_len,
       CAST(coalesce(length(overview), 0) AS INTEGER) AS overview_len,
       homepage IS NOT NULL AS has_homepage, tagline IS NOT NULL AS has_tagline,
       coalesce(regexp_matches(belongs_to_collection, '^\\s*\\[\\s*\\{'), false) AS has_collection,
       regexp_replace(title, '""" + _STRIP + """', '', 'g') IS DISTINCT FROM original_title AS title_changed,
       coalesce(status = 'Released', false) AS released
FROM movies
"""


def movie_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lengths and presence flags of a movie's text fields."""
    m = read_table(spark, data_dir, "movies")
    coll = parsed_or_empty(parse_list(F.col("belongs_to_collection"), "belongs_to_collection"), "belongs_to_collection")
    trimmed = F.regexp_replace("title", _STRIP, "")
    return m.select(
        "id", *[F.coalesce(F.length(c), F.lit(0)).cast("int").alias(f"{c}_len") for c in ("title", "tagline", "overview")],
        F.col("homepage").isNotNull().alias("has_homepage"), F.col("tagline").isNotNull().alias("has_tagline"),
        (F.size(coll) > 0).alias("has_collection"),
        (~trimmed.eqNullSafe(F.col("original_title"))).alias("title_changed"),
        F.coalesce(F.col("status") == "Released", F.lit(False)).alias("released"))


# ---------------------------------------------------------------- nested lists

def parsed_lists(movies: DataFrame) -> DataFrame:
    """Every list column parsed (NULL or unparsable is an empty list), with the
    number of columns of the row that failed to parse."""
    raw = {c: F.col(c) for c in LIST_SCHEMAS}
    parsed = {c: parse_list(raw[c], c) for c in LIST_SCHEMAS}
    errors = sum(failed(raw[c], parsed[c]) for c in LIST_SCHEMAS)
    keep = [c for c in movies.columns if c not in LIST_SCHEMAS]
    return movies.select(*keep, *[parsed_or_empty(parsed[c], c).alias(c) for c in LIST_SCHEMAS],
                         errors.cast("int").alias("parse_errors"))


def _gender_count(col: str, g: int) -> F.Column:
    return F.size(F.filter(F.col(col), lambda x: x["gender"] == g)).cast("int")


def movie_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lists from the Python-literal columns, list sizes and gender counts."""
    p = parsed_lists(read_table(spark, data_dir, "movies"))
    return p.select(
        "id", F.transform("genres", lambda x: x["name"]).alias("genre_names"),
        F.transform("keywords", lambda x: x["name"]).alias("keyword_names"),
        F.transform("production_countries", lambda x: x["iso_3166_1"]).alias("country_codes"),
        *[F.size(c).cast("int").alias(n) for c, n in (("genres", "n_genres"), ("keywords", "n_keywords"),
                                                      ("cast", "n_cast"), ("crew", "n_crew"),
                                                      ("production_companies", "n_companies"))],
        *[_gender_count("cast", g).alias(f"cast_g{g}") for g in range(3)],
        *[_gender_count("crew", g).alias(f"crew_g{g}") for g in range(3)],
        "parse_errors")


COUNTED_LISTS = ["genres", "keywords", "production_companies", "production_countries", "spoken_languages",
                 "cast", "crew"]


def nested_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies, and how many list items, carry each name in each list column."""
    p = parsed_lists(read_table(spark, data_dir, "movies"))
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.transform(c, lambda x: x["name"]).alias("names"))
                      for c in COUNTED_LISTS])
    per_col = p.select("id", F.explode(items).alias("c")).select("id", "c.column", F.explode("c.names").alias("name"))
    return per_col.filter(F.col("name").isNotNull()).groupBy("column", "name").agg(
        F.count_distinct("id").alias("movies"), F.count(F.lit(1)).alias("items"))


SPREAD_GENRES_SQL = """
WITH g AS (SELECT id, list_sort(list_transform(regexp_extract_all(genres, '''id'':\\s*(\\d+)', 1),
                                               lambda v: CAST(v AS BIGINT))) AS ids FROM movies)
SELECT id, ids[1] AS genre_1, ids[2] AS genre_2, ids[3] AS genre_3, ids[4] AS genre_4, ids[5] AS genre_5 FROM g
"""


def spread_genres(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Each movie's genre ids, sorted with duplicates kept, spread over numbered columns."""
    p = parsed_lists(read_table(spark, data_dir, "movies"))
    ids = F.array_sort(F.transform("genres", lambda x: x["id"]))
    return p.select("id", *[F.get(ids, i).alias(f"genre_{i + 1}") for i in range(width)])


def training_movie(col: str = "id") -> F.Column:
    return F.col(col) % 5 != 0


def multi_hot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 genre and spoken-language vectors over the training movies' vocabulary.

    The vocabulary (distinct names or codes, sorted) is a model fitted on the
    training rows; it is small by nature (a category list), so it is taken to
    the driver once and applied as a literal array.
    """
    p = parsed_lists(read_table(spark, data_dir, "movies"))
    p = p.withColumn("gn", F.transform("genres", lambda x: x["name"])) \
        .withColumn("ln", F.transform("spoken_languages", lambda x: x["iso_639_1"]))
    train = p.filter(training_movie())
    gv = sorted(r[0] for r in train.select(F.explode("gn")).distinct().collect() if r[0] is not None)
    lv = sorted(r[0] for r in train.select(F.explode("ln")).distinct().collect() if r[0] is not None)

    def hot(col: str, vocab: list[str]) -> F.Column:
        return F.transform(F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>"),
                           lambda v: F.array_contains(F.col(col), v).cast("int"))
    return p.select("id", hot("gn", gv).alias("genres_hot"), hot("ln", lv).alias("languages_hot"))


# ---------------------------------------------------------------- encodings and imputation

def dense_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """0-based rank of each value among the column's distinct non-NULL values (code-point order)."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    codes = values.withColumn(out, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    return df.join(codes, col, "left")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted integer codes for language and status, and a stable hashed id of the first collection."""
    p = parsed_lists(read_table(spark, data_dir, "movies"))
    p = dense_codes(p, "original_language", "language_code")
    p = dense_codes(p, "status", "status_code")
    first = F.get(F.col("belongs_to_collection"), 0)["name"]
    h = F.when(first.isNotNull(), F.pmod(md5_int(first), F.lit(100_000_000)))
    return p.select("id", "language_code", "status_code", h.cast("bigint").alias("collection_hash"))


IMPUTE_MOVIE_NUMBERS_SQL = """
WITH med AS (SELECT quantile_cont(budget, 0.5) FILTER (WHERE budget > 0) AS mb,
                    quantile_cont(runtime, 0.5) FILTER (WHERE runtime > 0) AS mr FROM movies)
SELECT id, CASE WHEN budget IS NULL OR budget = 0 THEN mb ELSE budget END AS budget,
       CASE WHEN runtime IS NULL OR runtime = 0 THEN mr ELSE runtime END AS runtime,
       CASE WHEN title IS NULL OR regexp_replace(title, '""" + _STRIP + """', '', 'g') = '' THEN original_title
            ELSE title END AS title,
       ln(1 + revenue) AS log_revenue
FROM movies, med
"""


def impute_numbers(movies: DataFrame) -> DataFrame:
    """Unknown (0 or NULL) budgets and runtimes become the exact median of the
    known ones; blank titles become the original title; log revenue is added."""
    med = movies.agg(F.percentile(F.when(F.col("budget") > 0, F.col("budget")), 0.5).alias("mb"),
                     F.percentile(F.when(F.col("runtime") > 0, F.col("runtime")), 0.5).alias("mr")).first()
    blank = F.col("title").isNull() | (F.regexp_replace("title", _STRIP, "") == "")
    return (movies
            .withColumn("budget", F.when(F.col("budget").isNull() | (F.col("budget") == 0), F.lit(med["mb"]))
                        .otherwise(F.col("budget")))
            .withColumn("runtime", F.when(F.col("runtime").isNull() | (F.col("runtime") == 0), F.lit(med["mr"]))
                        .otherwise(F.col("runtime")))
            .withColumn("title", F.when(blank, F.col("original_title")).otherwise(F.col("title")))
            .withColumn("log_revenue", F.log1p("revenue")))


def impute_movie_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed budget and runtime, title fallback and log revenue per movie."""
    return impute_numbers(read_table(spark, data_dir, "movies")).select(
        "id", "budget", "runtime", "title", "log_revenue")


# ---------------------------------------------------------------- feature table and model

FEATURES = ["log_budget", "popularity", "runtime", "year", "month", "weekday", "missing_date",
            "n_genres", "n_keywords", "n_cast", "n_crew", "n_companies", "n_countries", "n_languages",
            "has_homepage", "has_tagline", "has_collection", "released", "language_code", "title_len",
            "overview_len", "cast_g1", "cast_g2", "budget_known"]


def movie_features(movies: DataFrame, fixes: DataFrame) -> DataFrame:
    """Corrected, flattened, imputed and encoded movie columns, ready for a revenue model."""
    fixed = corrected_movies(movies, fixes)
    known = (F.col("budget").isNotNull() & (F.col("budget") > 0)).cast("int")
    fixed = fixed.withColumn("budget_known", known)
    dated = date_features(fixed)
    imputed = impute_numbers(dated)
    lists = parsed_lists(imputed)
    coded = dense_codes(lists, "original_language", "language_code")
    return coded.select(
        "id", "revenue", "log_revenue", F.log1p("budget").alias("log_budget"), "popularity", "runtime", "year",
        "month", "weekday", F.col("missing_date").cast("int").alias("missing_date"),
        *[F.size(c).cast("int").alias(n) for c, n in (("genres", "n_genres"), ("keywords", "n_keywords"),
                                                      ("cast", "n_cast"), ("crew", "n_crew"),
                                                      ("production_companies", "n_companies"),
                                                      ("production_countries", "n_countries"),
                                                      ("spoken_languages", "n_languages"))],
        F.col("homepage").isNotNull().cast("int").alias("has_homepage"),
        F.col("tagline").isNotNull().cast("int").alias("has_tagline"),
        (F.size("belongs_to_collection") > 0).cast("int").alias("has_collection"),
        F.coalesce((F.col("status") == "Released").cast("int"), F.lit(0)).alias("released"),
        F.coalesce("language_code", F.lit(-1)).alias("language_code"),
        F.coalesce(F.length("title"), F.lit(0)).alias("title_len"),
        F.coalesce(F.length("overview"), F.lit(0)).alias("overview_len"),
        _gender_count("cast", 1).alias("cast_g1"), _gender_count("cast", 2).alias("cast_g2"),
        "budget_known", "parse_errors")


def movie_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie feature table from the raw movies and their corrections."""
    return movie_features(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "movie_fixes"))


def movie_revenue_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        out_path: str | None = None, seed: int = 5) -> DataFrame:
    """Boosted trees on log revenue with validation stopping; predicts held-out movies.

    Movies with id divisible by 5 are held out; a seeded fifth of the rest is
    the validation set that stops boosting after 50 rounds without gain. The fitted pipeline is stored per
    input and settings and reused when present. Predictions (revenue =
    exp(prediction) - 1, at least 0) are written as a keyed CSV with a header.
    """
    shared_dir(spark)
    # stored once: fitting and scoring would each parse all list texts again
    feats = movie_feature_table(spark, data_dir).withColumn("label", F.col("log_revenue")).checkpoint()
    train = feats.filter(training_movie()).withColumn("is_valid", seeded_bucket(seed, 100, "id") < 20)
    test = feats.filter(~training_movie())
    inputs = [table_state(spark, data_dir, t) for t in ("movies", "movie_fixes")]
    params = {"input": inputs, "features": FEATURES, "model": "gbt-v2", "seed": seed}
    path = f"{model_dir or job_dir(spark, 'movie_revenue_models')}/fp={fingerprint(params)}"
    if path_exists(spark, path):
        model = PipelineModel.load(path)
    else:
        model, _ = fit_boosted(train, FEATURES, "label", "is_valid", loss="squared", patience=50,
                               maxDepth=1, stepSize=0.05, minInstancesPerNode=3, seed=seed)
        staging = f"{path}-staging-{uuid.uuid4().hex}"
        model.save(staging)
        rename_path(spark, staging, path)
    scored = model.transform(test).select(
        "id", "revenue", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("prediction")).checkpoint()
    write_keyed_csv(scored, out_path or run_dir(spark, "movie_revenue_predictions"))
    return scored


# ---------------------------------------------------------------- people

def cast_and_crew(movies: DataFrame) -> DataFrame:
    """``id``, ``released``, ``revenue`` and ``people``, the distinct ids in a movie's cast and crew."""
    ids = F.concat(*[F.transform(c, lambda x: x["id"].cast("long")) for c in ("cast", "crew")])
    return parsed_lists(movies).select(
        "id", release_date(F.col("release_date")).alias("released"), "revenue",
        F.array_distinct(F.filter(ids, lambda i: i.isNotNull())).alias("people"))


def past_in_block(movies: pd.DataFrame) -> pd.DataFrame:
    """For the movies of one block, their past movies in another: how many, and what they earned in all and at most.

    Pairs exist only for a few movies at a time, as marks in a table of movies by past movies.
    """
    now, past = movies[~movies["is_past"]], movies[movies["is_past"]]
    if now.empty or past.empty:
        return pd.DataFrame({"id": [], "n": [], "total": [], "best": []})
    people = np.concatenate(past["people"].to_list())
    column = np.repeat(np.arange(len(past)), past["people"].map(len))
    order = np.argsort(people, kind="stable")
    people, column = people[order], column[order]
    day, earned, out = past["day"].to_numpy(), past["revenue"].to_numpy(), []
    for at in range(0, len(now), PAST_STRIP):
        strip = now.iloc[at:at + PAST_STRIP]
        shared = np.zeros((len(strip), len(past)), bool)
        for row, own in zip(shared, strip["people"]):
            for a, b in zip(np.searchsorted(people, own), np.searchsorted(people, own, "right")):
                row[column[a:b]] = True
        shared &= day < strip["day"].to_numpy()[:, None]
        found = [earned[row] for row in shared]
        out += [(i, len(e), e.sum(), e.max()) for i, e in zip(strip["id"], found) if len(e)]
    return pd.DataFrame(out, columns=["id", "n", "total", "best"])


def people_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did the earlier movies of each movie's cast and crew earn? A revenue feature that never looks ahead.

    Returns ``people``, ``known_people`` (those with an earlier movie), ``past_movies`` (released strictly before and
    sharing a person, each counted once) and their mean and largest revenue, NULL without any. A movie without a readable date has
    no past and is nobody's. Comparisons grow with the pairs of movies that a person links, but what is shuffled doesn't.
    """
    movies = cast_and_crew(read_table(spark, data_dir, "movies"))
    roles = movies.where("released is not null").select("id", "released", F.explode("people").alias("person"))
    debut = roles.groupBy("person").agg(F.min("released").alias("debut"))
    known = roles.join(debut, "person").where("debut < released").groupBy("id").agg(F.count("*").alias("known_people"))
    # Every two blocks of movies meet in one group: a movie travels once for each block, and pairs of movies never.
    dated = movies.where("released is not null and size(people) > 0").select(
        "id", F.unix_date("released").alias("day"), "revenue", "people")
    blocks = dated.count() // PAST_BLOCK + 1
    own, each = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = dated.select("*", F.lit(False).alias("is_past"), own.alias("block"), each.alias("past_block")).union(
        dated.select("*", F.lit(True).alias("is_past"), each.alias("block"), own.alias("past_block")))
    past = (placed.groupBy("block", "past_block").applyInPandas(past_in_block, "id long, n long, total double, best double")
            .groupBy("id").agg(F.sum("n").alias("past_movies"), (F.sum("total") / F.sum("n")).alias("past_revenue"),
                               F.max("best").alias("best_revenue")))
    return movies.join(known, "id", "left").join(past, "id", "left").select(
        "id", F.size("people").cast("long").alias("people"), F.coalesce("known_people", F.lit(0)).cast("long").alias("known_people"),
        F.coalesce("past_movies", F.lit(0)).cast("long").alias("past_movies"), "past_revenue", "best_revenue")
