"""Movie jobs against DuckDB statements, a Python-literal brute-force parse, and the model's quality bar."""

from __future__ import annotations

import ast

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match
from lodestar.plans import movies as mv
from lodestar.sources.tables import SCHEMAS


@pytest.mark.parametrize("job,sql,key", [
    (mv.apply_movie_fixes, mv.APPLY_MOVIE_FIXES_SQL, ["id"]),
    (mv.movie_dates, mv.MOVIE_DATES_SQL, ["id"]),
    (mv.movie_text_flags, mv.MOVIE_TEXT_FLAGS_SQL, ["id"]),
    (mv.spread_genres, mv.SPREAD_GENRES_SQL, ["id"]),
    (mv.impute_movie_numbers, mv.IMPUTE_MOVIE_NUMBERS_SQL, ["id"]),
])
def test_movie_jobs_match_sql(spark, odd, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key, min_rows=10)


def _literal(text):
    if text is None:
        return [], 0
    try:
        return ast.literal_eval(text), 0
    except (ValueError, SyntaxError):
        return [], 1


def test_nested_lists_against_literal_eval(spark, odd):
    raw = mv.read_table(spark, odd, "movies").toPandas().set_index("id")
    got = mv.movie_nested_lists(spark, odd).toPandas().set_index("id")
    for mid, r in raw.iterrows():
        g = got.loc[mid]
        genres, e1 = _literal(r.genres)
        cast, _ = _literal(r["cast"])
        crew, _ = _literal(r.crew)
        assert list(g.genre_names) == [x["name"] for x in genres]
        assert g.n_cast == len(cast) and g.n_crew == len(crew)
        assert [g.cast_g0, g.cast_g1, g.cast_g2] == [sum(1 for x in cast if x.get("gender") == k) for k in range(3)]
        errs = sum(_literal(r[c])[1] for c in mv.LIST_SCHEMAS)
        assert g.parse_errors == errs


def test_value_counts_and_multi_hot(spark, odd):
    raw = mv.read_table(spark, odd, "movies").toPandas()
    counts = {(r["column"], r["name"]): (r["movies"], r["items"])
              for r in mv.nested_value_counts(spark, odd).collect()}
    want = {}
    for _, r in raw.iterrows():
        for c in mv.COUNTED_LISTS:
            names = [x.get("name") for x in _literal(r[c])[0]]
            for n in set(names):
                m, i = want.get((c, n), (0, 0))
                want[(c, n)] = (m + 1, i + names.count(n))
    assert counts == want
    hot = mv.multi_hot_genres(spark, odd).toPandas().set_index("id")
    train_genres = sorted({x["name"] for _, r in raw[raw.id % 5 != 0].iterrows() for x in _literal(r.genres)[0]})
    for _, r in raw.iterrows():
        names = {x["name"] for x in _literal(r.genres)[0]}
        assert list(hot.loc[r.id].genres_hot) == [int(v in names) for v in train_genres]


def test_encode_categories(spark, odd):
    import hashlib
    raw = mv.read_table(spark, odd, "movies").toPandas().set_index("id")
    got = mv.encode_categories(spark, odd).toPandas().set_index("id")
    langs = sorted(raw.original_language.dropna().unique())
    for mid, r in raw.iterrows():
        assert got.loc[mid].language_code == langs.index(r.original_language)
        coll = _literal(r.belongs_to_collection)[0]
        if coll:
            h = int(hashlib.md5(coll[0]["name"].encode("utf-8")).hexdigest()[:8], 16) % 100_000_000
            assert got.loc[mid].collection_hash == h


def test_fixes_are_idempotent(spark, odd, tmp_path):
    a = mv.apply_movie_fixes(spark, odd, table_dir=str(tmp_path / "t"))
    b = mv.apply_movie_fixes(spark, odd, table_dir=str(tmp_path / "t"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_revenue_model_quality(spark, tmp_path):
    # judged at the largest scale: at sf0.01 only 16 movies are held out
    import os
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = mv.movie_revenue_model(spark, sf01, model_dir=str(tmp_path / "m"), out_path=str(tmp_path / "p"))
    pdf = scored.toPandas()
    assert (pdf.prediction >= 0).all()
    feats = mv.movie_feature_table(spark, sf01).toPandas()
    mean = feats[feats.id % 5 != 0].log_revenue.mean()
    rmse = np.sqrt(np.mean((np.log1p(pdf.prediction) - np.log1p(pdf.revenue)) ** 2))
    base = np.sqrt(np.mean((mean - np.log1p(pdf.revenue)) ** 2))
    assert rmse <= 0.9 * base
    csv = spark.read.option("header", True).csv(str(tmp_path / "p"))
    assert csv.columns == ["id", "revenue", "prediction"] and csv.count() == len(pdf)


def test_fixed_movies_follow_their_input(spark, odd, tmp_path):
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    fixes = spark.read.parquet(f"{odd}/movie_fixes.parquet")
    some = [r["id"] for r in movies.select("id").orderBy("id").limit(5).collect()]
    for name, kept in (("all", movies), ("some", movies.where(F.col("id").isin(some)))):
        kept.write.parquet(f"{tmp_path}/{name}/movies.parquet")
        fixes.write.parquet(f"{tmp_path}/{name}/movie_fixes.parquet")
        rows = mv.apply_movie_fixes(spark, f"{tmp_path}/{name}", table_dir=str(tmp_path / "t")).collect()
        assert sorted(r["id"] for r in rows) == sorted({r["id"] for r in kept.select("id").collect()})


def test_track_records_never_look_ahead(spark, sf01):
    movies = {r["id"]: r for r in mv.cast_and_crew(spark.read.parquet(f"{sf01}/movies.parquet")).collect()}
    rows = mv.people_track_record(spark, sf01).collect()
    assert len(rows) == len(movies) and any(r["past_movies"] > 1 for r in rows)
    for r in rows:
        own = movies[r["id"]]
        past = [m for m in movies.values() if m["released"] and own["released"] and m["released"] < own["released"]
                and set(m["people"]) & set(own["people"])]
        known = set(own["people"]) & {p for m in past for p in m["people"]}
        earned = [m["revenue"] for m in past]
        assert (r["people"], r["known_people"], r["past_movies"]) == (len(set(own["people"])), len(known), len(past))
        assert r["best_revenue"] == max(earned, default=None)
        assert r["past_revenue"] == (pytest.approx(sum(earned) / len(earned)) if earned else None)


def test_one_long_career_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mv, "PAST_BLOCK", 100)
    monkeypatch.setattr(mv, "PAST_STRIP", 7)
    columns = spark.createDataFrame([], SCHEMAS["movies"]).columns
    cast = '[{"cast_id": 1, "id": 5, "name": "Made Up", "gender": 1}]'
    movies = spark.range(400).select(*[{
        "id": F.col("id"), "revenue": F.col("id").cast("double"), "cast": F.lit(cast),
        "release_date": F.concat(F.lit("1/1/"), F.lpad((F.col("id") % 10).cast("string"), 2, "0"))}.get(
            c, F.lit(None).cast("string")).alias(c) for c in columns])
    monkeypatch.setattr(mv, "read_table", lambda *_: movies)
    for row in mv.people_track_record(spark, "").collect():
        past = [k for k in range(400) if k % 10 < row["id"] % 10]
        assert (row["past_movies"], row["best_revenue"]) == (len(past), max(past, default=None))
        assert row["past_revenue"] == (pytest.approx(sum(past) / len(past)) if past else None)
