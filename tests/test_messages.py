"""Message jobs against DuckDB statements of the same results, and the classifier's quality bars."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match
from lodestar.plans import messages as ms


@pytest.mark.parametrize("job,sql,key", [
    (ms.messages_ingest, ms.MESSAGES_INGEST_SQL, ["msg_id"]),
    (ms.polarity_counts, ms.POLARITY_COUNTS_SQL, ["polarity"]),
    (ms.latest_messages, ms.LATEST_MESSAGES_SQL, ["user_name", "rank"]),
    (ms.tokenize_messages, ms.TOKENIZE_MESSAGES_SQL, ["msg_id", "position"]),
    (ms.build_lexicon, ms.BUILD_LEXICON_SQL, ["lemma"]),
    (ms.sampled_lexicon, ms.SAMPLED_LEXICON_SQL, ["lemma"]),
    (ms.bag_of_words, ms.BAG_OF_WORDS_SQL, ["msg_id"]),
    (ms.shuffle_batches, ms.SHUFFLE_BATCHES_SQL, ["msg_id"]),
    (ms.balance_classes, ms.BALANCE_CLASSES_SQL, ["msg_id"]),
])
def test_message_jobs_match_sql(spark, odd, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key, min_rows=1)


def test_tokenizer_on_made_up_text(spark):
    # made-up messages with accents, an apostrophe, punctuation runs and an empty text
    rows = [(1, "Ça va? I'm  FINE!!", 0), (2, "", 1), (3, "née_1 … ok", 1)]
    df = spark.createDataFrame(rows, "msg_id long, text string, label int")
    lemmas = spark.createDataFrame([("fine", "good")], "word string, lemma string")
    got = ms.message_tokens(df, lemmas).orderBy("msg_id", "position").collect()
    assert [(r.msg_id, r.token, r.lemma) for r in got] == [
        (1, "ça", "ça"), (1, "va", "va"), (1, "?", "?"), (1, "i'm", "i'm"), (1, "fine", "good"), (1, "!", "!"),
        (1, "!", "!"), (3, "née_1", "née_1"), (3, "…", "…"), (3, "ok", "ok")]


def test_sentiment_classifier_quality(spark, sf01, tmp_path):
    scored = ms.sentiment_classifier(spark, sf01, model_dir=str(tmp_path / "model"))
    rep = ms.classifier_report(scored).first()
    majority = max(rep["positive_share"], 1 - rep["positive_share"])
    assert rep["accuracy"] >= 0.65 and rep["accuracy"] > majority + 0.1
    assert rep["cross_entropy"] < math.log(2)
    written = [spark.read.parquet(str(p)).first() for p in (tmp_path / "model").glob("report-*")]
    assert written == [rep]
    again = ms.sentiment_classifier(spark, sf01, model_dir=str(tmp_path / "model"))
    assert sorted(again.select("msg_id", "prediction").collect()) == sorted(scored.select("msg_id", "prediction").collect())
