"""Short-message jobs: ingest, counts, tokens, lexicons, bag-of-words vectors,
training batches, class balancing and a sentiment classifier."""

from __future__ import annotations

import math
import uuid

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.text import LETTERS_ONLY, TOKEN_PATTERN, posted_timestamp, tokens
from lodestar.operators.ordering import global_position, seeded_order_key, top_k_per_group
from lodestar.session import path_exists, rename_path, run_dir
from lodestar.sources.sinks import write_parquet
from lodestar.sources.tables import read_table
from lodestar.sources.text_files import read_csv_with_rejects

MESSAGES_CTE = """
WITH m AS (
  SELECT msg_id, CASE polarity WHEN 0 THEN 0 WHEN 4 THEN 1 END AS label, polarity,
         try_strptime(regexp_extract(posted, '^\\S+ (\\S+ \\d{1,2} \\d{2}:\\d{2}:\\d{2}) \\S+ (\\d{4})$', 1) || ' ' ||
                      regexp_extract(posted, '^\\S+ (\\S+ \\d{1,2} \\d{2}:\\d{2}:\\d{2}) \\S+ (\\d{4})$', 2),
                      '%b %d %H:%M:%S %Y') AS posted_at,
         user_name, text
  FROM (SELECT DISTINCT ON (msg_id) * FROM short_messages))
"""

MESSAGES_INGEST_SQL = MESSAGES_CTE + "SELECT msg_id, label, posted_at, user_name, text FROM m"


def parse_messages(raw: DataFrame) -> DataFrame:
    """One row per msg_id with a 0/1 label (neutral is NULL) and the posting time."""
    distinct = raw.dropDuplicates(["msg_id"])
    return distinct.select(
        "msg_id", F.when(F.col("polarity") == 0, 0).when(F.col("polarity") == 4, 1).cast("int").alias("label"),
        "polarity", posted_timestamp(F.col("posted")).alias("posted_at"), "user_name", "text")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, data_dir, "short_messages"))


def messages_csv_ingest(spark: SparkSession, path: str, encoding: str = "UTF-8", quarantine: str | None = None) -> DataFrame:
    """Read a headerless export of messages (polarity, id, date, query, user, text) without losing a record.

    ``rejected`` holds the raw text of broken records, which are also written to a quarantine table.
    """
    schema = "polarity int, msg_id bigint, posted string, query string, user_name string, text string"
    records = read_csv_with_rejects(spark, path, schema, encoding)
    write_parquet(records.where("rejected is not null").select("rejected"), quarantine or run_dir(spark, "rejected_messages"))
    return records


def messages_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read labelled short messages into a de-duplicated table with a binary label, written as Parquet."""
    table = load_messages(spark, data_dir).select("msg_id", "label", "posted_at", "user_name", "text")
    return write_parquet(table, out_path or run_dir(spark, "messages_ingest"))


POLARITY_COUNTS_SQL = MESSAGES_CTE + """
SELECT polarity, count(*) AS messages, count(*) / (SELECT count(*) FROM m) AS share,
       count(DISTINCT user_name) AS distinct_users
FROM m GROUP BY polarity
"""


def polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and distinct users of each polarity value."""
    m = load_messages(spark, data_dir)
    counts = m.groupBy("polarity").agg(F.count(F.lit(1)).alias("messages"),
                                       F.count_distinct("user_name").alias("distinct_users"))
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select("polarity", "messages", (F.col("messages") / total).alias("share"), "distinct_users")


LATEST_MESSAGES_SQL = MESSAGES_CTE + """
SELECT user_name, CAST(rank AS INTEGER) AS rank, msg_id, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY posted_at DESC NULLS LAST, msg_id DESC) AS rank FROM m)
WHERE rank <= 5
"""


def latest_messages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most recent messages of each user (NULL times last, ties by larger msg_id)."""
    m = load_messages(spark, data_dir)
    order = [F.col("posted_at").desc_nulls_last(), F.col("msg_id").desc()]
    return top_k_per_group(m.select("user_name", "msg_id", "posted_at"), ["user_name"], order, k,
                           salt_key="msg_id").select("user_name", "rank", "msg_id", "posted_at")


# ---------------------------------------------------------------- tokens and lexicons

TOKENS_CTE = MESSAGES_CTE + """,
tk AS (SELECT msg_id, label, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
       FROM (SELECT msg_id, label, regexp_extract_all(lower(text), '""" + TOKEN_PATTERN.replace("'", "''") + """') AS t FROM m)),
tl AS (SELECT tk.*, coalesce(l.lemma, tk.token) AS lemma FROM tk LEFT JOIN lemmas l ON l.word = tk.token)
"""

TOKENIZE_MESSAGES_SQL = TOKENS_CTE + "SELECT msg_id, position, token, lemma FROM tl"


def message_tokens(messages: DataFrame, lemmas: DataFrame) -> DataFrame:
    """One row per (msg_id, position): the token and its lemma (the token itself
    when the lemma table lacks it). The lemma table is a dictionary, bounded by
    the vocabulary; the join lets adaptive execution broadcast it by its size."""
    exploded = messages.select("msg_id", "label", F.posexplode(tokens(F.col("text"))).alias("position", "token"))
    lex = lemmas.select(F.lower("word").alias("token"), F.lower("lemma").alias("__lemma")).dropDuplicates(["token"])
    out = exploded.join(lex, "token", "left")
    return out.select("msg_id", "label", F.col("position").cast("int"), "token",
                      F.coalesce("__lemma", "token").alias("lemma"))


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case, split into words and punctuation, and map words through the lemma table."""
    toks = message_tokens(load_messages(spark, data_dir), read_table(spark, data_dir, "lemmas"))
    return toks.select("msg_id", "position", "token", "lemma")


BUILD_LEXICON_SQL = TOKENS_CTE + """,
lab AS (SELECT count(*) AS n FROM m WHERE label IS NOT NULL),
sc AS (SELECT CASE WHEN n / 10000.0 < 1 THEN 1.0 ELSE n / 10000.0 END AS f FROM lab),
c AS (SELECT lemma, count(*) AS count FROM tl WHERE label IS NOT NULL GROUP BY lemma)
SELECT lemma, CAST(row_number() OVER (ORDER BY lemma) - 1 AS INTEGER) AS token_id, count
FROM c, sc WHERE count > 50 * f AND count < 5000 * f
"""


def lexicon_from(toks: DataFrame, n_docs: int, low: int = 50, high: int = 5000) -> DataFrame:
    """Lemmas whose occurrence count lies strictly between the bounds, scaled by
    documents / 10,000 when that ratio is at least 1; ids in code-point order."""
    ratio = n_docs / 10_000
    f = ratio if ratio >= 1 else 1.0
    counts = toks.groupBy("lemma").agg(F.count(F.lit(1)).alias("count"))
    kept = counts.filter((F.col("count") > low * f) & (F.col("count") < high * f))
    return global_position(kept, ["lemma"], out="token_id").select(
        "lemma", F.col("token_id").cast("int"), "count")


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of labelled messages: lemmas counted between the two bounds."""
    m = load_messages(spark, data_dir).filter(F.col("label").isNotNull())
    toks = message_tokens(m, read_table(spark, data_dir, "lemmas"))
    return lexicon_from(toks, m.count())


SAMPLED_LEXICON_SQL = TOKENS_CTE + """,
num AS (SELECT msg_id, row_number() OVER (ORDER BY msg_id) - 1 AS n FROM m),
d AS (SELECT DISTINCT lemma FROM tl JOIN num USING (msg_id) WHERE n % 2500 = 0
      AND regexp_full_match(lemma, '\\p{L}+'))
SELECT lemma, CAST(row_number() OVER (ORDER BY lemma) - 1 AS INTEGER) AS token_id FROM d
"""


def sampled_lexicon(spark: SparkSession, data_dir: str, every: int = 2500) -> DataFrame:
    """Distinct letter-only lemmas of every n-th message in msg_id order."""
    m = load_messages(spark, data_dir)
    numbered = global_position(m.select("msg_id", "label", "text"), ["msg_id"], out="n")
    kept = numbered.filter(F.col("n") % every == 0)
    toks = message_tokens(kept, read_table(spark, data_dir, "lemmas"))
    lex = toks.filter(F.col("lemma").rlike(LETTERS_ONLY)).select("lemma").distinct()
    return global_position(lex, ["lemma"], out="token_id").select("lemma", F.col("token_id").cast("int"))


BAG_OF_WORDS_SQL = BUILD_LEXICON_SQL.replace(
    "SELECT lemma, CAST(row_number() OVER (ORDER BY lemma) - 1 AS INTEGER) AS token_id, count\nFROM c, sc",
    """, lx AS (SELECT lemma, CAST(row_number() OVER (ORDER BY lemma) - 1 AS INTEGER) AS token_id, count
FROM c, sc""").rstrip() + """),
hits AS (SELECT msg_id, token_id, count(*) AS c FROM tl JOIN lx USING (lemma) GROUP BY msg_id, token_id),
per AS (SELECT msg_id, list(token_id ORDER BY token_id) AS indices, list(CAST(c AS DOUBLE) ORDER BY token_id) AS counts
        FROM hits GROUP BY msg_id)
SELECT m.msg_id, m.label, CAST((SELECT count(*) FROM lx) AS INTEGER) AS size,
       coalesce(per.indices, []) AS indices, coalesce(per.counts, CAST([] AS DOUBLE[])) AS counts
FROM m LEFT JOIN per USING (msg_id) WHERE m.label IS NOT NULL
"""


def bag_of_words_from(messages: DataFrame, toks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Term counts of each message over the lexicon; unknown words are ignored and
    messages without a match keep empty vectors. Each message's counts are
    gathered from its own tokens only (bounded by its length)."""
    size = lexicon.count()
    hits = toks.join(lexicon.select("lemma", "token_id"), "lemma").groupBy("msg_id", "token_id").agg(
        F.count(F.lit(1)).cast("double").alias("c"))
    per = hits.groupBy("msg_id").agg(F.array_sort(F.collect_list(F.struct("token_id", "c"))).alias("tc"))
    out = messages.select("msg_id", "label").join(per, "msg_id", "left")
    empty_i = F.array().cast("array<int>")
    empty_c = F.array().cast("array<double>")
    return out.select("msg_id", "label", F.lit(size).cast("int").alias("size"),
                      F.coalesce(F.transform("tc", lambda s: s["token_id"]), empty_i).alias("indices"),
                      F.coalesce(F.transform("tc", lambda s: s["c"]), empty_c).alias("counts"))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each labelled message over the lexicon (``build_lexicon``)."""
    m = load_messages(spark, data_dir).filter(F.col("label").isNotNull())
    toks = message_tokens(m, read_table(spark, data_dir, "lemmas"))
    lex = lexicon_from(toks, m.count())
    return bag_of_words_from(m, toks, lex)


SHUFFLE_BATCHES_SQL = MESSAGES_CTE + """
SELECT msg_id, pos, pos // 32 AS batch, label FROM (
  SELECT msg_id, label, row_number() OVER (ORDER BY md5('42:' || msg_id), msg_id) - 1 AS pos
  FROM m WHERE label IS NOT NULL)
"""


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 42, batch_size: int = 32) -> DataFrame:
    """Deterministic random order of labelled messages cut into numbered batches."""
    m = load_messages(spark, data_dir).filter(F.col("label").isNotNull())
    keyed = m.select("msg_id", "label", seeded_order_key(seed, "msg_id").alias("__h"))
    pos = global_position(keyed, ["__h", "msg_id"])
    return pos.select("msg_id", "pos", F.floor(F.col("pos") / batch_size).cast("bigint").alias("batch"), "label")


BALANCE_CLASSES_SQL = MESSAGES_CTE + """
SELECT msg_id, polarity FROM (
  SELECT msg_id, polarity, row_number() OVER (PARTITION BY polarity ORDER BY msg_id) AS r FROM m)
WHERE r <= (SELECT min(c) FROM (SELECT count(*) AS c FROM m GROUP BY polarity))
"""


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep, in every class, the m messages with the smallest msg_id, m being the
    smallest class size. Ranks within a class come from one global sort by
    (class, msg_id) minus the class's first position, so no class is gathered
    into one task."""
    m = load_messages(spark, data_dir).select("msg_id", "polarity")
    smallest = m.groupBy("polarity").count().agg(F.min("count")).first()[0] or 0
    pos = global_position(m, ["polarity", "msg_id"], out="__g")
    start = pos.groupBy("polarity").agg(F.min("__g").alias("__start"))
    ranked = pos.join(start, "polarity").withColumn("__r", F.col("__g") - F.col("__start"))
    return ranked.filter(F.col("__r") < smallest).select("msg_id", "polarity")


# ---------------------------------------------------------------- classifier

def lemma_lists(toks: DataFrame, messages: DataFrame) -> DataFrame:
    """Each message's lemmas as an array (empty when it has none)."""
    per = toks.groupBy("msg_id").agg(F.collect_list("lemma").alias("lemmas"))
    return messages.select("msg_id", "label").join(per, "msg_id", "left").withColumn(
        "lemmas", F.coalesce("lemmas", F.array().cast("array<string>")))


def sentiment_classifier(spark: SparkSession, data_dir: str, passes: int = 5, iters_per_pass: int = 40,
                         model_dir: str | None = None) -> DataFrame:
    """Softmax classifier on bag-of-words vectors, lexicon from the training
    messages (msg_id not divisible by 10) only.

    Vectors are term counts over the lexicon built JVM-side by a count
    vectorizer fixed to that vocabulary (unknown words ignored). Training runs
    in passes; after each pass the model is published under ``model_dir`` and
    the next pass starts from its weights, so an interrupted fit resumes from
    the last complete pass. Test accuracy and cross-entropy are written to a report
    beside the model. Returns, per test message, the probability of
    label 1 and the prediction (probability > 0.5).
    """
    m = load_messages(spark, data_dir).filter(F.col("label").isNotNull())
    lemmas = read_table(spark, data_dir, "lemmas")
    train_m = m.filter(F.col("msg_id") % 10 != 0)
    test_m = m.filter(F.col("msg_id") % 10 == 0)
    train_toks = message_tokens(train_m, lemmas)
    lex = lexicon_from(train_toks, train_m.count())
    vocab = [r["lemma"] for r in lex.orderBy("token_id").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(vocab or [""], inputCol="lemmas", outputCol="features")
    train = vectorizer.transform(lemma_lists(train_toks, train_m)).select(
        "msg_id", F.col("label").cast("double").alias("label"), "features").checkpoint()
    test = vectorizer.transform(lemma_lists(message_tokens(test_m, lemmas), test_m)).select(
        "msg_id", "label", "features")
    size = max(len(vocab), 1)
    base = model_dir or run_dir(spark, "sentiment_model")
    weights = None
    model = None
    for p in range(passes):
        path = f"{base}/pass-{p:03d}"
        if path_exists(spark, path):
            model = MultilayerPerceptronClassificationModel.load(path)
        else:
            est = MultilayerPerceptronClassifier(layers=[size, 2], maxIter=iters_per_pass, seed=11)
            if weights is not None:
                est = est.setInitialWeights(weights)
            model = est.fit(train)
            staging = f"{base}/_staging-{uuid.uuid4().hex}"
            model.save(staging)
            rename_path(spark, staging, path)
        weights = model.weights
    prob = vector_to_array("probability")[1]
    scored = model.transform(test).select("msg_id", "label", prob.alias("probability"),
                                          (prob > 0.5).cast("int").alias("prediction")).checkpoint()
    write_parquet(classifier_report(scored), f"{base}/report-{uuid.uuid4().hex}")
    return scored


def classifier_report(scored: DataFrame) -> DataFrame:
    """Test accuracy and mean cross-entropy of the true label."""
    p = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg(-F.log(F.greatest(p, F.lit(1e-12)))).alias("cross_entropy"),
                      F.avg(F.col("label").cast("double")).alias("positive_share"))


LN2 = math.log(2)
