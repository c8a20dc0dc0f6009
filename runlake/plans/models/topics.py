"""Topic clustering of failure messages and stack traces, so that each root cause is triaged only once."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import FAILED, OPERATIONS, TASK_RUNS, Entity
from runlake.operators.joins import salted_join
from runlake.session import reliable_checkpoint

# Quoted names and tokens containing digits vary between failures and do not identify the cause.
_VARIABLE_TOKEN_PATTERN = (
    r"""(?<!\p{L})'[^'\n]*+'|"[^"\n]*+"|(?<![\p{L}\p{N}])\p{L}*+\p{N}[\p{L}\p{N}]*+"""
)
_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
# Feature hashing bounds the model size without dropping any words from the vocabulary.
_NUM_FEATURES = 1 << 13
MAX_TOPICS = 48
_TRACE_WEIGHT = 0.3
_TOPIC_MERGE_SIMILARITY = 0.5
_TOP_WORDS_PER_TOPIC = 5


def failure_message_topics(
    task_runs: DataFrame,
    operations: DataFrame,
    max_topics: int = MAX_TOPICS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per failed task run or operation, with its ``topic`` and the topic's keywords.

    Each failure is represented by two word sets: its headline (first line) and its full text, including the trace.
    Both are IDF-weighted and L2-normalized, and the full text is then down-weighted so that a long trace cannot
    dominate the headline. K-means splits the distinct tokenized messages into small clusters and similar clusters are
    merged, so the number of topics is determined by the data. A failure with no words has a null topic.
    """
    failures = reliable_checkpoint(
        _tokenize_failures(task_runs, TASK_RUNS, "external_message").union(
            _tokenize_failures(operations, OPERATIONS, "external_detail")
        )
    )
    distinct_messages = reliable_checkpoint(
        failures.filter(F.size("words") > 0)
        .groupBy("wording", "headline_words", "words")
        .count()
    )
    if distinct_messages.isEmpty():
        null_topic_columns = F.lit(None).cast("int").alias("topic"), F.lit(None).cast(
            "string"
        ).alias("topic_words")
        assignments = distinct_messages.select("wording", *null_topic_columns)
    else:
        assignments = _assign_topics(distinct_messages, max_topics, seed)
    failure_details = failures.select(
        "entity", "id", "integration", "headline", "wording"
    )
    return salted_join(failure_details, assignments, ["wording"], spread_by="id").drop(
        "wording"
    )


def _tokenize_failures(df: DataFrame, entity: Entity, detail_column: str) -> DataFrame:
    text = F.concat_ws("\n", "message", detail_column)
    headline = F.regexp_extract(text, r"\S[^\n]*", 0)
    failures = df.filter(F.col(entity.status_column) == FAILED).select(
        F.lit(entity.name).alias("entity"),
        "id",
        "integration",
        headline.alias("headline"),
        _words(headline).alias("_headline_words"),
        _words(text).alias("_words"),
    )
    # Stop words such as 'by' and 'too' are rare in messages, so IDF weighting would let them split a cause across topics.
    remover = StopWordsRemover(
        inputCols=["_headline_words", "_words"], outputCols=["headline_words", "words"]
    )
    message_hash = F.xxhash64(
        F.array_join("headline_words", " "), F.array_join("words", " ")
    )
    return (
        remover.transform(failures)
        .drop(*remover.getInputCols())
        .withColumn("wording", message_hash)
    )


def _words(text: Column) -> Column:
    normalized = F.lower(F.regexp_replace(text, _VARIABLE_TOKEN_PATTERN, " "))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0))
    )


def _assign_topics(messages: DataFrame, max_topics: int, seed: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=_NUM_FEATURES, binary=True
    )
    idf_model = IDF(inputCol="present", outputCol="weighted").fit(
        hashing_tf.transform(messages)
    )

    features_df = messages
    for words_column, vector_column in (
        ("headline_words", "headline_vector"),
        ("words", "text_vector"),
    ):
        tfidf_df = idf_model.transform(
            hashing_tf.transform(features_df, {hashing_tf.inputCol: words_column})
        )
        features_df = (
            Normalizer(inputCol="weighted", outputCol=vector_column)
            .transform(tfidf_df)
            .drop("present", "weighted")
        )
    features_df = VectorAssembler(
        inputCols=["headline_vector", "text_vector"], outputCol="both"
    ).transform(features_df)
    feature_weights = Vectors.dense(
        [1.0] * _NUM_FEATURES + [_TRACE_WEIGHT] * _NUM_FEATURES
    )
    features_df = ElementwiseProduct(
        scalingVec=feature_weights, inputCol="both", outputCol="features"
    ).transform(features_df)
    features_df = reliable_checkpoint(features_df.select(*messages.columns, "features"))

    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=max_topics,
        seed=seed,
        weightCol="count",
        initSteps=3,
        solver="row",
        predictionCol="cluster",
    )
    model = kmeans.fit(features_df)
    topic = F.lit(_merge_similar_clusters(np.array(model.clusterCenters())).tolist())[
        F.col("cluster")
    ]
    assignments = reliable_checkpoint(
        model.transform(features_df).select(*messages.columns, topic.alias("topic"))
    )
    # The labels are safe to broadcast: there are at most ``max_topics`` rows.
    return assignments.join(F.broadcast(_labels(assignments)), "topic").select(
        "wording", "topic", "topic_words"
    )


def _merge_similar_clusters(centroids: np.ndarray) -> np.ndarray:
    """Return a topic id for each cluster, merging clusters whose centroids have high cosine similarity."""
    unit_vectors = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )
    topic_ids = np.arange(len(centroids))
    for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= _TOPIC_MERGE_SIMILARITY):
        topic_ids[topic_ids == topic_ids[j]] = topic_ids[i]
    return np.unique(topic_ids, return_inverse=True)[1]


def _labels(assignments: DataFrame) -> DataFrame:
    """Return each topic's ``topic_words``: words that are frequent in its failures and rare in other topics."""
    occurrence_weight = F.when(
        F.array_contains("headline_words", F.col("word")), 1.0
    ).otherwise(_TRACE_WEIGHT)
    word_counts = assignments.select(
        "topic", "count", "headline_words", F.explode("words").alias("word")
    )
    word_counts = word_counts.groupBy("topic", "word").agg(
        F.sum(F.col("count") * occurrence_weight).alias("uses")
    )
    weight = F.round(
        F.col("uses") ** 2 / F.sum("uses").over(Window.partitionBy("word")), 6
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    )
    top_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        word_counts.withColumn("weight", weight)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _TOP_WORDS_PER_TOPIC)
        .withColumn("best", F.max("weight").over(Window.partitionBy("topic")))
        .filter(F.col("weight") >= F.col("best") / 3)
        .groupBy("topic")
        .agg(F.array_join(top_words, " ").alias("topic_words"))
    )
