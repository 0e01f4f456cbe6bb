"""LDA (latent Dirichlet allocation) topic modeling of posts, to find categories that tags do not cover."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    max_by,
    struct,
    unwrap_udt,
    when,
)

from threadmill.functions import collection_literal, all_not_null
from threadmill.functions.text import tokenize_post
from threadmill.operators.aggregates import count_items
from threadmill.operators.joins import lookup_join
from threadmill.operators.lda import fit_topics, infer_topics, bag_of_words
from threadmill.plans import batch_job
from threadmill.runtime.counters import Report
from threadmill.runtime.files import publishing
from threadmill.runtime.sizing import repartition_small_input
from threadmill.runtime.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from threadmill.schemas import POSTS
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import read_table

_WORDS_PER_LABEL = 8


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters. The model has ``topics`` x ``features`` weights, and no setting depends on input size.

    Words are hashed into ``features`` buckets, so rare words are never dropped, but hash collisions can occur.
    Only words that appear in more than ``max_share`` of the posts are removed, as uninformative stop words.
    Each of the training ``passes`` samples as many posts as the corpus contains. ``mixing`` is the document-topic
    prior; much lower values make posts converge on a topic before the topics have formed. Training can reach a
    local optimum that merges two themes, so the highest-likelihood model of several random ``starts`` is kept.
    """

    topics: int = 20
    features: int = 2**15
    max_share: float = 0.1
    passes: int = 10
    starts: int = 2
    mixing: float = 1.0
    seed: int = 0


def compute_topic_distributions(
    posts: DataFrame, model_path: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Train and save an LDA model, and return each post's distribution (``topic_mix``) and dominant ``topic``.

    ``topic_share`` is the dominant topic's probability and ``topic_words`` are its top words. All four
    columns are null for a post that has no words left after stop word removal.
    """
    repartitioned = repartition_small_input(posts.select("id", "title", "body"), "id")
    tokenized, post_metrics = materialize_with_metrics(
        repartitioned.select(col("id").alias("post_id"), tokenize_post().alias("words"))
    )
    # The number of stop words is bounded by the average number of words per post divided by max_share.
    is_stop_word = col("posts") > post_metrics["rows"] * settings.max_share
    doc_frequencies, vocab_metrics = materialize_with_metrics(
        count_items(tokenized, array_distinct("words"), "word", "posts"),
        telling=count_if(~is_stop_word),
    )
    if not vocab_metrics["telling"]:
        return _add_dominant_topic(
            tokenized.withColumn("topic_mix", lit(None).cast("array<double>")), []
        )

    stop_words = [row.word for row in doc_frequencies.filter(is_stop_word).collect()]
    remover = StopWordsRemover(
        inputCol="words", outputCol="telling", stopWords=stop_words, caseSensitive=True
    )
    hasher = HashingTF(
        inputCol="telling", outputCol="features", numFeatures=settings.features
    )
    term_frequencies = hasher.transform(remover.transform(tokenized))
    lda_model = _fit(term_frequencies, settings)
    model = PipelineModel([remover, hasher, lda_model])
    with publishing(posts.sparkSession, model_path) as staging_path:
        model.save(staging_path)

    distribution = infer_topics(
        posts.sparkSession, lda_model, bag_of_words("features")
    )["mix"].alias("topic_mix")
    distributions = materialize(
        term_frequencies.select("post_id", "telling", distribution)
    )
    return _add_dominant_topic(
        distributions,
        _build_topic_labels(lda_model, hasher, doc_frequencies, distributions),
    )


def _fit(term_frequencies: DataFrame, settings: TopicSettings) -> LDAModel:
    with cached(
        term_frequencies.select(bag_of_words("features").alias("bag"))
    ) as corpus:
        models = (
            fit_topics(
                corpus,
                settings.features,
                settings.topics,
                settings.passes,
                settings.mixing,
                # Unused hash buckets must get little weight from either the prior or the random initialization.
                smoothing=0.01,
                offset=0.001,
                seed=settings.seed + restart,
            )
            for restart in range(settings.starts)
        )
        return max(models, key=lambda model: _log_likelihood(model, corpus))


def _log_likelihood(model: LDAModel, corpus: DataFrame) -> float:
    """Return the log-likelihood of the corpus, given each post's topic distribution.

    Spark's built-in bound processes the full topic matrix for every post. This reads only the post's features.
    """
    return corpus.agg(
        F.sum(infer_topics(corpus.sparkSession, model, col("bag"))["likelihood"])
    ).first()[0]


def _build_topic_labels(
    lda_model: LDAModel,
    hasher: HashingTF,
    doc_frequencies: DataFrame,
    distributions: DataFrame,
) -> list[list[str]]:
    """Map each topic's top features back to words, resolving hash collisions by topic-weighted word frequency."""
    topic_terms = lda_model.describeTopics(_WORDS_PER_LABEL)
    top_features = topic_terms.selectExpr(
        "topic", "posexplode(termIndices) as (place, feature)"
    )
    hashed = hasher.transform(doc_frequencies.withColumn("telling", array("word")))
    word_features = hashed.select(
        "word", unwrap_udt("features")["indices"][0].alias("feature")
    )
    occurrences = distributions.select("topic_mix", explode("telling").alias("word"))
    top_words = (
        lookup_join(
            occurrences, word_features.join(broadcast(top_features), "feature"), "word"
        )
        .groupBy("topic", "place", "word")
        .agg(expr("sum(topic_mix[topic]) as weight"))
        .groupBy("topic", "place")
        .agg(max_by("word", struct("weight", "word")))
    )
    labels = [[] for _ in range(lda_model.getK())]
    for topic, _, word in sorted(top_words.collect()):
        labels[topic].append(word)
    return labels


def _add_dominant_topic(distributions: DataFrame, labels: list[list[str]]) -> DataFrame:
    max_probability = array_max("topic_mix")
    topic = array_position("topic_mix", max_probability).cast("int") - 1
    return distributions.withColumn(
        "topic_mix", when(max_probability > 0, col("topic_mix"))
    ).select(
        "post_id",
        topic.alias("topic"),
        max_probability.alias("topic_share"),
        get(collection_literal(labels, "array<array<string>>"), topic).alias(
            "topic_words"
        ),
        "topic_mix",
    )


def discover_post_topics(
    spark: SparkSession, tables: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each post's distribution over the learned topics (20 by default)."""
    return compute_topic_distributions(
        read_table(spark, tables, "site_posts"),
        new_scratch_path(spark, "topic-model"),
        settings,
    )


@batch_job
def discover_post_topics_job(
    spark: SparkSession,
    posts: str,
    model: str,
    output: str,
    topics: int = TopicSettings.topics,
    features: int = TopicSettings.features,
    passes: int = TopicSettings.passes,
    seed: int = 0,
) -> Report:
    """Train and save a model, write each post's topic distribution, and report top words and post count per topic."""
    settings = TopicSettings(topics=topics, features=features, passes=passes, seed=seed)
    distributions = compute_topic_distributions(
        read_entity(spark, posts, POSTS), model, settings
    )
    topic_counts = (
        write_table(distributions, output)
        .filter(all_not_null("topic"))
        .groupBy("topic", "topic_words")
        .count()
    )
    return {
        f"topic_{topic}": f"{count} posts: {' '.join(words)}"
        for topic, words, count in sorted(topic_counts.collect())
    }
