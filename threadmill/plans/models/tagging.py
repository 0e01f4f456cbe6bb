"""Predict a tag for a question from the words in its title and body.

Each word casts weighted votes for the few tags it is most predictive of. The model is a table of those votes, trained
by aggregation and applied with a join, so neither the vocabulary nor the tag set needs to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    avg,
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    lit,
    ln,
    size,
    struct,
)

from threadmill.functions.text import tokenize_post, tag_names
from threadmill.operators.aggregates import count_by, explode_items
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_k_per_group
from threadmill.plans import batch_job
from threadmill.plans.models import HOLDOUT_FROM
from threadmill.runtime.counters import Report
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import POSTS, QUESTION, TIMESTAMP
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import read_table_repartitioned

_VOTES_PER_WORD = 3
# Smoothing pseudo-count: each word is treated as also occurring in this many questions with the overall tag mix.
_PRIOR_QUESTIONS = 5
# Weights are scaled to integers so that their sums do not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000
# Sentinel added to every question. Its votes have zero weight and act as a fallback when no other word is known.
_WILDCARD_WORD = ""


def split_questions(posts: DataFrame, holdout_from: str) -> tuple[DataFrame, DataFrame]:
    """Split questions into a training set (before ``holdout_from``) and a holdout set (on or after it)."""
    questions = posts.filter(col("post_type_id") == QUESTION)
    is_train = col("creation_date") < lit(holdout_from).cast(TIMESTAMP)
    return questions.filter(is_train), questions.filter(~is_train)


def _explode_words(questions: DataFrame, *columns: str) -> DataFrame:
    return explode_items(
        questions, array_union(tokenize_post(), lit([_WILDCARD_WORD])), "word", *columns
    )


def train_tagger(questions: DataFrame) -> DataFrame:
    """Build the model table of ``word``, ``tag``, ``weight`` and tag ``popularity`` from the tagged questions.

    A vote's weight is ``p * ln(p / q)``, where ``p`` is the smoothed fraction of questions containing the word that
    have the tag, and ``q`` is the fraction of all tagged questions that have it.
    """
    tagged = questions.withColumn("tags", tag_names("tags")).filter(size("tags") > 0)
    # Append a null tag to get per-word question counts, just as the wildcard word gives per-tag counts.
    tagged = tagged.withColumn("tags", expr("array_append(tags, null)"))
    word_tags = _explode_words(tagged, "tags").withColumn("tag", explode_outer("tags"))
    pair_counts = materialize(count_by(word_tags, ["word", "tag"], "together"))
    word_counts = pair_counts.filter("tag is null").selectExpr(
        "word", "together as uses"
    )
    tag_counts = pair_counts.filter(col("word") == _WILDCARD_WORD).selectExpr(
        "tag", "together as popularity"
    )
    question_count = tag_counts.agg(F.max("popularity")).scalar()

    pairs = (
        lookup_join(pair_counts, tag_counts, "tag")
        .join(word_counts, "word")
        .withColumn("q", col("popularity") / question_count)
    )
    p = (col("together") + _PRIOR_QUESTIONS * col("q")) / (
        col("uses") + _PRIOR_QUESTIONS
    )
    votes = pairs.withColumn(
        "weight",
        greatest((p * ln(p / col("q")) * _WEIGHT_SCALE).cast("bigint"), lit(0)),
    )
    top_votes = top_k_per_group(
        votes, ["word"], [desc("weight"), desc("popularity"), "tag"], _VOTES_PER_WORD
    )
    return top_votes.select("word", "tag", "weight", "popularity")


def suggest_tags(model: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each question's ``predicted_tag``: the tag with the highest total weight, breaking ties by popularity."""
    votes = lookup_join(_explode_words(questions, "id"), model, "word", "left")
    tag_scores = votes.groupBy("id", "tag", "popularity").agg(
        F.sum("weight").alias("votes")
    )
    top_tag = F.max(struct("votes", "popularity", "tag"))["tag"]
    return tag_scores.groupBy(col("id").alias("question_id")).agg(
        top_tag.alias("predicted_tag")
    )


def evaluate_tagging(predictions: DataFrame, questions: DataFrame) -> Report:
    """Report the hit rate: how often the prediction for a tagged question is one of its actual tags."""
    labels = questions.select(
        col("id").alias("question_id"), tag_names("tags").alias("tags")
    )
    labeled_predictions = predictions.join(
        labels.filter(size("tags") > 0), "question_id"
    )
    is_hit = array_contains("tags", col("predicted_tag")).cast("int")
    return (
        labeled_predictions.agg(
            count("*").alias("tagged_questions"), avg(is_hit).alias("hit_rate")
        )
        .first()
        .asDict()
    )


def predict_question_tag(
    spark: SparkSession, tables: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Train and save a model on pre-holdout questions, and predict a tag for each holdout question."""
    train_df, holdout_df = split_questions(
        read_table_repartitioned(spark, tables, "site_posts"), holdout_from
    )
    return suggest_tags(
        write_table(train_tagger(train_df), new_scratch_path(spark, "tag-model")),
        holdout_df,
    )


@batch_job
def predict_question_tag_job(
    spark: SparkSession,
    posts: str,
    model: str,
    output: str,
    holdout_from: str = HOLDOUT_FROM,
) -> Report:
    """Train and save a tag model, write its predictions for the holdout questions, and report the hit rate."""
    train_df, holdout_df = split_questions(
        read_entity(spark, posts, POSTS), holdout_from
    )
    predictions = write_table(
        suggest_tags(write_table(train_tagger(train_df), model), holdout_df), output
    )
    return evaluate_tagging(predictions, holdout_df)
