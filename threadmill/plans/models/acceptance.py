"""Predict which answer an asker will accept, using logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, count, exp, lit, ln

from threadmill.functions import all_not_null
from threadmill.functions.times import MICROS_PER_SECOND, micros_between
from threadmill.operators.skew import HotKeys, salted_join
from threadmill.plans import batch_job
from threadmill.plans.models import HOLDOUT_FROM
from threadmill.runtime.counters import Report
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import ANSWER, POSTS, QUESTION, TIMESTAMP, USERS
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import read_table

# SQL expressions for the per-answer features. Missing values are imputed as 0.
FEATURE_EXPRESSIONS = {
    "score": "asinh(coalesce(score, 0))",
    "length": "log1p(coalesce(size, 0))",
    "delay": "log1p(greatest(delay, 0))",
    "standing": "log1p(greatest(reputation, 0))",
}


def build_answer_features(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``asked``, ``accepted`` and ``features`` for each answer whose question has a creation date.

    Answers to the same question compete, so each feature is also included as its difference from the question's mean.
    """
    questions = posts.filter(col("post_type_id") == QUESTION).filter(
        all_not_null("creation_date")
    )
    questions = questions.selectExpr(
        "id as question_id", "creation_date as asked", "accepted_answer_id"
    )
    answers = posts.filter(col("post_type_id") == ANSWER).selectExpr(
        "id as answer_id",
        "parent_id as question_id",
        "owner_user_id",
        "creation_date",
        "score",
        "length(body) as size",
    )
    hot_keys = HotKeys.of(answers, "question_id")
    answers = salted_join(
        answers,
        users.selectExpr("id as owner_user_id", "reputation"),
        "owner_user_id",
        "left",
    )
    base_features = materialize(
        salted_join(answers, questions, "question_id", left_hot=hot_keys)
        .withColumn(
            "delay", micros_between("asked", "creation_date") / MICROS_PER_SECOND
        )
        .selectExpr(
            "answer_id",
            "question_id",
            "asked",
            "accepted_answer_id <=> answer_id as accepted",
            *(f"{expr} as {name}" for name, expr in FEATURE_EXPRESSIONS.items()),
        )
    )
    question_stats = base_features.groupBy("question_id").agg(
        ln(count("*")).alias("rivalry"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURE_EXPRESSIONS),
    )
    features = array(
        "rivalry",
        *FEATURE_EXPRESSIONS,
        *(F.expr(f"{name} - mean_{name}") for name in FEATURE_EXPRESSIONS),
    )
    return salted_join(
        base_features, question_stats, "question_id", left_hot=hot_keys
    ).select(
        "answer_id", "question_id", "asked", "accepted", features.alias("features")
    )


def train_acceptance_model(answers: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero example per class as a weak prior so that training works on any input."""
    zero_features = array_repeat(lit(0.0), 1 + 2 * len(FEATURE_EXPRESSIONS))
    prior = answers.sparkSession.range(2, numPartitions=1).select("id", zero_features)
    examples = answers.selectExpr("double(accepted) as label", "features").union(prior)
    examples = examples.withColumn("features", array_to_vector("features"))
    return LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)


def score_answers(model: LogisticRegressionModel, answers: DataFrame) -> DataFrame:
    """Apply the model as a column expression, so scoring uses codegen and the model is not shipped to executors."""
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return answers.select(
        "answer_id", "question_id", "accepted", probability.alias("probability")
    )


def evaluate_ranking(predictions: DataFrame) -> Report:
    """Report pairwise accuracy: how often a question's accepted answer outranks another of its answers (ties = 0.5)."""
    accepted_answers = predictions.filter("accepted").selectExpr(
        "question_id", "probability as winner"
    )
    pairs = salted_join(
        predictions.filter("not accepted"), accepted_answers, "question_id"
    )
    pair_score = F.expr("(signum(winner - probability) + 1) / 2")
    return (
        pairs.agg(count("*").alias("contests"), avg(pair_score).alias("ranked_right"))
        .first()
        .asDict()
    )


def _train_and_score(
    posts: DataFrame, users: DataFrame, model_path: str, holdout_from: str
) -> DataFrame:
    answers = build_answer_features(posts, users)
    is_train = col("asked") < lit(holdout_from).cast(TIMESTAMP)
    model = train_acceptance_model(answers.filter(is_train))
    with publishing(posts.sparkSession, model_path) as staging_path:
        model.save(staging_path)
    return score_answers(model, answers.filter(~is_train))


def predict_accepted_answer(
    spark: SparkSession, tables: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Train and save a model on pre-holdout questions, and return each holdout answer's acceptance probability."""
    posts, users = (
        read_table(spark, tables, name) for name in ("site_posts", "site_users")
    )
    return _train_and_score(
        posts, users, new_scratch_path(spark, "acceptance-model"), holdout_from
    )


@batch_job
def predict_accepted_answer_job(
    spark: SparkSession,
    posts: str,
    users: str,
    model: str,
    output: str,
    holdout_from: str = HOLDOUT_FROM,
) -> Report:
    """Train and save an acceptance model, score the answers to holdout questions, and report its ranking accuracy."""
    inputs = read_entity(spark, posts, POSTS), read_entity(spark, users, USERS)
    return evaluate_ranking(
        write_table(_train_and_score(*inputs, model, holdout_from), output)
    )
