"""Tests for the ML models, evaluated on holdout rows or on synthetic data with known structure."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr, lit, when

from tests.support import run_duckdb_query, collect_tuples
from threadmill import crosscheck
from threadmill.operators import lda
from threadmill.plans.models import HOLDOUT_FROM, acceptance, segments, tagging, topics
from threadmill.sources.tables import read_table, table_path

HOLDOUT_QUESTIONS_SQL = f"select * from site_posts where post_type_id = 1 and creation_date >= '{HOLDOUT_FROM}'"


@pytest.fixture(scope="module")
def large(data) -> str:
    return str(data / "sf0.1")


@pytest.fixture(scope="module")
def blinded(spark, tables, tmp_path_factory) -> str:
    """Copy the site tables with the labels (tags and accepted answers) of holdout questions set to null."""
    output_dir = str(tmp_path_factory.mktemp("blinded"))
    is_training = expr(f"creation_date < timestamp_ntz'{HOLDOUT_FROM}'")
    masked_columns = {
        name: when(is_training, col(name)) for name in ("tags", "accepted_answer_id")
    }
    read_table(spark, tables, "site_posts").withColumns(masked_columns).write.parquet(
        table_path(output_dir, "site_posts")
    )
    read_table(spark, tables, "site_users").write.parquet(
        table_path(output_dir, "site_users")
    )
    return output_dir


def test_tag_prediction_hit_rate_exceeds_threshold(spark, large, tmp_path, out):
    report = tagging.predict_question_tag_job(
        spark, table_path(large, "site_posts"), str(tmp_path / "model"), out
    )
    predicted_tags = dict(spark.read.parquet(out).collect())
    ground_truth = run_duckdb_query(
        large,
        f"select id, {crosscheck.render_statement('tag_names', 'tags')} as tags from ({HOLDOUT_QUESTIONS_SQL})",
    )
    hits = [
        predicted_tags[question["id"]] in question["tags"]
        for question in ground_truth
        if question["tags"]
    ]
    assert (
        len(predicted_tags) == len(ground_truth) and None not in predicted_tags.values()
    )
    assert report == {
        "tagged_questions": len(hits),
        "hit_rate": pytest.approx(np.mean(hits)),
    }
    assert report["hit_rate"] > 0.65


def test_accepted_answer_pairwise_accuracy_exceeds_threshold(
    spark, large, tmp_path, out
):
    input_paths = [table_path(large, name) for name in ("site_posts", "site_users")]
    model_path = str(tmp_path / "model")
    report = acceptance.predict_accepted_answer_job(
        spark, *input_paths, model_path, out
    )
    answers = spark.read.parquet(out).collect()
    holdout_answers_sql = f"from site_posts where post_type_id = 2 and parent_id in (select id from ({HOLDOUT_QUESTIONS_SQL}))"
    assert len(answers) == len(run_duckdb_query(large, holdout_answers_sql))
    accepted_probs = {
        answer.question_id: answer.probability for answer in answers if answer.accepted
    }
    unaccepted_answers = [
        answer
        for answer in answers
        if answer.question_id in accepted_probs and not answer.accepted
    ]
    pair_scores = [
        (np.sign(accepted_probs[answer.question_id] - answer.probability) + 1) / 2
        for answer in unaccepted_answers
    ]
    assert report == {
        "contests": len(pair_scores),
        "ranked_right": pytest.approx(np.mean(pair_scores)),
    }
    assert report["ranked_right"] > 0.8
    assert sum(answer.probability for answer in answers) == pytest.approx(
        len(accepted_probs), rel=0.15
    )
    assert LogisticRegressionModel.load(model_path).numFeatures == 9


def test_holdout_tags_do_not_leak_into_predictions(spark, tables, blinded):
    assert collect_tuples(
        tagging.predict_question_tag(spark, tables)
    ) == collect_tuples(tagging.predict_question_tag(spark, blinded))


def test_holdout_accepted_answers_do_not_leak_into_predictions(spark, tables, blinded):
    unmasked_probs, masked_probs = (
        dict(
            acceptance.predict_accepted_answer(spark, tables_dir)
            .select("answer_id", "probability")
            .collect()
        )
        for tables_dir in (tables, blinded)
    )
    assert unmasked_probs == pytest.approx(masked_probs, rel=1e-9)


def test_user_clusters_are_compact_and_centers_are_saved(spark, tables, tmp_path, out):
    input_paths = [
        table_path(tables, f"site_{name}") for name in ("users", "posts", "comments")
    ]
    report = segments.cluster_users_by_activity_job(
        spark, *input_paths, str(tmp_path / "centers"), out
    )
    users = np.array(collect_tuples(spark.read.parquet(out)))
    profiles_sql = crosscheck.render_statement("user_activity_profile")
    features_sql = f"select user_id, question_count, answer_count, comment_count, greatest(reputation, 0) from ({profiles_sql})"
    assert users[:, :5].tolist() == sorted(
        list(user.values()) for user in run_duckdb_query(tables, features_sql)
    )

    points = np.log1p(users[:, 1:5])
    labels = users[:, 5]
    centers = np.array(
        [
            center
            for _, center in collect_tuples(
                spark.read.parquet(str(tmp_path / "centers"))
            )
        ]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (
        list(report.values()) == np.bincount(labels).tolist()
        and min(report.values()) > 0
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() < 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_lda_recovers_synthetic_topics(spark, out):
    rng, topic_prefixes = random.Random(6), "xyz"
    bodies = [
        " ".join(
            topic_prefixes[i % 3] + letter for letter in rng.choices("abcdefghij", k=12)
        )
        for i in range(300)
    ]
    rows = [(i, None, f"<p>the {body}</p>") for i, body in enumerate(bodies)] + [
        (-1, "the", None)
    ]
    settings = topics.TopicSettings(topics=3, max_share=0.5, passes=10)
    posts_df = spark.createDataFrame(
        rows, "id long, title string, body string"
    ).coalesce(1)
    distributions_df = topics.compute_topic_distributions(posts_df, out, settings)
    empty_post, *posts = distributions_df.orderBy("post_id").collect()
    assert empty_post == (-1, None, None, None, None)
    assert sorted(
        Counter((post.post_id % 3, post.topic) for post in posts).values()
    ) == [100, 100, 100]
    for post in posts:
        assert {word[0] for word in post.topic_words} == {
            topic_prefixes[post.post_id % 3]
        }
        assert sum(post.topic_mix) == pytest.approx(1) and post.topic_share > 0.8
    assert PipelineModel.load(out).stages[-1].getK() == 3


def test_lda_recovers_topic_of_words_with_low_document_frequency(spark, out):
    rng = random.Random(7)
    vocabulary = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)]
    common_bodies = [
        " ".join(rng.sample(vocabulary[i % 2 :: 2], 130)) for i in range(600)
    ]
    rare_bodies = [
        " ".join(rng.choices([f"rare{word}" for word in vocabulary[:30]], k=2_000))
        for _ in range(20)
    ]
    doc_frequencies = Counter(
        word for body in common_bodies + rare_bodies for word in set(body.split())
    )
    assert not any(
        word.startswith("rare") for word, _ in doc_frequencies.most_common(2_100)
    )
    posts_df = spark.createDataFrame(
        enumerate(rare_bodies + common_bodies), "id long, body string"
    ).withColumn("title", lit(""))
    distributions = topics.compute_topic_distributions(
        posts_df, out, topics.TopicSettings(topics=4, passes=10)
    ).collect()
    for post in distributions:
        assert {word.startswith("rare") for word in post.topic_words} == {
            post.post_id < 20
        }


@pytest.mark.parametrize("mixing", [1.0, 0.2])
def test_batched_lda_matches_mllib(spark, mixing):
    rng = random.Random(8)
    documents = [
        rng.choices("abcdefghijklmnop"[i % 3 * 4 :], k=rng.choice([0, 1, 5, 40, 900]))
        for i in range(200)
    ]
    words_df = spark.createDataFrame(
        spark.sparkContext.parallelize(zip(documents), 3), "words array<string>"
    )
    counts_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=64
    ).transform(words_df)
    priors = {
        "docConcentration": [mixing],
        "optimizeDocConcentration": False,
        "topicConcentration": 0.01,
    }
    mllib_model = LDA(
        k=3, maxIter=3, subsamplingRate=1.0, learningOffset=0.001, seed=5, **priors
    ).fit(counts_df)

    bag_col = lda.bag_of_words("features")
    model = lda.fit_topics(
        counts_df.select(bag_col.alias("bag")),
        64,
        3,
        3,
        mixing,
        smoothing=0.01,
        offset=0.001,
        seed=5,
    )
    assert model.topicsMatrix().toArray() == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-7
    )
    for row in (
        mllib_model.transform(counts_df)
        .withColumn("found", lda.infer_topics(spark, model, bag_col))
        .collect()
    ):
        assert row.found.mix == pytest.approx(row.topicDistribution.toArray(), rel=1e-7)


def test_topic_inference_is_batched_and_deduplicates_sampled_posts(
    spark, monkeypatch, out
):
    post_count = spark.sparkContext.accumulator(0)
    batch_count = spark.sparkContext.accumulator(0)

    def settle_spy(affinities, *args):
        post_count.add(len(affinities))
        batch_count.add(1)
        return lda._settle(affinities, *args)

    # The spy does not recurse: it only runs on executors, where the module is unpatched.
    monkeypatch.setattr(lda, "_settle", settle_spy)
    bodies = [
        " ".join(random.Random(i).sample("abcdefghijklmnopqrst", 4))
        for i in range(1_000)
    ]
    posts_df = spark.createDataFrame(
        enumerate(bodies), "id long, body string"
    ).withColumn("title", lit(""))
    distributions_df = topics.compute_topic_distributions(
        posts_df, out, topics.TopicSettings(topics=3, max_share=0.5, passes=2, starts=1)
    )
    assert distributions_df.dropna().count() == 1_000
    # Each pass samples 63% of the posts. The likelihood and the topic distributions each use all posts.
    assert post_count.value == pytest.approx(2 * 632 + 2 * 1_000, abs=100)
    assert post_count.value > 10 * batch_count.value


def test_default_feature_count_hashes_most_of_10k_words_without_collision(spark):
    words_df = spark.createDataFrame(
        [(list(map("".join, product("abcdefghij", repeat=4))),)], "words array<string>"
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=topics.TopicSettings().features,
    )
    assert (hasher.transform(words_df).first().features.values == 1).sum() > 7_000


@pytest.mark.parametrize(
    "query, rows",
    [
        (tagging.predict_question_tag, 2),
        (acceptance.predict_accepted_answer, 2),
        (segments.cluster_users_by_activity, 6),
    ],
)
def test_models_handle_tiny_and_empty_inputs(spark, awkward, empty, query, rows):
    assert query(spark, awkward).dropna().count() == rows
    assert query(spark, empty).isEmpty()


def test_topic_model_handles_tiny_and_empty_inputs(
    spark, awkward, empty, tmp_path, out
):
    report = topics.discover_post_topics_job(
        spark, table_path(awkward, "site_posts"), str(tmp_path / "model"), out, 2
    )
    assert spark.read.parquet(out).count() == 14 and 0 < len(report) <= 2
    assert topics.discover_post_topics(spark, empty).isEmpty()
