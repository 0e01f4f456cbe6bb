"""Mine collocations: phrases whose words co-occur far more often than chance would predict.

Everything here operates on the frequent-phrase table, which also contains every subphrase of its phrases. Common
words appear in very many phrases, so joins on subphrases are salted to handle the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    floor,
    log2,
    split,
    struct,
)

from threadmill.llm.frequent_phrases import count_frequent_phrases
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import materialize

SCORE_SCALE = 1_000_000

_BANDS_PER_DOUBLING = 16


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top_k`` collocations per ``lang``, with a 1-based ``rank`` and the columns of :func:`score_phrases`.

    Phrases are ranked by descending score, then descending count, then their UTF-8 bytes. ``lang_words`` is the total
    word count of the language. A null language becomes ``und``, a null text is treated as empty, texts are never
    truncated, and duplicate rows are counted each time. A language with no frequent phrases produces no rows.
    """
    counts = count_frequent_phrases(docs, min_count, max_words).counts
    scored = materialize(score_phrases(counts, subsumption_percent))
    ranked = top_k_per_group(
        _select_top_candidates(scored, top_k),
        ["lang"],
        [desc("score"), desc("count"), "phrase"],
        top_k,
    )
    totals = counts.filter("words = 0").selectExpr("lang", "count as lang_words")
    return ranked.join(totals, "lang").select(
        "lang", col("place").alias("rank"), *scored.columns[1:], "lang_words"
    )


def score_phrases(counts: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score multi-word phrases, returning ``lang``, ``phrase``, ``count``, ``left_count``, ``right_count`` and ``score``.

    Each two-way split scores ``SCORE_SCALE * count ** 2 // (left_count * right_count)``, computed exactly at any
    size. The lowest-scoring split is used, with ties going to the first. A phrase is dropped if a single longer
    frequent phrase accounts for at least ``subsumption_percent`` percent of its occurrences.
    """
    phrases = counts.filter("words > 1").withColumn("parts", split("phrase", " "))
    prefix = expr("slice(parts, 1, cut)")
    suffix = expr("slice(parts, cut + 1, words)")
    splits = phrases.withColumn("cut", expr("explode(sequence(1, words - 1))"))
    splits = splits.select(
        "lang",
        "phrase",
        "words",
        "count",
        "cut",
        _key(prefix).alias("left"),
        _key(suffix).alias("right"),
    )

    # Only one-word extensions need checking, since no longer extension can be more frequent.
    subphrase_key = expr(
        "explode(array(if(cut = words - 1, left, null), if(cut = 1, right, null))) as key"
    )
    extensions = (
        splits.filter("words > 2")
        .select(subphrase_key, "count")
        .dropna()
        .groupBy("key")
        .agg(F.max("count").alias("around"))
    )

    for side in ("left", "right"):
        side_counts = counts.select(
            _key(col("phrase")).alias(side), col("count").alias(f"{side}_count")
        )
        splits = salted_join(materialize(splits), side_counts, side)
    to_decimal = "cast({} as decimal(19, 0))".format
    score = expr(
        f"{to_decimal('count')} * count * {SCORE_SCALE} div ({to_decimal('left_count')} * right_count) as score"
    )
    weakest_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .withColumn("key", _key(col("phrase")))
    )
    not_subsumed = col("around").isNull() | (
        100 * col("around") < subsumption_percent * col("count")
    )
    filtered = scored.join(extensions, "key", "left").filter(not_subsumed)
    return filtered.select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "weakest.score",
    )


def _key(words: Column) -> Column:
    """Build a join key from the language and phrase. Phrases never contain the newline used as the separator."""
    return concat_ws("\n", "lang", concat_ws(" ", words))


def _select_top_candidates(scored: DataFrame, top_k: int) -> DataFrame:
    """Prefilter to the score bands that overlap each language's top k, so that ranking shuffles few extra rows."""
    band = floor(_BANDS_PER_DOUBLING * log2(col("score") + 1))
    band_sizes = scored.groupBy("lang", band.alias("band")).agg(
        count("*").alias("size")
    )
    rows_ahead = F.sum("size").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("size")
    top_bands = band_sizes.withColumn("ahead", rows_ahead).filter(col("ahead") < top_k)
    min_bands = top_bands.groupBy("lang").agg(F.min("band").alias("least"))
    return (
        lookup_join(scored, min_bands, "lang")
        .filter(band >= col("least"))
        .drop("least")
    )
