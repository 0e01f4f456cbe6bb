"""Identify document languages with a small recurrent network trained on the corpus's own labels.

Spark draws a bounded, class-balanced training sample. Inference reads every byte of every text in a single pass,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.gru import ByteTagger, train
from threadmill.llm.tasks import to_utf8_bytes, map_texts, slice_text_batches

UNDETERMINED_LANG = "und"
MAX_LANGUAGES = 1000

_EXCERPT_BYTES = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained tagger and the language for each label index. With no training rows, both are empty."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        pooled_probs = (
            self.tagger.pool(texts) if self.tagger else np.zeros((len(texts), 1))
        )
        for text, probs in zip(texts, pooled_probs):
            if self.languages and any(map(str.isalpha, text.decode(errors="replace"))):
                yield self.languages[probs.argmax()], float(probs.max())
            else:
                yield UNDETERMINED_LANG, 0.0


def fit_language_identifier(
    labelled_df: DataFrame,
    max_samples: int = 16_000,
    hidden: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train an identifier on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    The network is fitted on at most ``max_samples`` 64-byte excerpts taken at random offsets from random rows,
    roughly balanced across languages; languages with few rows contribute several excerpts per row. ``hidden`` is
    the hidden state size per direction. Eight is enough for a handful of languages; larger values are slower.
    """
    train_df = labelled_df.select(col("lang").cast("string"), "text").filter(
        "lang is not null"
    )
    counts = dict(train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    excerpts = (
        _sample_excerpts(
            train_df.filter(col("text").rlike(r"\p{L}")), counts, max_samples, seed
        )
        if counts
        else []
    )
    if not excerpts:
        return LanguageIdentifier((), None)
    languages, labels = np.unique([row.lang for row in excerpts], return_inverse=True)
    tagger = train(
        [bytes(row.excerpt) for row in excerpts],
        labels,
        len(languages),
        hidden,
        steps,
        seed,
    )
    return LanguageIdentifier(tuple(languages.tolist()), tagger)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *passthrough_cols: Column
) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_cols``, ``lang_pred`` and ``score`` for each input row.

    The score is the predicted language's mean probability over all bytes, so mixed-language texts score lower.
    Ties are broken by language name. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the identifier had no training data.
    """
    return map_texts(
        select_id_and_text(docs, *passthrough_cols),
        identifier.predict,
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language. Null IDs are allowed."""

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        predictions = (
            pred
            for batch in batches
            for pred in identifier.predict(to_utf8_bytes(batch["text"]))
        )
        return pa.array(
            [
                language != UNDETERMINED_LANG and score >= min_score
                for language, score in predictions
            ],
            "bool",
        )

    return docs.filter(is_identified(col("text").cast("string")))


def _sample_excerpts(
    df: DataFrame, counts: dict[str, int], max_samples: int, seed: int
) -> list:
    """Collect a sample stratified by language, keeping the excerpts with the lowest hash-based sampling keys.

    The range of each language's keys (``lot``) scales with its number of draws, which balances the sample.
    """
    lang_row_count = create_map(
        *(lit(part) for item in counts.items() for part in item)
    )[col("lang")]
    draws_per_row = ceil(max_samples / len(counts) / lang_row_count)
    hashed_df = df.select(
        "lang", col("text").cast("binary"), xxhash64(lit(seed), "text").alias("hash")
    )
    exploded_df = hashed_df.withColumn("draw", explode(sequence(lit(1), draws_per_row)))
    start = (
        pmod(
            xxhash64("draw", "hash"),
            greatest(length("text") - _EXCERPT_BYTES + 1, lit(1)),
        )
        + 1
    )
    excerpts_df = exploded_df.select(
        "lang",
        substring("text", start.cast("int"), _EXCERPT_BYTES).alias("excerpt"),
        (
            pmod(xxhash64("hash", "draw"), lit(2**52))
            / 2**52
            * lang_row_count
            * draws_per_row
        ).alias("lot"),
    )
    # Identical texts share a sampling key, so deduplicate to keep one large group from filling the whole sample.
    sampled_df = excerpts_df.filter(col("lot") <= max_samples / len(counts)).distinct()
    return sampled_df.orderBy("lot", "lang", "excerpt").limit(max_samples).collect()
