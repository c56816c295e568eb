"""Predict sentiment from the titles of articles that the provider left unscored.

The model is an elastic-net regression on hashed unigrams and bigrams, so its size is independent of the dataset size.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    when,
    zip_with,
)

from tickerloom.analytics.sentiment import provider_score
from tickerloom.feeds.news import NO_TITLE
from tickerloom.models.training import fit_and_save
from tickerloom.session import checkpoint

NUM_HASH_FEATURES = 1 << 16
HOLD_OUT_EVERY = 5

_PENALTY_EXAMPLES = 2


def _with_features(articles: DataFrame, n_features: int) -> DataFrame:
    words = col("words")
    next_words = F.slice(words, 2, array_size(words))
    terms = concat(
        words,
        zip_with(
            words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
        ),
    )
    tokenised = articles.withColumn(
        "words", regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(tokenised.withColumn("terms", terms)).drop(
        "words", "terms"
    )


def train_headline_model(scored_articles: DataFrame, model_path: str) -> None:
    """Train a model to predict the `actual` sentiment from `title`, and save it."""
    labelled = scored_articles.select("title", col("actual").alias("label"))
    examples = checkpoint(_with_features(labelled, NUM_HASH_FEATURES).drop("title"))
    # Weight the penalty as a fixed number of examples, so regularisation weakens as the training set grows.
    reg_param = _PENALTY_EXAMPLES / max(examples.count(), 1)
    estimator = LinearRegression(
        regParam=reg_param,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    fit_and_save(estimator, examples, NUM_HASH_FEATURES, model_path)


def score_headlines(articles: DataFrame, model_path: str) -> DataFrame:
    """Score each `title` with the saved model and add the `predicted` sentiment, clipped to [-1, 1]."""
    model = LinearRegressionModel.load(model_path)
    predicted = greatest(lit(-1.0), least(lit(1.0), "prediction")).alias("predicted")
    return model.transform(_with_features(articles, model.numFeatures)).select(
        *articles.columns, predicted
    )


def headline_sentiment_model(
    sentiments: DataFrame, news: DataFrame, model_path: str
) -> DataFrame:
    """Fit on the training split, then predict sentiment for unscored articles and a held-out evaluation set."""
    split = (
        when(provider_score().isNull(), "unscored")
        .when(col("news_id") % HOLD_OUT_EVERY == 0, "held_out")
        .otherwise("training")
    )
    titled_articles = sentiments.join(
        news.filter(~col("title").isin("", NO_TITLE)), "news_id"
    )
    dataset = checkpoint(
        titled_articles.select(
            "sentiment_id",
            "news_id",
            split.alias("kind"),
            provider_score().alias("actual"),
            "title",
        )
    )
    train_headline_model(dataset.filter(col("kind") == "training"), model_path)
    return score_headlines(dataset.filter(col("kind") != "training"), model_path).drop(
        "title"
    )
