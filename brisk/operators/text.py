"""Term statistics and vector features for documents held as token arrays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_counts(df: DataFrame, words: str, word_col: str = "word") -> DataFrame:
    """Occurrences of every distinct word over all rows' word arrays.

    Explode and count with a partial aggregate: frequent words are summed
    inside each map task before the shuffle.
    """
    return df.select(F.explode(words).alias(word_col)).groupBy(word_col).agg(
        F.count(F.lit(1)).alias("count")
    )


def term_frequency(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """Occurrences of each term in each document: (doc, term, tf)."""
    return df.select(doc, F.explode(tokens).alias("term")).groupBy(doc, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def document_terms(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """:func:`term_frequency` for one row per document. Terms are counted inside
    the row, so a task needs memory for one document, however many it reads."""

    def counted(words: Column) -> Column:
        first = F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i))
        count = lambda starts: F.transform(
            starts,
            lambda at, i: F.struct(
                F.get(words, at).alias("term"), (F.coalesce(F.get(starts, i + 1), F.size(words)) - at).cast("bigint").alias("tf")
            ),
        )
        return F.get(F.transform(F.array(F.filter(first, lambda i: i.isNotNull())), count), F.lit(0))

    # the one-element array gives the sorted words a name; they are sorted once
    return df.select(doc, F.inline(F.get(F.transform(F.array(F.array_sort(tokens)), counted), F.lit(0))))


def tf_idf(tf: DataFrame, doc: str, documents: int) -> DataFrame:
    """Weight ``tf`` by ``ln((N + 1) / (df + 1))`` with N = ``documents``.

    Document frequencies are one aggregate over the (doc, term) rows; joining
    them back lets Spark broadcast the vocabulary when it is small and
    otherwise shuffle on the term, with adaptive skew splitting for very
    common terms.
    """
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    n1 = float(documents + 1)
    return tf.join(dfreq, "term").select(
        doc, "term", "tf", (F.col("tf") * F.log(F.lit(n1) / (F.col("_df") + 1))).alias("tf_idf")
    )


def hashed_tf_idf(
    df: DataFrame, tokens: str, num_features: int = 1 << 18, normalize: bool = False
) -> DataFrame:
    """Hashed term counts in ``num_features`` slots weighted by the smoothed
    inverse document frequency, in column ``features``; scaled to unit length
    when ``normalize`` (which keeps long documents from dominating k-means)."""
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=num_features).transform(df)
    model = IDF(inputCol="_tf", outputCol="_weighted" if normalize else "features", minDocFreq=0).fit(hashed)
    out = model.transform(hashed).drop("_tf")
    if normalize:
        out = Normalizer(inputCol="_weighted", outputCol="features", p=2.0).transform(out).drop("_weighted")
    return out


def kmeans(df: DataFrame, k: int, seed: int = 1, features: str = "features"):
    """Euclidean k-means; returns the fitted model, or None for an empty input.
    With fewer distinct points than ``k`` there are fewer clusters; only the row
    solver allows that, the block solver fails on it."""
    if df.isEmpty():
        return None
    return KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", solver="row").fit(df)


def assign_clusters(df: DataFrame, model) -> DataFrame:
    """Each row with the ``cluster`` of its nearest centre (0 without a model)."""
    if model is None:
        return df.withColumn("cluster", F.lit(0))
    return model.transform(df)

