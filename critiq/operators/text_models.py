"""Learning from review text: recommendation, star rating and topics.

Features come from the review text and title only: words (runs of letters and
digits, lower-cased) hashed into a fixed-size term-frequency vector and
weighted by inverse document frequency. Hashing needs no vocabulary on the
driver, and every fit is a distributed aggregation (gradients, document
frequencies, cluster sums) whose size is fixed by the feature width, not by
the number of reviews.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.text import NON_WORD
from critiq.session import stored


def _document(df: DataFrame) -> DataFrame:
    return df.withColumn("_doc", F.concat_ws(" ", F.col("title"), F.col("text")))


def _term_frequencies(num_features: int) -> PipelineModel:
    """Words hashed into ``num_features`` counts (no fitting needed)."""
    return PipelineModel(
        stages=[
            RegexTokenizer(inputCol="_doc", outputCol="_words", pattern=NON_WORD, toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        ]
    )


def bounded_rows(train: DataFrame, most: int) -> DataFrame:
    """``train``, or about ``most`` rows of it, chosen by a hash of file and line, if it has more."""
    rows = train.count()
    if rows <= most:
        return train
    return train.where(F.pmod(F.xxhash64("source_file", "source_line"), F.lit(rows)) < most)


def _fit_on_terms(train: DataFrame, num_features: int, learner) -> PipelineModel:
    """Fits IDF weights and ``learner`` on term counts computed once.

    Tokenizing long texts is the costly step, so the training term vectors
    are kept while both fits pass over them, then released.
    """
    terms = _term_frequencies(num_features)
    kept = terms.transform(train).select("_tf", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2).fit(kept)
        model = learner.fit(idf.transform(kept))
    finally:
        kept.unpersist()
    return PipelineModel(stages=[*terms.stages, idf, model])


def held_out(df: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) split: held out are rows whose ``source_line`` divides by ``every``."""
    test = F.pmod(F.col("source_line"), F.lit(every)) == 0
    return df.where(~test), df.where(test)


def recommend_from_text(
    valid: DataFrame, num_features: int = 1 << 16, most_training_rows: int = 5_000_000
) -> DataFrame:
    """Scores held-out reviews with P(doRecommend = 'TRUE') from a logistic model.

    The model learns from up to about ``most_training_rows`` labelled reviews;
    every held-out review is scored.
    """
    labelled = _document(valid.where(F.col("doRecommend").isin("TRUE", "FALSE"))).withColumn(
        "label", F.when(F.col("doRecommend") == "TRUE", 1.0).otherwise(0.0)
    )
    train, test = held_out(labelled)
    model = _fit_on_terms(
        bounded_rows(train, most_training_rows), num_features,
        LogisticRegression(maxIter=25, regParam=0.001, elasticNetParam=0.0),
    )
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "source_file", "source_line", F.col("doRecommend").alias("label"),
        F.when(F.col("score") >= 0.5, "TRUE").otherwise("FALSE").alias("predicted"),
        F.col("score").cast("double").alias("score"),
    )


def rating_from_text(
    valid: DataFrame, num_features: int = 1 << 16, most_training_rows: int = 5_000_000
) -> DataFrame:
    """Predicts the star rating (1-5) of held-out reviews.

    A multinomial logistic model gives a distribution over the five ratings;
    the prediction is that distribution's median, the value that minimises
    the expected absolute error. The model learns from up to about
    ``most_training_rows`` labelled reviews; every held-out review is scored.
    """
    labelled = _document(valid.where(F.col("rating").between(1, 5))).withColumn(
        "label", F.col("rating").cast("double")
    )
    train, test = held_out(labelled)
    model = _fit_on_terms(
        bounded_rows(train, most_training_rows), num_features,
        LogisticRegression(maxIter=25, regParam=0.001, family="multinomial"),
    )
    scored = model.transform(test).withColumn("_p", vector_to_array("probability"))
    cumulative = F.transform(
        F.sequence(F.lit(1), F.lit(5)),
        lambda r: F.aggregate(F.slice("_p", 1, r + 1), F.lit(0.0), lambda a, x: a + x),
    )
    median = F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True)
    return scored.select(
        "source_file", "source_line", F.col("rating").alias("label"),
        F.coalesce(median, F.lit(5)).cast("double").alias("predicted"),
    )


def in_small_parts(terms: DataFrame, most_words: int) -> DataFrame:
    """The term vectors of ``terms``, dealt out anew if its parts hold more than about ``most_words`` words each.

    Stored terms are read in parts of a fixed size on disk, which take up many times that size as vectors.
    """
    parts = (terms.agg(F.sum(F.size("_words"))).first()[0] or 0) // most_words + 1
    vectors = terms.select("_tf")
    return vectors.repartition(parts) if parts > vectors.rdd.getNumPartitions() else vectors


def topic_clusters(
    valid: DataFrame, k: int = 8, num_features: int = 1 << 16, top_words: int = 10, words_a_task: int = 5_000_000
) -> DataFrame:
    """Groups reviews into ``k`` topics by the words of their text.

    All words count: texts become L2-normalised TF-IDF vectors over hashed
    words, clustered with k-means (cosine-like on unit vectors). Each review gets
    its topic and the topic's top words: those in most of its reviews, weighted by
    how rare they are elsewhere. Texts are tokenized once and their terms stored.
    A task of the clustering holds the vectors of about ``words_a_task`` words at most.
    """
    docs = valid.select("source_file", "source_line", F.col("text").alias("_doc"))
    terms = stored(_term_frequencies(num_features).transform(docs).drop("_doc"), "topic-terms")
    idf = IDF(inputCol="_tf", outputCol="_tfidf").fit(terms)
    vectors = PipelineModel(stages=[idf, Normalizer(inputCol="_tfidf", outputCol="features")])
    kmeans = KMeans(k=k, seed=7, maxIter=15, featuresCol="features", predictionCol="topic").fit(
        vectors.transform(in_small_parts(terms, words_a_task)))
    assigned = stored(
        kmeans.transform(vectors.transform(terms)).select("source_file", "source_line", "_words", F.col("topic").cast("int")), "topics"
    )
    words = assigned.select("topic", F.explode(F.array_distinct("_words")).alias("word")).groupBy("topic", "word").count()
    everywhere = F.sum("count").over(Window.partitionBy("word"))
    weighted = words.withColumn("weight", F.col("count") * F.ln(F.lit(idf.numDocs + 1) / (everywhere + 1)))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "word"))
    top = weighted.withColumn("place", place).where(F.col("place") <= top_words).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("topic_words")
    )
    return assigned.join(F.broadcast(top), "topic", "left").select(
        "source_file", "source_line", "topic", F.coalesce("topic_words", F.array().cast("array<string>")).alias("topic_words")
    )
