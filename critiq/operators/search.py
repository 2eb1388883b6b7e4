"""Searching reviews by phrases, best matches first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.text import NON_WORD
from critiq.session import stored

#: How fast repeated words stop adding to a score, and how much longer texts are marked down (BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text) -> Column:
    """The words of a text as they are written."""
    return F.filter(F.split(text, NON_WORD), lambda word: word != "")


def count_asked(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """How many ``times`` each ``document`` holds each ``word`` of ``asked``, from ``rows`` of documents with their ``words``.

    ``asked`` should be read from files: Spark then knows how small it is and takes it to the reviews, where it
    would otherwise shuffle every word of every review.
    """
    found = rows.select("document", F.explode("words").alias("word")).select("document", F.lower("word").alias("word"))
    return found.join(asked.select("word").distinct(), "word").groupBy("document", "word").agg(F.count(F.lit(1)).alias("times"))


def search_reviews(valid: DataFrame, phrases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` reviews that best match each phrase, by BM25 over title and text.

    ``phrases`` has one row per ``phrase``; letter case and repeated words in it do not matter. Reviews with
    the same title and text are one document, and ``reviews`` says how many there are. Documents with equal
    scores come in order of title and text.

    Only words of the phrases leave their rows: the words of all reviews meet the phrases' words before
    anything is shuffled. Documents go by a digest until the best are known.
    """
    asked = phrases.select("phrase", F.explode(F.array_distinct(F.transform(words_of("phrase"), F.lower))).alias("word")).distinct()
    asked = stored(asked, "asked")
    digest = F.unhex(F.sha2(F.concat(F.length("title").cast("string"), F.lit(":"), "title", "text"), 256)).alias("document")
    words = words_of(F.concat("title", F.lit(" "), "text"))
    rows = valid.select(digest, F.size(words).alias("length"), words.alias("words"))
    documents = stored(
        rows.groupBy("document").agg(F.any_value("length").alias("length"), F.count(F.lit(1)).alias("reviews")), "documents")
    totals = documents.agg(F.count(F.lit(1)).alias("of"), F.avg("length").alias("mean_length"))

    times = stored(count_asked(rows, asked).join(documents, "document").withColumn("times", F.col("times") / F.col("reviews")), "matches")
    rarity = times.groupBy("word").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(totals)).select(
        "word", "mean_length", F.log1p((F.col("of") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    relative = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    weight = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * relative)
    # Adding up in order of size gives documents with the same parts exactly the same score.
    score = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda total, part: total + part)
    scored = times.join(rarity, "word").withColumn("weight", weight).join(asked, "word").groupBy(
        "phrase", "document", "reviews").agg(score.alias("score"))

    # Scores that differ by less than a billionth count as equal.
    level = F.round(F.ln("score") * 1e9).cast("bigint")
    best = Window.partitionBy("phrase").orderBy(F.col("level").desc())
    ahead = stored(scored.withColumn("level", level).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= n), "best")
    texts = valid.select(digest, "title", "text").join(ahead.select("document").distinct(), "document").groupBy("document").agg(
        F.any_value("title").alias("title"), F.any_value("text").alias("text"))
    order = Window.partitionBy("phrase").orderBy(F.col("level").desc(), "title", "text")
    return ahead.drop("rank").join(texts, "document").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= n).select("phrase", "rank", "title", "text", "reviews", "score")
