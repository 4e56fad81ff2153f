"""Word statistics as explode-and-count plans.

Tokens are counted with a grouped count, which Spark combines inside each task
before the shuffle, so frequent words cost one row per task in the exchange.
Filters on tokens run on the token arrays before the explode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import normalize, whitespace_tokens


def count_tokens(df: DataFrame, tokens: Column, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(word, count)`` over an array-of-tokens expression."""
    arr = tokens if keep is None else F.filter(tokens, keep)
    words = df.select(F.explode(arr).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(df: DataFrame, text: str, initials: list[str] | None = None) -> DataFrame:
    """Whitespace-token frequencies; case and punctuation kept.

    With ``initials`` only tokens whose first character is one of them count.
    """
    def starts_with_initial(w: Column) -> Column:
        return F.substring(w, 1, 1).isin(*initials)

    return count_tokens(df, whitespace_tokens(text), starts_with_initial if initials else None)


def normalized_words(text: str) -> Column:
    """Words of a text without punctuation marks, in lower case, split on spaces and tabs."""
    return F.filter(F.split(normalize(text), "[ \t]", -1), lambda w: w != "")


def keywords(df: DataFrame, document: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each document: ``(document, rank, word, tf, score)``.

    A word scores its count in the document (``tf``) times the logarithm of the number
    of documents with words over those that hold this word, rounded to 6 decimals. Ties
    go to the smaller word. Rows are counted before they are shuffled, and each task
    passes on only its best ``k`` words of a document.
    """
    counts = df.select(document, F.explode(normalized_words(text)).alias("word")).groupBy(document, "word").agg(F.count("*").alias("tf"))
    holders = counts.groupBy("word").agg(F.count("*").alias("df"))
    documents = counts.select(F.count_distinct(document).cast("double")).scalar()
    scored = counts.join(holders, "word").withColumn("score", F.round(F.col("tf") * F.log(documents / F.col("df")), 6))
    order = Window.partitionBy(document).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(document, "rank", "word", "tf", "score")


def ranked_word_count(df: DataFrame, text: str, prefix: str = "z") -> DataFrame:
    """Normalise, split on spaces and tabs, keep words starting with ``prefix``,
    and order by count descending."""
    counts = count_tokens(df, normalized_words(text), lambda w: w.startswith(prefix))
    return counts.orderBy(F.desc("count"), F.asc("word"))
