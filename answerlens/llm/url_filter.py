"""URL filter: allow and block rules first, a character n-gram model for the rest.

Rules name a host (which covers its subdomains) and a path prefix; the longest
rule that fits decides.  A URL that no rule fits is judged by a logistic
regression over hashed character n-grams of host and path, trained from a
small labelled URL table.  Everything runs on Spark's built-in functions and
its machine-learning library, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words that hosts and paths of unwanted and of ordinary sites are made of.
# The labelled table pairs each with ordinary URL parts.
UNWANTED = (
    "casino", "poker", "slots", "roulette", "betting", "bets", "lottery", "jackpot", "winner", "win",
    "pills", "pharmacy", "viagra", "meds", "diet", "adult", "xxx", "dating", "escort", "webcam",
    "payday", "loans", "cash", "forex", "crypto", "replica", "cheap", "discount", "free", "spam",
    "farm", "ads", "adserver", "banner", "track", "tracker", "click", "popup", "warez", "torrent",
)
ORDINARY = (
    "news", "blog", "wiki", "docs", "library", "museum", "school", "college", "research", "journal",
    "science", "history", "travel", "garden", "kitchen", "recipes", "weather", "sports", "music", "books",
    "health", "city", "council", "forum", "support", "help", "archive", "events", "maps", "photos",
    "river", "north", "stone", "harbor", "meadow", "winter", "letter", "orchard", "bridge", "village",
)
ORDINARY_PARTS = (("www.", "com", "/en/120.html"), ("", "org", "/about/"), ("m.", "net", "/fr/7"), ("", "com", "/de/45/"))


def labelled_urls() -> list[tuple[str, str, float]]:
    """(host, path, label) rows made from the word lists; label 1 is unwanted.

    Most URLs are ordinary, so ordinary words are paired with more partners; both
    kinds get the same subdomains, endings and paths.
    """
    rows = []
    for words, label, partners in ((UNWANTED, 1.0, (1,)), (ORDINARY, 0.0, (1, 7, 11, 19))):
        for i, word in enumerate(words):
            for n in partners:
                other = words[(i + n) % len(words)]
                sub, top, path = ORDINARY_PARTS[(i + n) % 4]
                rows += [(f"{sub}{word}-{other}.example.{top}", path, label), (f"{word}.example.{top}", f"/{other}/{word}", label)]
    return rows


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def char_ngrams(host: Column, path: Column, sizes: Sequence[int] = (4, 5)) -> Column:
    """Character n-grams of ``^host$`` and ``^path$``, marked by where they stand."""
    return F.concat(*[_ngrams(mark, F.concat(F.lit("^"), text, F.lit("$")), n)
                      for mark, text in (("h", host), ("p", path)) for n in sizes])


def _ngrams(mark: str, text: Column, n: int) -> Column:
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))


def fit_url_model(spark: SparkSession, rows: Sequence[tuple[str, str, float]] | None = None,
                  buckets: int = 1 << 14) -> PipelineModel:
    """Train the n-gram logistic regression on labelled (host, path, label) rows."""
    literal = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(float(y)).alias("label"))
                        for h, p, y in (rows or labelled_urls())])
    table = (spark.range(1, numPartitions=1).select(F.inline(literal))
             .select("label", char_ngrams(F.col("host"), F.col("path")).alias("url_grams")))
    return Pipeline(stages=[
        HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.02, maxIter=60,
                           rawPredictionCol="url_raw", probabilityCol="url_probability", predictionCol="url_class"),
    ]).fit(table)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: PipelineModel, *,
                id_col: str = "page_id", url_col: str = "url", block_from: float = 0.5) -> DataFrame:
    """Judge every URL: id, ``host, path, rule, verdict, score``.

    ``rules`` holds (``allow`` or ``block``, host, path prefix).  A null URL, or
    one without ``://``, has an empty host and path and goes to the model; an
    empty URL has no known n-grams, so it is allowed.  Repeated rows are judged
    one by one, and other columns of ``pages`` are ignored, whatever their names.
    """
    parts = pages.select(F.col(id_col).alias("_id"), F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"),
                         F.coalesce(url_path(F.col(url_col)), F.lit("")).alias("path"))
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r[1:])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        action = F.when(fits, F.lit(kind)).otherwise(action)
    scored = model.transform(parts.withColumn("url_grams", char_ngrams(F.col("host"), F.col("path"))))
    score = F.when((F.col("host") == "") & (F.col("path") == ""), F.lit(0.0)).otherwise(
        vector_to_array("url_probability")[1])
    judged = F.when(score >= block_from, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(F.col("_id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(action, judged).alias("verdict"), score.alias("score"))
