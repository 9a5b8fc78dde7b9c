"""Which web pages to leave out, judged by their URLs alone.

Rules decide first: a rule names a host, with all its subdomains, and the start of
a path. Where none fits, a logistic regression decides. It counts the character
n-grams of host and path by hash, so it knows the words that spam likes in host
names without a list of hosts. It learns from a small table of labelled URLs.
"""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the number of counters they are hashed to.
LENGTHS, COUNTERS = (3, 4, 5), 1 << 16
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """What to do with URLs of a host, written like `example.org/es/`."""

    verdict: str
    pattern: str


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in small letters; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """The n-grams of a text between line ends, marked so that host and path don't mix."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))
    of = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))),
                               lambda at: F.concat(F.lit(mark), F.substring(whole, at, F.lit(n))))
    return F.concat(*[of(n) for n in LENGTHS])


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("__grams", F.array_distinct(F.concat(_grams(F.col("__host"), "h"), _grams(F.col("__path"), "p"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled URLs that comes with the library: label, url (invented ones)."""
    lines = (resources.files("shoplytics.llm") / "labelled_urls.csv").read_text("utf-8").splitlines()[1:]
    return spark.createDataFrame([tuple(line.split(",", 1)) for line in lines], "label string, url string")


def learn_filter(labelled: DataFrame) -> PipelineModel:
    """A model from rows of label (allow or block) and url; other labels and null URLs are ignored."""
    rows = labelled.where(F.col("label").isin(ALLOW, BLOCK) & F.col("url").isNotNull()).select(
        (F.col("label") == BLOCK).cast("double").alias("__label"), url_host(F.col("url")).alias("__host"), url_path(F.col("url")).alias("__path"))
    counter = HashingTF(inputCol="__grams", outputCol="__counts", numFeatures=COUNTERS, binary=True)
    regression = LogisticRegression(featuresCol="__counts", labelCol="__label", probabilityCol="__probability",
                                    rawPredictionCol="__raw", predictionCol="__prediction", regParam=0.01, standardization=False)
    # a small table: more tasks would only wait for each other in every iteration
    return Pipeline(stages=[counter, regression]).fit(_with_grams(rows).coalesce(1))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of verdict and pattern; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        name, slash, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, model: PipelineModel, rules: list[Rule] = (), url_column: str = "url") -> DataFrame:
    """pages with the columns host, path, rule, block_score and verdict (allow or block).

    Columns of pages that have one of these names are replaced. A null URL, or one
    without `://`, has an empty host and path and is judged by the model like any
    other. block_score is the model's probability that the URL is to be blocked,
    given also where a rule decides.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "block_score", "verdict")]
    parts = pages.select(*kept, url_host(F.col(url_column)).alias("__host"), url_path(F.col(url_column)).alias("__path"))
    scored = model.transform(_with_grams(parts))
    rule, score = fitting_rule(rules, F.col("__host"), F.col("__path")), vector_to_array("__probability")[1]
    return scored.withColumn("__rule", rule).select(
        *kept, F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__rule.pattern").alias("rule"), score.alias("block_score"),
        F.coalesce("__rule.verdict", F.when(score > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"))
