"""Judge web addresses: explicit rules first, then a logistic regression on pieces of host and path.

Addresses from one kind of site look alike, so character n-grams of host and path, hashed into a fixed
number of features, let a small labelled table speak for addresses it doesn't list. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 12
NGRAM = 4
MAX_TRAINING_ROWS = 4000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], value: str, host: str = "host", path: str = "path") -> Column:
    """The ``value`` (``name`` or ``verdict``) of the longest rule that fits, else null."""
    fits = [
        F.when(((F.col(host) == r.host) | F.endswith(F.col(host), F.lit("." + r.host))) & F.startswith(F.col(path), F.lit(r.path)), getattr(r, value))
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _features(addresses: DataFrame) -> DataFrame:
    """Adds ``features``: hashed n-grams of ``host`` and ``path`` between end marks, each kind on its own."""

    def grams(column: str) -> Column:
        text = F.concat(F.lit("^"), F.col(column), F.lit("$$$"))
        return F.transform(F.sequence(F.lit(1), F.length(text) - NGRAM + 1), lambda i: F.concat(F.lit(column), F.substring(text, i, F.lit(NGRAM))))

    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="features")
    return hashing.transform(addresses.withColumn("_grams", F.concat(grams("host"), grams("path")))).drop("_grams")


def fit_url_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LogisticRegressionModel | None:
    """Fit on ``(host, path, verdict)`` rows, at most ``max_rows`` picked by a hash of the address. None if they
    don't hold both verdicts."""
    rows = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).dropna()
    rows = _features(rows.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows)).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(regParam=0.01, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(
    pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel | None, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict, block_score)`` for every row of ``pages``.

    ``rule`` names the longest rule that fits, whose verdict holds; otherwise ``verdict`` is ``block`` where the
    model's probability reaches one half. A null address or one without ``://`` has an empty host and path
    and is judged by the model like any other. Without a model, addresses without a rule are allowed and have a null score."""
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("_id"), host.alias("host"), path.alias("path"))
    if model is None:
        rows = rows.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_features(rows))
        rows = scored.select("_id", "host", "path", vector_to_array("probability")[1].alias("block_score"))
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.select(
        F.col("_id").alias(id_column),
        "host",
        "path",
        matching_rule(rules, "name").alias("rule"),
        F.coalesce(matching_rule(rules, "verdict"), guess).alias("verdict"),
        "block_score",
    )
