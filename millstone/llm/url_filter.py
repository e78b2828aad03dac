"""URL filter: rules for hosts and paths first, gradient-boosted trees for all other URLs.

The trees see lexical features only: lengths, depth, digit share, entropy, hyphens,
number of parameters, and how often the host's suffix was bad among the labelled URLs.
Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled URLs that the trees are fitted on at most
SUPPORT = 20  # labelled URLs behind a suffix's share, so at most SAMPLE / SUPPORT suffixes
FEATURES = ("host_length", "path_length", "depth", "labels", "digit_share", "entropy", "hyphens", "parameters", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with host, path, suffix and the lexical features that need no labels."""
    whole = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.char_length(whole), F.lit(1))

    def share(letter: Column) -> Column:
        return F.char_length(F.regexp_replace(whole, F.concat(F.lit(r"[^\Q"), letter, F.lit(r"\E]")), F.lit(""))) / size

    letters = F.array_distinct(F.filter(F.split(whole, ""), lambda c: (c != "") & ~c.isin("\\")))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9))))
    return urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "host_length": F.char_length("host"),
        "path_length": F.char_length("path"),
        "depth": F.char_length(F.regexp_replace("path", "[^/]", "")),
        "labels": F.size(F.split("host", r"\.")),
        "digit_share": F.char_length(F.regexp_replace(whole, "[^0-9]", "")) / size,
        "entropy": entropy,
        "hyphens": F.char_length(F.regexp_replace("host", "[^-]", "")),
        "parameters": F.char_length(F.regexp_replace(whole, "[^=]", "")),
    })


@dataclass
class UrlModel:
    trees: GBTClassificationModel | None  # None allows all
    suffixes: DataFrame  # suffix, suffix_share
    share: float  # of bad URLs among all labelled ones, for other suffixes

    def prepared(self, featured: DataFrame) -> DataFrame:
        joined = featured.join(F.broadcast(self.suffixes), "suffix", "left").fillna(self.share, ["suffix_share"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)


def fit(labelled: DataFrame, url: str = "url", bad: str = "bad", sample: int = SAMPLE) -> UrlModel:
    """Trees from labelled URLs (``bad`` 0 or 1), on at most ``sample`` of them.  Without any, all URLs pass."""
    rows = labelled.select(F.col(url).alias("url"), F.col(bad).cast("double").alias("bad")).where("url is not null and bad in (0, 1)")
    rows = with_features(rows.orderBy(F.xxhash64("url"), "url").limit(sample)).cache()
    share = rows.agg(F.avg("bad")).first()[0]
    suffixes = rows.groupBy("suffix").agg(F.count("*").alias("n"), F.avg("bad").alias("suffix_share")).where(F.col("n") >= SUPPORT)
    model = UrlModel(None, suffixes.select("suffix", "suffix_share"), share or 0.0)
    if share is None:
        return model
    trees = GBTClassifier(featuresCol="features", labelCol="bad", maxIter=10, maxDepth=4, seed=3)
    model.trees = trees.fit(model.prepared(rows).select("features", "bad"))
    return model


def judge(urls: DataFrame, model: UrlModel, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``urls`` with host, path, the longest rule that fits (or null) and the verdict.

    Columns of these names are replaced.  A null URL fits no rule and is judged by its
    features, which are those of an empty text.
    """
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    boxed = urls.select(F.struct(*own).alias("row"), F.col(url).alias("url"))
    judged = model.prepared(with_features(boxed))
    judged = model.trees.transform(judged) if model.trees else judged.withColumn("prediction", F.lit(0.0))
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("row.*", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_trees).alias("verdict"))
