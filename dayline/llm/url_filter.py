"""Allowing and blocking URLs: rules first, and boosted trees for what no rule covers.

The URLs that rules decide are the labelled examples. Gradient-boosted trees
learn from lexical features of these URLs alone, without reading the pages, and
judge all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored

#: (rule, verdict): a host with the path that the URL's path must start with.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_blocked",
            "section_blocked")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, _PARTS, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that covers a URL, and its verdict; null where none does.

    A rule covers its host and all subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(covers, text).otherwise(rule), F.when(covers, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of a short text, in bits."""
    size = F.greatest(F.length(text), F.lit(1))
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(
        F.length(c) > 0, (lambda p: p * F.log2(p))((F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)).otherwise(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features that need no look beyond the URL itself."""
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {"length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "depth": count(path, "/[^/]"),
            "labels": count(host, r"[.]"), "digit_ratio": count(url, "[0-9]") / size, "hyphens": count(host, "-"),
            "entropy": _entropy(host), "parameters": count(url, "[?&][^?&=#]+=")}


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_examples: int = 20_000,
               trees: int = 15, depth: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The trees are fitted on about ``max_examples`` URLs under a rule at most,
    chosen by a hash of the URL, with equal weight for both verdicts; the
    statistics of host suffixes and of short first path sections (such as
    ``en``) cover all rows. If the
    rules give one verdict only, so do the trees; if they cover no URL, what is
    left is allowed. A null URL counts as empty. Rows stay as they are, repeated
    ones included; columns of the new names are replaced.
    """
    kept = pages.drop("host", "path", "rule", "verdict")
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    named = kept.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = named.withColumns({"rule": rule, "__ruled": verdict, "__suffix": F.substring_index("host", ".", -1),
                                "__section": F.regexp_extract("path", "^/([^/]{1,3})/", 1)})

    blocked = F.col("__ruled") == "block"
    count = lambda key: stored(judged.groupBy(key).agg(F.count("__ruled").alias("ruled"), F.count_if(blocked).alias("blocked")), key.strip("_"))
    suffixes, sections = count("__suffix"), count("__section")
    ruled, barred = suffixes.agg(F.sum("ruled"), F.sum("blocked")).first()
    if not ruled or barred in (0, ruled):
        rest = "block" if ruled and barred else "allow"
        return judged.withColumn("verdict", F.coalesce("__ruled", F.lit(rest))).drop("__ruled", "__suffix", "__section")
    share = (F.col("blocked") + 10 * barred / ruled) / (F.col("ruled") + 10)
    suffixes = suffixes.select("__suffix", share.alias("suffix_blocked"))
    sections = sections.select("__section", share.alias("section_blocked"))
    described = (judged.withColumns(lexical_features(url, F.col("host"), F.col("path")))
                 .join(suffixes, "__suffix").join(sections, "__section"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="__features").transform(described).drop(*FEATURES)

    chance = F.pmod(F.xxhash64("url"), F.lit(1 << 20))
    examples = (vectors.where(F.col("__ruled").isNotNull() & (chance < int(min(1.0, max_examples / ruled) * (1 << 20))))
                .select("__features", blocked.cast("double").alias("__label"),
                        F.when(blocked, ruled / barred).otherwise(ruled / (ruled - barred)).alias("__weight")))
    learner = GBTClassifier(featuresCol="__features", labelCol="__label", weightCol="__weight", predictionCol="__block", maxIter=trees, maxDepth=depth, seed=7)
    model = learner.setRawPredictionCol("__raw").setProbabilityCol("__probability").fit(stored(examples, "examples"))
    learned = F.when(F.col("__block") == 1.0, "block").otherwise("allow")
    return model.transform(vectors).select(*kept.columns, "host", "path", "rule", F.coalesce("__ruled", learned).alias("verdict"))
