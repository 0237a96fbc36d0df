"""Allow or block web pages by their address.

Rules for hosts and paths come first. Any other address is judged by
gradient-boosted trees over lexical features, trained on addresses that rules
have labelled. All of it runs as DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import checkpointed, ensure_checkpoint_dir, read_table

#: Host with subdomains, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Most labelled addresses that training reads.
SAMPLE_ROWS = 20_000
#: Weight of the overall share when a suffix has few labelled addresses.
SUFFIX_PRIOR = 20.0
FEATURES = ("url_chars", "host_chars", "path_chars", "depth", "host_parts", "digit_ratio", "entropy",
            "n_parameters", "n_marks", "secure", "suffix_blocked", "suffix_chars")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty without ``://``."""
    start = F.instr(url, F.lit("://"))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path``; a null address counts as an empty one."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.withColumns({
        "url_chars": F.length(url), "host_chars": F.length("host"), "path_chars": F.length("path"),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        "host_parts": F.size(F.split("host", r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "n_parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "n_marks": F.regexp_count(url, F.lit("[-_%=+~]")),
        "secure": url.startswith("https").cast("int"),
        "suffix": F.substring_index("host", ".", -1), "suffix_chars": F.length(F.col("suffix")),
    })


def classify(pages: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS, trees: int = 12) -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict`` and the trees' ``block_score``.

    ``pages`` needs ``page_id`` and ``url``; other columns are left out. The
    trees learn from at most ``sample_rows`` addresses that rules label, chosen
    by hash. If all those have one verdict, or there are none, addresses without
    a rule are allowed and have no score. Equal rows get equal verdicts.
    """
    host, path = address_parts(F.col("url"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    parts = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
             .withColumns({"rule": rule, "_says": says}))
    features = lexical_features(parts)
    labelled = features.where("_says is not null").withColumn("label", (F.col("_says") == "block").cast("double"))
    # Suffix statistics cover all labelled addresses, not only the sample.
    total = labelled.agg(F.avg("label")).first()[0]
    if total in (None, 0.0, 1.0):
        return parts.select("page_id", "host", "path", "rule", F.coalesce("_says", F.lit("allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("block_score"))
    suffixes = checkpointed(labelled.groupBy("suffix").agg(
        ((F.sum("label") + SUFFIX_PRIOR * total) / (F.count("label") + SUFFIX_PRIOR)).alias("suffix_blocked"))
        .withColumnRenamed("suffix", "_suffix"))

    def assembled(rows: DataFrame) -> DataFrame:
        rows = (rows.join(suffixes, F.col("suffix") == F.col("_suffix"), "left")
                .withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(total))))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    sample = checkpointed(labelled.orderBy(F.xxhash64("url"), "url").limit(sample_rows).repartition(4, "url"))
    ensure_checkpoint_dir(pages.sparkSession)
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=3, checkpointInterval=-1).fit(
        assembled(sample).select("features", "label"))
    from pyspark.ml.functions import vector_to_array

    score = F.round(vector_to_array("probability")[1], 9)
    return (model.transform(assembled(features)).withColumn("block_score", score)
            .select("page_id", "host", "path", "rule",
                    F.coalesce("_says", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "block_score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for every page's address."""
    return classify(read_table(spark, data_dir, "pages"))
