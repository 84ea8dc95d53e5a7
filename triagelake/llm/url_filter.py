"""Allow or block URLs: by rules, and by gradient-boosted trees where no rule fits.

Everything is DataFrame functions and Spark's own trees.  The features are lexical: lengths,
depth, digits, entropy, parameters, and how
common a host's last two labels are.  The trees learn from labelled URLs; by default a rule
that fits labels a URL, and a list of words in host names labels the others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.workspace import write_and_read

#: A host with its subdomains and the start of a path, and what happens to such URLs.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Words in host names of unwanted sites.
UNWANTED = ["ads-", "adult", "bets", "casino", "cheap", "pills", "poker", "porn", "replica", "spam", "viagra", "xxx"]
#: A host suffix with more than this share of all pages is joined apart from the others.
FREQUENT = 0.001
#: How likely the trees must find a URL to be one to block; a wrong block loses a page for good.
SURE = 0.8
#: Labelled URLs to learn from at most.
LABELLED_URLS = 20_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_length", "suffix_share"]


def parts(pages: DataFrame) -> DataFrame:
    """The pages with ``host`` and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.select("*", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                        path.alias("path"))


def rule_of(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical(pages: DataFrame) -> DataFrame:
    """The pages with their features.  Suffixes are counted over all pages."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: F.length(F.replace(url, c, F.lit(""))) / n
    entropy = F.aggregate(F.array_distinct("letters"), F.lit(0.0), lambda s, c: s - (1 - share(c)) * F.log2(1 - share(c) + 1e-12))
    own = pages.withColumn("letters", letters).withColumn("suffix", F.substring_index("host", ".", -2))
    total = max(1, pages.count())
    suffixes = write_and_read(own.groupBy("suffix").agg(F.count("*").alias("pages")), "host_suffixes")
    shares = suffixes.select("suffix", F.log2(F.col("pages") / total).alias("suffix_share"), (F.col("pages") > FREQUENT * total).alias("frequent"))
    # at most a thousand suffixes are frequent; those that hold many pages never meet in one task
    frequent = F.broadcast(shares.where("frequent").drop("frequent"))
    joined = own.join(frequent, "suffix").union(own.join(frequent, "suffix", "left_anti").join(shares.where("not frequent").drop("frequent"), "suffix"))
    return joined.select(
        *pages.columns, F.length(url).alias("url_length"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
        F.size(F.array_remove(F.split("path", "/"), "")).alias("depth"), F.size(F.split("host", r"\.")).alias("labels"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("digit_ratio"),
        F.regexp_count("host", F.lit("-")).alias("hyphens"), entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+")).alias("parameters"), F.length("suffix").alias("suffix_length"), "suffix_share")


def fit(labelled: DataFrame):
    """Trees that predict ``block`` (0 or 1) from the features; None if all labels are equal.

    Of more than ``LABELLED_URLS`` rows the same ones are used in each run.
    """
    some = labelled.orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS).select(*FEATURES, F.col("block").cast("double"))
    some = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(some).select("features", "block").persist()
    try:
        if some.select("block").distinct().count() < 2:
            return None
        return GBTClassifier(featuresCol="features", labelCol="block", maxDepth=4, maxIter=20, seed=7).setThresholds([1 - SURE, SURE]).fit(some)
    finally:
        some.unpersist()


def judge(pages: DataFrame, rules: dict[str, str] = RULES, label: Column | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each page.

    Null and malformed URLs have no host and no path; they fit no rule and are left to the trees.
    Repeated rows get a row each.  ``label`` gives a URL's label to learn from: 1 to block, 0 to
    allow, null for none.  By default it is the verdict of the rule that fits; without one, hosts with an
    unwanted word are to block.  Rules alone won't do, since they say nothing good of whole domains.
    If all labels are equal, URLs without a rule are allowed.
    """
    read = lexical(parts(pages.select("page_id", "url")).withColumn("rule", rule_of(rules)))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    known = F.coalesce(ruled == "block", F.col("host").rlike("|".join(UNWANTED))).cast("int")
    model = fit(read.withColumn("block", known if label is None else label).where("host != '' and block is not null"))
    if model is None:
        judged = read.withColumn("prediction", F.lit(0.0))
    else:
        judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(read))
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, by_trees).alias("verdict"))
