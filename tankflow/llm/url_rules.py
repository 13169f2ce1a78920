"""Allow and block verdicts for URLs, by given rules and by rules mined from them.

A given rule names a host and the start of a path.  URLs that such rules decide are
the labelled examples.  FP-growth finds combinations of URL tokens among them, and
those that nearly always come with one verdict become rules for the other URLs.

A mined rule is filed in an index under its rarest token.  Only URLs with that token
meet it, and it fires if they have its other tokens too.  All steps are Spark's own
operators; each distinct URL is judged once.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tankflow.llm.stages import Steps

_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase
#: Marks the verdict among the tokens of a labelled URL.
_VERDICT = "= "


def split_url(url: str) -> dict[str, str]:
    """SQL for host and path of a URL column; both are empty for null and without ``://``.

    The host is what follows the first ``://``, with A-Z in lower case, and the path
    what follows the host, up to a question mark or hash.
    """
    rest = f"substr({url}, instr({url}, '://') + 3)"
    known = f"coalesce(instr({url}, '://') > 0, false)"
    return {
        "host": f"IF({known}, translate(regexp_extract({rest}, '^[^/?#]*', 0), '{_UPPER}', '{_LOWER}'), '')",
        "path": f"IF({known}, regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')",
    }


#: Parts of the host by place from its end, then words of the path, as tokens of a URL.
TOKENS_SQL = r"""array_distinct(concat(
  transform(reverse(split(host, '\\.')), (part, i) -> concat('host ', i, ' ', part)),
  transform(filter(split(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9\\x80-\\x{10FFFF}]+'),
                   word -> word <> ''), word -> concat('path ', word))
))"""


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of rules (host, path, verdict) that fits each URL: url, rule, verdict.

    A rule fits its host and all subdomains where the path starts with the rule's.
    urls has distinct url, host and path.
    """
    parts = "split(host, '\\\\.')"
    domains = f"transform(sequence(1, size({parts})), i -> array_join(slice({parts}, i, size({parts})), '.'))"
    named = rules.selectExpr("host AS domain", "path AS start", "verdict", "concat(host, path) AS rule")
    found = urls.selectExpr("url", "path", f"explode(array_distinct({domains})) AS domain").join(named, "domain")
    best = F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")
    return found.where("startswith(path, start)").groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def frequent_tokens(labelled: DataFrame, *, least_support: float = 0.002) -> DataFrame:
    """What single tokens teach: token, verdict, support and same.

    ``labelled`` has a row (url, tokens, verdict) for each URL.  ``verdict`` is null if
    the URLs with the token disagree.  Such tokens that always come together teach the
    same and share one name, ``same``; they are told by two hashes summed over their URLs.
    """
    rows = labelled.count()
    hashes = [F.sum(F.xxhash64("url", F.lit(k)).cast("decimal(38,0)")).alias(f"hash{k}") for k in (0, 1)]
    counts = labelled.select("url", "verdict", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other"), *hashes
    )
    together = Window.partitionBy("n", "hash0", "hash1")
    return counts.where(F.col("n") >= math.ceil(least_support * rows)).select(
        "token", F.expr("IF(verdict = other, verdict, NULL)").alias("verdict"), (F.col("n") / rows).alias("support"),
        F.when(F.col("verdict") == F.col("other"), F.col("token")).otherwise(F.max("token").over(together)).alias("same"),
    )


def replace_tokens(urls: DataFrame, names: DataFrame) -> DataFrame:
    """urls (url, tokens, ...; a row for each URL) with each token replaced by its ``same``, without those where it is null."""
    tokens = urls.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    found = tokens.join(names.select("token", "same"), "token", "left")
    return found.groupBy(*[c for c in urls.columns if c != "tokens"]).agg(F.collect_set("same").alias("tokens"))


def mine_rules(labelled: DataFrame, *, least_support: float = 0.002, least_confidence: float = 0.95) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from rows with tokens and verdict.

    The tokens of a rule are together in at least the share ``least_support`` of the
    rows with its verdict, which has at least ``least_confidence`` of the rows that
    have them.  All tokens of a row teach, and combinations can double with each one that
    is frequent together with others.
    """
    marked = F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict")))
    mined = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(
        labelled.select(marked.alias("items"))
    )
    rules = mined.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
    verdict = F.substr(F.col("consequent")[0], F.lit(len(_VERDICT) + 1)).alias("verdict")
    return rules.select(F.array_sort("antecedent").alias("tokens"), verdict, "confidence", "support")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, verdict and mined_rule for each row of urls (url, tokens) on which a mined rule fires.

    The rule with the highest confidence decides, then support, fewer tokens and their order.
    """
    tokens = rules.select("*", F.explode("tokens").alias("token"))
    spread = tokens.groupBy("token").agg(F.max("support").alias("share"))
    rarest = F.min_by("token", F.struct("share", "token")).alias("token")
    index = tokens.join(spread, "token").groupBy("tokens", "verdict", "confidence", "support").agg(rarest)
    index = index.withColumnRenamed("tokens", "wanted")
    met = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    fired = met.where(F.size(F.array_except("wanted", "tokens")) == 0)
    rank = F.struct("confidence", "support", -F.size("wanted"), "wanted", "verdict")
    best = fired.groupBy("url").agg(F.max(rank).alias("best"))
    return best.select("url", "best.verdict", F.array_join("best.wanted", " + ").alias("mined_rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow", **mining: float) -> DataFrame:
    """pages (with a url column) plus host, path, rule, verdict and mined_rule.

    ``rule`` is the longest fitting rule of ``rules`` (host, path, verdict), and
    ``verdict`` is its verdict.  Where it is null, the best mined rule decides, named in
    mined_rule; where none fires, ``default`` holds.  Tokens that always come together
    in the examples stand for each other in mined rules.  Null URLs and those without a
    host get ``default`` too.  Repeated rows stay, and input columns with the names of
    new ones give way.
    """
    steps = Steps(pages.sparkSession, "url-rules")
    parts = split_url("url")
    urls = pages.where("url IS NOT NULL").select("url").distinct().selectExpr("url", *(f"{sql} AS {name}" for name, sql in parts.items()))
    given = match_rules(urls.where("host <> ''"), rules)
    judged = urls.where("host <> ''").join(given, "url", "left").selectExpr("url", f"{TOKENS_SQL} AS tokens", "rule", "verdict")
    judged = steps.write(judged, "judged")

    labelled = judged.where("rule IS NOT NULL")
    verdicts = judged.select("url", "rule", "verdict", F.lit(None).cast("string").alias("mined_rule")).where("rule IS NOT NULL")
    if not labelled.isEmpty():
        # A token whose URLs all agree outranks every combination with it, so only the others are combined.
        known = steps.write(frequent_tokens(labelled, **{k: v for k, v in mining.items() if k == "least_support"}), "known")
        alone = known.where("verdict IS NOT NULL").select(F.array("same").alias("tokens"), "verdict", F.lit(1.0).alias("confidence"), "support")
        mixed = steps.write(replace_tokens(labelled.select("url", "tokens", "verdict"), known.where("verdict IS NULL")), "mixed")
        mined = steps.write(mine_rules(mixed, **mining).unionByName(alone), "mined")
        fired = apply_rules(replace_tokens(judged.where("rule IS NULL").select("url", "tokens"), known), mined)
        verdicts = verdicts.unionByName(fired.select("url", F.lit(None).cast("string").alias("rule"), "verdict", "mined_rule"))
    verdicts = steps.write(verdicts, "verdicts")
    steps.drop(*(steps.written - {"verdicts"}))

    added = [*parts, "rule", "verdict", "mined_rule"]
    kept = [f"`{name}`" for name in pages.columns if name not in added]
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return pages.select(*kept).join(verdicts, "url", "left").select(
        *kept, *(F.expr(sql).alias(name) for name, sql in parts.items()), "rule", verdict, "mined_rule"
    )
