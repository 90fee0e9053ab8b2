"""URL filtering with a rule list and association rules learned from it.

Rules of the list decide the URLs they fit. Those URLs are labelled examples: FP-growth
mines which combinations of URL tokens go with "allow" or "block", and the confident ones
decide the URLs that the list leaves open. Each mined rule is posted in an index under its
rarest token, so a URL meets only the rules that share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.tables import ascii_lower, read_corpus, saved, text_or_empty

#: Listed rules: host, start of the path, verdict. A host stands for its subdomains too.
LISTED = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Least share of the labelled URLs that a token combination covers, least share of those
#: with the rule's verdict, and most tokens of a rule.
SUPPORT, CONFIDENCE, TOKENS = 0.005, 0.7, 3

#: Verdict where neither a listed nor a mined rule fits.
DEFAULT = "allow"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(text_or_empty(url), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path parts and query keys; numbers are alike."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    tag = lambda kind, parts: F.transform(F.array_remove(parts, ""), lambda x: F.concat(F.lit(kind), x))
    parts = F.split(F.regexp_replace(path, r"[0-9]+", "0"), "[/.]")
    keys = F.split(F.regexp_replace(query, r"=[^&]*", ""), "&")
    return F.array_distinct(F.concat(tag("host:", F.split(host, r"\.")), tag("path:", parts), tag("query:", keys)))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest listed rule that fits, as a struct of rule and verdict; null if none."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from ``labelled`` (tokens, verdict): anchor, tokens, verdict, confidence, support."""
    marked = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(marked)
    target = F.col("consequent")[0]
    rules = model.associationRules.where(
        target.startswith("=") & (F.size("antecedent") <= TOKENS) & ~F.exists("antecedent", lambda x: x.startswith("="))
    ).select(F.array_sort("antecedent").alias("rule_tokens"), F.substring(target, 2, 99).alias("verdict"), "confidence", "support")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("rule_tokens", F.explode("rule_tokens").alias("token"))
        .join(frequency, "token")
        .groupBy("rule_tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("anchor"))
    )
    return saved(rules.join(rarest, "rule_tokens"), "url-rules")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = LISTED) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rule`` is the listed rule that decided, else null. Of the mined rules that fit, the
    most confident wins, then the better supported one; without any the verdict is
    ``DEFAULT``. Null URLs have no tokens and get ``DEFAULT``. Rows may repeat.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path("url")
    parsed = pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "_rule": listed_rule(F.col("host"), F.col("path"), rules),
            "_tokens": url_tokens(text_or_empty("url"), F.col("host"), F.col("path")),
        }
    )
    decided, left = parsed.where("_rule is not null"), parsed.where("_rule is null")
    mined = mine_rules(decided.select(F.col("_tokens").alias("tokens"), "_rule.verdict"))
    found = (
        left.select("_tokens").distinct()
        .select("_tokens", F.explode("_tokens").alias("anchor"))
        .join(mined, "anchor")
        .where(F.size(F.array_except("rule_tokens", "_tokens")) == 0)
        .groupBy("_tokens")
        .agg(F.max(F.struct("confidence", "support", F.size("rule_tokens"), "rule_tokens", "verdict"))["verdict"].alias("verdict"))
    )
    rest = left.join(found, "_tokens", "left").withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.coalesce("verdict", F.lit(DEFAULT))}
    )
    columns = [*pages.columns, "host", "path", "rule", "verdict"]
    return decided.withColumns({"rule": F.col("_rule.rule"), "verdict": F.col("_rule.verdict")}).select(columns).unionByName(
        rest.select(columns)
    )


def filter_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_corpus(spark, base_dir, "pages").select("page_id", "url")).drop("url")
