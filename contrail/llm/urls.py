"""Judge URLs: hand-written host and path rules first, mined token rules for the rest.

The URLs that the hand-written rules decide are labelled examples. FP-growth
mines the token combinations (site, top-level domain, first folder, query key
and so on) that go with "block" among them; combinations with enough support
and confidence become rules. An inverted index from token to rules finds the
rules whose tokens a URL has. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import small, staged

# (verdict, host, path): a rule fits its host and all subdomains where the path starts with the rule's; the longest wins.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*+)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest fitting rule, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """At most seven distinct tokens a URL: the fixed number bounds the combinations that mining can find."""
    part = lambda name, value: F.when(F.length(value) > 0, F.concat(F.lit(f"{name}="), value))
    return F.array_compact(F.array_distinct(F.array(
        part("top", F.substring_index(host, ".", -1)),
        part("site", F.substring_index(host, ".", -2)),
        part("sub", F.regexp_extract(host, r"^([^.]++)\.[^.]++\.[^.]", 1)),
        part("folder", F.translate(F.regexp_extract(path, r"^/([^/]++)/", 1), UPPER, LOWER)),
        part("type", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)),
        part("query", F.regexp_extract(url, r"\?([A-Za-z_]++)", 1)),
        part("scheme", F.regexp_extract(url, r"^([A-Za-z]++)://", 1)),
    )))


def _best_rules(combinations: DataFrame, index: DataFrame) -> DataFrame:
    """The strongest rule, found by the inverted index, for each token combination that any rule fits."""
    return (
        combinations.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "rule", "n_tokens", "confidence", "support").count()
        .where("count = n_tokens")
        .groupBy("tokens").agg(F.max(F.struct("confidence", "support", -F.col("n_tokens"), "rule")).alias("best"))
        .select("tokens", "best.rule", "best.confidence")
    )


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Inverted index (token, rule, n_tokens, confidence, support) of blocking rules mined from ``tokens`` and ``verdict``.

    Support is a share of the labelled rows, so the number of rules is bounded
    by the parameters, not by the data. A rule must also be the strongest one
    for that share of the blocked rows; weaker ones only restate it (all
    labelled URLs of a site may lie in one blocked folder). Without labelled
    rows there are no rules.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    tokens = F.array_sort("antecedent")
    block = model.associationRules.where(F.element_at("consequent", 1) == "verdict=block")
    index = staged(block.select(F.explode(tokens).alias("token"), F.concat_ws(" & ", tokens).alias("rule"), F.size(tokens).alias("n_tokens"), "confidence", "support"), "url-mined")
    blocked = staged(labelled.groupBy("tokens").agg(F.count("*").alias("rows"), F.count_if(F.col("verdict") == "block").alias("blocked")), "url-labelled")
    rows = blocked.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    needed = blocked.join(_best_rules(blocked, small(index, 300)), "tokens").groupBy("rule").agg(F.sum("blocked").alias("n")).where(F.col("n") >= min_support * rows)
    return staged(index.join(needed.select("rule"), "rule"), "url-rules")


def judge_urls(pages: DataFrame, rules=RULES, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Append host, path, rule, verdict, mined_rule and confidence to ``pages`` (column ``url``), in place of columns so named.

    A URL that no hand-written rule fits is blocked if a mined rule fits it,
    and allowed if not. Null URLs and those without ``://`` have empty host and
    path. Every row is judged alike wherever it is repeated.
    """
    rows = pages.select(F.struct("*").alias("row"), F.col("url"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("given", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    index = mine_rules(rows.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict")), min_support, min_confidence)

    # Tokens of no rule decide nothing, so URLs are judged once for each combination of rule tokens.
    known = [r[0] for r in index.select("token").distinct().collect()]  # 7 / min_support at most
    rows = rows.withColumn("tokens", F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>"))))
    fired = staged(_best_rules(rows.select("tokens").distinct(), small(index, 300)), "url-verdicts")
    judged = rows.join(small(fired, 400).withColumnsRenamed({"rule": "mined_rule"}), "tokens", "left")
    verdict = F.coalesce("given.verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("given.rule"), "verdict": verdict, "mined_rule": F.col("mined_rule"), "confidence": F.col("confidence")}
    return judged.select(*(F.col(f"row.`{c}`") for c in pages.columns if c.lower() not in new), *(v.alias(k) for k, v in new.items()))


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
