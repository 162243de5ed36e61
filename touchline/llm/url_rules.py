"""Allow and block urls by host and path rules, with a sort-merge range join.

Host labels are reversed into a key (``www.example.net`` becomes ``net/example/www/``), so that a host and all
its subdomains form one interval of the sorted keys. The intervals of several rules are nested or apart. A sweep
over their sorted ends keeps a stack of the open rules; between two ends the stack is constant. Sorting the
urls' keys among those ends then gives each url its stack, from which the longest rule with a fitting path wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import read

#: (verdict, host, path)
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each ended by ``/``, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def rule_segments(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``key``, ``stack``: from this key up to the next row's, ``stack`` holds the open rules, outermost first.

    ``rules`` is configuration held in memory by the caller; the sweep over its sorted ends is one fold.
    """
    table = spark.createDataFrame(rules, "verdict string, host string, path string").dropDuplicates(["host", "path"])
    key = host_key(F.col("host"))
    by_host = table.groupBy(key.alias("low")).agg(F.collect_list(F.struct("host", "path", "verdict")).alias("rules"))
    # "0" follows "/" in code-point order, so the interval of "net/" ends at "net0".
    high = F.concat(F.expr("left(low, length(low) - 1)"), F.lit("0"))
    ends = by_host.select(F.explode(F.array(
        F.struct(F.col("low").alias("key"), F.lit(1).alias("opens"), "rules"),
        F.struct(high.alias("key"), F.lit(0).alias("opens"), "rules"))).alias("end"))
    swept = ends.agg(F.array_sort(F.collect_list("end")).alias("ends")).select(F.expr("""
        aggregate(ends,
            named_struct('stack', slice(transform(ends, e -> e.rules), 1, 0), 'out', slice(transform(ends, e -> named_struct('key', e.key, 'stack', array(e.rules))), 1, 0)),
            (a, e) -> named_struct(
                'stack', if(e.opens = 1, concat(a.stack, array(e.rules)), slice(a.stack, 1, size(a.stack) - 1)),
                'out', concat(a.out, array(named_struct('key', e.key, 'stack',
                    if(e.opens = 1, concat(a.stack, array(e.rules)), slice(a.stack, 1, size(a.stack) - 1)))))),
            a -> a.out)""").alias("out"))
    steps = swept.select(F.posexplode("out").alias("at", "step"))
    # Where one interval ends as the next begins, the last step at that key holds.
    return steps.groupBy("step.key").agg(F.flatten(F.max_by("step.stack", "at")).alias("stack"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", splits: int = 0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for their ``url``.

    Urls are dealt by hash over ``splits`` sorted sweeps (default: as many as shuffle partitions), each of which
    also gets the few rule segments; so neither a hot host nor a hot domain gathers in one task. Of the fitting
    rules the longest wins (host and path together, then the longer host); with none, ``rule`` is null and
    ``verdict`` is ``default``. Null urls and urls without ``://`` have empty host and path. Repeated rows stay;
    columns of ``pages`` that are named like a result column are replaced.
    """
    spark = pages.sparkSession
    splits = splits or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(
        F.struct(*kept).alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("split", F.pmod(F.xxhash64("page"), F.lit(splits)))
    segments = rule_segments(spark, rules).withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    merged = urls.withColumn("is_url", F.lit(1)).unionByName(segments.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    open_rules = F.last("stack", ignorenulls=True).over(
        Window.partitionBy("split").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0))
    fitting = F.expr("""
        array_max(transform(filter(open_rules, r -> startswith(path, r.path)),
            r -> named_struct('chars', length(r.host) + length(r.path), 'host_chars', length(r.host), 'rule', concat(r.host, r.path), 'verdict', r.verdict)))""")
    return (merged.withColumn("open_rules", open_rules).where("is_url = 1").withColumn("won", fitting)
            .select("page.*", "host", "path", "won.rule", F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the default rules on every url of ``pages``."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), DEFAULT_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
