"""Allow and block rules for URLs, found by one sorted sweep over reversed hosts.

Written with its labels reversed, a host is a prefix of all its subdomains, so
each rule covers an interval of sorted keys and the intervals nest.  URLs and
rules are sorted together over range partitions.  While the sweep passes, a
stack with one slot per label count holds the latest rules met at that depth;
those whose host is a prefix of the URL's are the active ones.  Each partition
starts from the stack at the end of the ones before it, so no host, however
frequent, has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(name: Column) -> Column:
    """``a.example.net`` as ``net.example.a.``, a prefix of the keys of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


def apply_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of urls.

    rules has host, path (a prefix that the URL's path must start with) and
    verdict (allow or block).  A rule fits its host and all subdomains.  Of
    several that fit, the longest host and path wins; between equal rules with
    different verdicts, block wins.  Without one, rule is null and the verdict
    is ``default``.  Null URLs have an empty host and path and fit no rule, and
    rules with a null are ignored.  Repeated rows stay.  Columns of urls named
    host, path, rule or verdict are replaced.
    """
    complete = rules.select("host", "path", "verdict").dropna().where("host != ''").select(
        F.translate("host", _CAPITALS, _SMALL).alias("host"), "path", "verdict"
    )
    # Rules of one host travel as one entry; the stack is as deep as the longest rule host has labels.
    entries = complete.groupBy("host").agg(F.collect_set(F.struct("path", "verdict")).alias("rules")).select(
        host_key(F.col("host")).alias("_key"), F.size(F.split("host", r"\.")).alias("_depth"), F.struct("host", "rules").alias("_entry")
    )
    depth = entries.agg(F.max("_depth")).first()[0] or 1

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    # Rows of one host, null and repeated URLs among them, spread by all their columns; maps have no hash.
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in kept if "map<" not in urls.schema[c].dataType.simpleString()], F.lit(0))
    row = urls.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.pmod(mark, F.lit(1 << 30)).alias("_tie"))
    sites = row.withColumn("_key", host_key(F.col("host")))
    events = sites.unionByName(entries, allowMissingColumns=True).withColumn("_tie", F.coalesce("_tie", F.lit(-1)))
    # Written once, so that every later step sees the same partitions.
    cells = events.repartitionByRange("_key", "_tie").withColumn("_cell", F.spark_partition_id()).checkpoint()

    slots = [f"_slot{d}" for d in range(1, depth + 1)]
    opened = [F.when(F.col("_depth") == d, F.col("_entry")) for d in range(1, depth + 1)]
    ends = cells.groupBy("_cell").agg(*[F.max_by(o, F.when(o.isNotNull(), F.col("_key"))).alias(s) for o, s in zip(opened, slots, strict=True)])
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = ends.select("_cell", *[F.last(s, ignorenulls=True).over(before).alias(f"{s}_before") for s in slots])
    sweep = Window.partitionBy("_cell").orderBy("_key", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    swept = cells.select("*", *[F.last(o, ignorenulls=True).over(sweep).alias(s) for o, s in zip(opened, slots, strict=True)])

    stack = F.array_compact(F.array(*[F.coalesce(s, f"{s}_before") for s in slots]))
    active = F.filter(stack, lambda e: F.startswith(F.col("_key"), host_key(e["host"])))
    fitting = F.flatten(F.transform(active, lambda e: F.transform(
        F.filter(e["rules"], lambda r: F.startswith(F.col("path"), r["path"])),
        lambda r: F.struct(F.length(F.concat(e["host"], r["path"])).alias("size"), F.length(e["host"]).alias("host_size"), r["verdict"].alias("verdict"), F.concat(e["host"], r["path"]).alias("rule")),
    )))
    return (
        swept.where(F.col("_depth").isNull())
        .join(F.broadcast(carried), "_cell")  # one row per partition
        .withColumn("_best", F.array_max(fitting))
        .select("_row.*", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
    )
