"""Allow and block rules for web addresses, matched by equi-join instead of pattern scans.

A rule names a host and a directory, such as ``example.net`` and ``/en/``. It covers that
host and its subdomains, for every path below the directory. Each distinct address is
expanded into its host suffixes times its directory prefixes, no deeper than the deepest
rule. The expansions meet the rules on a short hash prefix (32 bits, so the exchanged key
stays small); the full digests are then compared, and the longest matching rule decides.
Of two equally long rules, ``block`` wins.

Null addresses and addresses without ``://`` have an empty host and path, and no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.rows import carry, restore

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, whatever the locale."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(ascii_lower(found), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(found, F.lit(""))


def _last_parts(host: Column, most: int) -> Column:
    """Suffixes of a host of up to ``most`` labels, shortest first."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
        lambda n: F.concat_ws(".", F.slice(labels, -n, n)),
    )


def _directories(path: Column, most: int) -> Column:
    """Prefixes of a path that end in a slash, up to ``most`` of them, shortest first."""
    parts = F.split(path, "/")
    count = F.least(F.size(parts) - 1, F.lit(most))
    return F.when(
        count >= 1,
        F.transform(
            F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
            lambda n: F.concat(F.concat_ws("/", F.slice(parts, F.lit(1), n)), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def match_rules(urls: DataFrame, url: str, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct address that any rule fits.

    ``rules`` has ``host``, ``path`` (starting and ending with ``/``) and ``action``
    (``allow`` or ``block``). Returns ``url``, ``rule`` and ``action``.
    """
    labels, folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("path", "/")) - 1), F.lit(1)),
    ).first()
    known = rules.select(
        _digest(F.concat("host", "path")).alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        "action",
    ).withColumn("short", F.substring("rule_digest", 1, 8))
    found = (
        urls.select(F.col(url).alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
        .withColumn("host", F.explode(_last_parts(url_host(F.col("url")), labels)))
        .withColumn("folder", F.explode(_directories(url_path(F.col("url")), folders)))
        .select("url", _digest(F.concat("host", "folder")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
        .join(known, "short")
        .where(F.col("digest") == F.col("rule_digest"))
    )
    precedence = F.struct(F.length("rule"), F.col("action") == "block", F.col("rule"))
    return found.groupBy("url").agg(
        F.max_by(F.struct("rule", "action"), precedence).alias("best")
    ).select("url", "best.rule", "best.action")


def filter_urls(pages: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``url_verdict``: a struct of host, path, deciding rule and verdict.

    Pages that no rule fits get ``default``. All rows and columns of ``pages`` stay.
    """
    decided = match_rules(pages, url, rules)
    verdict = F.struct(
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("action", F.lit(default)).alias("verdict"),
    )
    return restore(pages, carry(pages, url=url).join(decided, "url", "left"), url_verdict=verdict)
