"""Block page addresses by mined association rules and by given host rules.

Addresses are split into tokens: the labels of the host and the words of the path.
Frequent-pattern growth over the addresses labelled as bad finds the token sets that a
fixed number of them share, however many addresses there are.  How sure such a set is
follows from counting the other labelled addresses that hold it.  Addresses are matched
through an inverted index: a rule is only tried on addresses that hold its first token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import saved

# Bad addresses that must share a rule's tokens.
MIN_ROWS = 30
MIN_CONFIDENCE = 0.6


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """The distinct labels of the host and words of the path, marked by where they stand."""
    labels = F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(F.lower(path_of(url)), r"[/._\-]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda t: ~t.isin("host:", "path:"))


def _holding(addresses: DataFrame, sets: DataFrame) -> DataFrame:
    """``rule`` and ``n_clean``, the addresses (``items``) that hold all ``tokens`` of each set, where there are any."""
    known = sets.select(F.explode("tokens").alias("token")).distinct()
    # Only tokens of some set matter; addresses that are equal in them are matched once.
    held = (addresses.select("address", F.explode("items").alias("token")).join(known, "token")
            .groupBy("address").agg(F.array_sort(F.collect_list("token")).alias("held"))
            .groupBy("held").agg(F.count("*").alias("n")))
    return (saved(held, "clean-urls").select("held", "n", F.explode("held").alias("first"))
            .join(sets.select("rule", "first", "tokens"), "first")
            .filter(F.size(F.array_except("tokens", "held")) == 0)
            .groupBy("rule").agg(F.sum("n").alias("n_clean")))


def _items(baskets: DataFrame, min_rows: int) -> DataFrame:
    """Tokens that at least ``min_rows`` bad addresses hold; those always found together there are one ``item``.

    ``tokens`` tells the item from clean addresses, of which ``n_clean`` hold them: one token
    where it does that as well as all of the item's.  ``n_bad`` addresses hold the item.
    """
    held = baskets.filter("bad").select("address", F.explode("items").alias("token"))
    where = [F.bit_xor(F.xxhash64("address", F.lit(seed))).alias(f"where{seed}") for seed in (1, 2)]
    together = saved(held.groupBy("token").agg(F.count("*").alias("n_bad"), *where).filter(F.col("n_bad") >= min_rows)
                     .groupBy("n_bad", "where1", "where2").agg(F.array_sort(F.collect_list("token")).alias("all"))
                     .select(F.col("all")[0].alias("item"), "all", "n_bad"), "url-items")
    tried = (together.select("item", F.explode("all").alias("first")).select("item", "first", F.array("first").alias("tokens"))
             .union(together.filter(F.size("all") > 1).select("item", F.col("all")[0], "all"))
             .withColumn("rule", F.struct("item", "tokens")))
    counted = (tried.join(_holding(baskets.filter("not bad"), tried), "rule", "left")
               .select("item", "tokens", F.coalesce("n_clean", F.lit(0)).alias("n_clean")))
    best = counted.groupBy("item").agg(F.min(F.struct("n_clean", F.size("tokens").alias("size"), "tokens")).alias("best"))
    return saved(together.join(best, "item").select("item", "n_bad", "best.tokens", "best.n_clean"), "counted-url-items")


def mined_rules(labelled: DataFrame, url_col: str = "url", bad_col: str = "bad", min_rows: int = MIN_ROWS,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token sets whose addresses are mostly bad: ``tokens``, ``first``, ``confidence``, ``n_rows``.

    At least ``min_rows`` bad addresses hold a rule's tokens; ``n_rows`` counts all labelled
    ones that do.  ``first`` is the token that the fewest bad addresses hold, under which
    the rule is indexed.  A rule is dropped when a part of its tokens already gives a rule
    at least as sure.  Addresses without a label are left out.

    Sets are grown from items, not tokens: many copies of one long address hold one item,
    where every subset of their tokens would be a set of its own.  Items that no clean
    address holds are rules as they are, since no further token makes them surer.
    """
    baskets = saved(labelled.filter(F.col(bad_col).isNotNull())
                    .select(F.monotonically_increasing_id().alias("address"), url_tokens(F.col(url_col)).alias("items"),
                            F.col(bad_col).alias("bad")), "labelled-urls")
    items = _items(baskets, min_rows)
    sets = items.filter("n_clean = 0").select(F.array("item").alias("items"), "n_bad")
    # An item's name is one of its tokens, and stands for all of them.
    unsure = saved(baskets.filter("bad").select("address", F.explode("items").alias("item"))
                   .join(items.filter("n_clean > 0"), "item")
                   .groupBy("address").agg(F.collect_list("item").alias("items")), "url-baskets")
    n = unsure.count()
    if n >= min_rows:
        # Half a row less, so that rounding never asks for one more.
        grown = FPGrowth(itemsCol="items", minSupport=max(min_rows - 0.5, 0) / n).fit(unsure).freqItemsets
        sets = sets.union(grown.select(F.array_sort("items"), "freq"))
    sets = saved(sets.withColumn("rule", F.monotonically_increasing_id()), "url-item-sets")
    rarest = F.min(F.struct(F.col("of.n_bad"), F.col("of.tokens")[0].alias("token")))
    tokens = (sets.select("rule", F.explode("items").alias("item"))
              .join(items.select("item", F.struct("n_bad", "tokens").alias("of")), "item")
              .groupBy("rule").agg(F.array_sort(F.flatten(F.collect_list("of.tokens"))).alias("tokens"),
                                   rarest["token"].alias("first")))
    sets = saved(sets.join(tokens, "rule"), "indexed-token-sets")
    n_rows = F.col("n_bad") + F.coalesce("n_clean", F.lit(0))
    found = saved(sets.join(_holding(baskets.filter("not bad"), sets), "rule", "left")
                  .select("rule", "items", "tokens", "first", (F.col("n_bad") / n_rows).alias("confidence"),
                          n_rows.alias("n_rows"))
                  .filter(F.col("confidence") >= min_confidence), "url-rules")
    part = found.select(F.col("items").alias("part"), F.col("confidence").alias("part_confidence"))
    # Every part that misses one item is looked up; parts of parts are rules in their turn.
    parts = found.filter(F.size("items") > 1).select("rule", "confidence", F.explode(F.transform(
        "items", lambda t: F.array_remove("items", t))).alias("part"))
    covered = parts.join(part, "part").filter("part_confidence >= confidence").select("rule").distinct()
    return saved(found.join(covered, "rule", "left_anti")
                 .select("tokens", "first", "confidence", "n_rows"), "pruned-url-rules")


def host_rule(url: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest given rule (``host/path``) that fits an address, and its verdict; null where none fits.

    A rule fits its host and all subdomains when the address's path starts with its path.
    """
    host, path = host_of(url), path_of(url)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        of, slash, rest = text.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def judged_urls(pages: DataFrame, mined: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the given ``rule`` that fits and the ``verdict``.

    Where no given rule fits, an address is blocked when it holds all tokens of a mined
    rule (``mined``), else allowed.  Null addresses and those without ``://`` have empty
    parts and are allowed.  Rows that repeat an id each get a row.
    """
    rule, verdict = host_rule(F.col(url_col), rules)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    # Addresses are matched once each, however many pages share them.
    tokens = rows.select("url").distinct().select("url", url_tokens(F.col("url")).alias("held"))
    hits = saved(tokens.select("url", "held", F.explode("held").alias("first"))
                 .join(mined.select("first", "tokens"), "first")
                 .filter(F.size(F.array_except("tokens", "held")) == 0)
                 .groupBy(F.col("url").alias("hit")).agg(F.min("tokens").alias("mined")), "url-hits")
    return rows.join(hits, F.col("url") == F.col("hit"), "left").select(
        F.col("id").alias(id_col), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        rule.alias("rule"), F.coalesce(verdict, F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"), "mined")
