"""Filter URLs by rules and, where no rule fits, by two character language models.

URLs that the rules accept train one model and those they reject another:
Markov models of variable order, in which each context's counts are smoothed
by the next shorter one. The difference of a URL's log-likelihoods under the
two, per character, decides; the threshold is calibrated on labelled URLs that
the models did not count.

Nulls and odd rows: a null URL, or one without ``://``, has an empty host and
path and fits no rule; a URL without text to judge is allowed, as are all where
the rules leave one of the classes empty; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sources.tables import read_table

#: (verdict, host with path): a rule holds for its host and all subdomains, and for paths that begin with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Characters of context in the longest model.
ORDER = 4
#: Weight of the shorter context's estimate, in counts.
SMOOTHING = 2.0
START, END = "\u0002", "\u0003"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host in lower case, path, and all that follows ``://``; empty where there is none."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), rest


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``verdict, rule`` of the longest rule that fits, else null."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    ranked = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ranked])


def character_grams(text: Column, order: int = ORDER) -> Column:
    """Each character of ``text``, and its end, with the ``order`` characters before it."""
    chars = F.split(F.concat(F.lit(START * order), text, F.lit(END)), "")
    return F.get(
        F.transform(
            F.array(F.filter(chars, lambda c: c != "")),
            lambda cs: F.transform(F.sequence(F.lit(1), F.size(cs) - order), lambda i: F.array_join(F.slice(cs, i, order + 1), "")),
        ),
        F.lit(0),
    )


def character_models(grams: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """``gram, ratio``: how much likelier, as a logarithm, a gram's last character is to the accepting model.

    ``grams`` has every gram once, with its counts ``allow`` and ``block``.
    Estimates are built from the shortest context to the longest; each is the
    longer context's counts, smoothed by the estimate of the one before.
    """
    classes = ("allow", "block")
    model = None
    for length in range(order + 1):
        counts_here = grams.groupBy(F.right("gram", F.lit(length + 1)).alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        counts_here = counts_here.withColumn("context", F.left("gram", F.lit(length)))
        totals = counts_here.groupBy("context").agg(*[F.sum(c).alias(f"{c}_total") for c in classes])
        level = counts_here.join(totals, "context").withColumn("shorter", F.right("gram", F.lit(length)))
        if model is None:
            uniform = F.lit(1.0 / 256)
            level = level.withColumns({f"{c}_before": uniform for c in classes})
        else:
            level = level.join(model.withColumnRenamed("gram", "shorter"), "shorter")
        model = level.select(
            "gram",
            *[((F.col(c) + smoothing * F.col(f"{c}_before")) / (F.col(f"{c}_total") + smoothing)).alias(f"{c}_before") for c in classes],
        )
    return model.select("gram", (F.ln("allow_before") - F.ln("block_before")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, order: int = ORDER, held_out: int = 5) -> DataFrame:
    """``pages`` (any columns beside ``url``) with ``host, path, rule, verdict, score, threshold``.

    One in ``held_out`` of the URLs that a rule decides sets the threshold:
    between the two classes' mean scores, nearer to the one that varies less.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score", "threshold")]
    host, path, rest = url_parts(F.col("url"))
    judged = pages.select(*own, host.alias("host"), path.alias("path"), F.translate(rest, UPPER, LOWER).alias("judged_text"))
    judged = judged.withColumn("judged_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    texts = judged.filter("judged_text <> ''").groupBy("judged_text").agg(
        F.count("*").alias("n"), F.max("judged_rule.verdict").alias("label")
    )
    fitted = F.pmod(F.xxhash64("judged_text"), F.lit(held_out)) != 0
    count = lambda label: F.sum(F.when(fitted & (F.col("label") == label), F.col("n")).otherwise(0))
    grams = texts.withColumn("gram", F.explode(character_grams(F.col("judged_text"), order)))
    seen = stored(grams.groupBy("gram").agg(count("allow").alias("allow"), count("block").alias("block")), "url-grams")
    scores = stored(
        grams.join(character_models(seen, order), "gram")
        .groupBy("judged_text")
        .agg(F.avg("ratio").alias("score"), F.first("label").alias("label")),
        "url-scores",
    )
    return (
        judged.join(scores.drop("label"), "judged_text", "left")
        .withColumn("threshold", F.lit(_threshold(scores.filter(~fitted))))
        .select(
            *own,
            "host",
            "path",
            F.col("judged_rule.rule").alias("rule"),
            F.coalesce("judged_rule.verdict", F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")).alias("verdict"),
            "score",
            "threshold",
        )
    )


def _threshold(scores: DataFrame) -> float:
    """Where a held-out URL is as many standard deviations from the one class's mean as from the other's."""
    found = {r["label"]: r for r in scores.filter("label is not null").groupBy("label").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(found) < 2:
        return float("-inf")
    (a, s), (b, t) = ((found[c]["mean"], found[c]["spread"] + 1e-6) for c in ("allow", "block"))
    return (a * t + b * s) / (s + t)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, with the rule that decides or the models' verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).drop("url")
