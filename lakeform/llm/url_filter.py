"""Judge web addresses: exact rules first, a learned classifier for the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16

#: (verdict, host/path prefix). A rule fits its host and all subdomains; the longest wins.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: Invented hosts of sites that sell, bet, track or spam.
UNWANTED_HOSTS = """
online-casino.test best-casino-bonus.test www.casino-games.test royalcasino.test casino24.test mega-casino.test
win-money-now.test www.bigwin.test win-prizes.test lotto-winner.test free-spins.test free-money.test www.free-gifts.test
free-iphone.test sports-bets.test bets-today.test www.betting-tips.test bet365days.test blog.best-bets.test
cheap-meds.test buy-pills-online.test www.diet-pills.test pills4u.test blog.pills-shop.test cheap-watches.test
www.cheap-replica.test cheap-bags.test cheap-viagra.test adult-dating.test www.adult-videos.test xxx-cams.test
hot-adult.test m.adult-chat.test sexy-adults.test ads-server.test click-ads.test www.ads-popunder.test m.ads-banner.test
track-clicks.test pixel-track.test www.ad-tracker.test usertrack.test link-farm.test content-farm.test click-farm.test
seo-spam.test www.spam-links.test spamblog.test blog.spam-pages.test payday-loans.test quick-loans.test crypto-doubler.test
cash-from-home.test miracle-cure.test cracked-software.test warez-keygen.test replica-rolex.test
""".split()

#: Invented hosts of ordinary sites.
WANTED_HOSTS = """
city-library.test www.museum.test university.test blog.gardener.test news-harbour.test m.weather.test recipes.test
www.school.test blog.cooking.test history.test science-today.test blog.traveller.test health-service.test sports-club.test
www.theatre.test open-data.test docs.software.test forum.bikes.test music.test www.parliament.test court.test rivers.test
birds.test astronomy.test www.bakery.test hotel-lindner.test railway.test blog.teacher.test archive.test www.dictionary.test
languages.test m.news.test poetry.test www.engineering.test law.test blog.painter.test townhall.test the-observer.test
www.northern-times.test thistle.test hearth.test www.orchard.test blog.thornton.test m.weatherly.test anthem.test
lantern.test www.harrington.test blog.winter.test m.heron.test thering.test nationstate.test www.stationery.test
""".split()

#: Paths as any site has them; every host of the training table comes with each.
PATHS = ["/", "/en/12", "/de/307.html", "/fr/45/", "/es/610", "/article/88"]

#: Invented paths that give away unwanted pages on any host.
UNWANTED_PATHS = ["/casino/7", "/buy-pills", "/free-spins/claim", "/adult/cams", "/betting/odds", "/spam/links"]


def host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The fitting rule as struct(verdict, rule), NULL if none fits."""
    fits = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, _, start = rule.partition("/")
        hit = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit("/" + start))
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits = F.when(hit, value) if fits is None else fits.when(hit, value)
    return F.lit(None).cast("struct<verdict:string,rule:string>") if fits is None else fits


def _grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams of host and path; digits all count as 0, and hosts and paths never share one."""
    name = F.concat(F.lit("^"), F.regexp_replace(host, "[0-9]", "0"), F.lit("$"))
    page = F.concat(F.lit("/"), F.regexp_replace(path, "[0-9]", "0"), F.lit("$"))

    def cut(text: Column, mark: str, n: int) -> Column:
        last = F.char_length(text) - (n - 1)
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*[cut(name, "h", n) for n in GRAM_SIZES], *[cut(page, "p", n) for n in GRAM_SIZES]))


def _features(df: DataFrame) -> DataFrame:
    with_grams = df.withColumn("_grams", _grams(F.col("host"), F.col("path")))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True).transform(with_grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: (url, blocked)."""
    rows = [(f"https://{h}{p}", 1.0) for h in UNWANTED_HOSTS for p in PATHS]
    rows += [(f"https://{h}{p}", 0.0) for h in WANTED_HOSTS for p in PATHS]
    rows += [(f"https://{h}{p}", 1.0) for h, p in zip(WANTED_HOSTS, UNWANTED_PATHS)]
    return spark.createDataFrame(rows, "url string, blocked double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on hashed n-grams, from a small table of (url, blocked 0 or 1)."""
    rows = _features(labelled.select("blocked", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))).coalesce(1)
    return LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.001, standardization=False, maxIter=60).fit(rows)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest fitting rule decides; without one the classifier blocks from a
    probability of 0.5. A NULL url, or one without ``://``, has an empty host
    and path and is judged like any other. Columns of these names are replaced.
    """
    found = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    names = {"featuresCol": "_features", "predictionCol": "_class", "probabilityCol": "_probability", "rawPredictionCol": "_raw"}
    scored = model.copy({getattr(model, k): v for k, v in names.items()}).transform(_features(found))
    from_model = F.when(F.col("_class") == 1.0, "block").otherwise("allow")
    return (
        scored.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce("_rule.verdict", from_model))
        .withColumn("block_probability", F.round(vector_to_array("_probability")[1], 6))
        .drop("_rule", "_grams", *names.values())
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every address of the ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train(labelled_urls(spark)), RULES).select("page_id", "host", "path", "rule", "verdict", "block_probability")
