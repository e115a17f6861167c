"""Filter pages by URL: an explicit rule list, then a model of spam-like addresses.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. Its bias is set and not
learned: such a table holds far more spam than the web does, and what the model
knows nothing about is to be allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import table

BUCKETS = 1 << 14

#: Rules of the crawl policy: host, start of the path, verdict.
CRAWL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Probability of spam of an address of which the model knows nothing.
PRIOR = 0.1

#: Made-up addresses that a crawl should skip. Their hosts are reserved for examples.
SPAM_URLS = """
http://buy-viagra-online.example/cheap/pills https://discount-pharmacy.example/no-prescription http://weight-loss-pills.example/order-now
https://generic-cialis.example/buy http://cheap-meds.example/tablets https://miracle-diet.example/fat-burner http://steroids-shop.example/cheap
https://casino-bonus.example/free-spins http://online-casino-slots.example/jackpot https://poker-win.example/bonus-code http://bet-now.example/betting/odds
https://roulette-club.example/play http://lucky-slots.example/casino https://lottery-winner.example/claim-prize http://sports-betting.example/bonus
https://xxx-videos.example/porn http://hot-girls-cams.example/adult https://free-porn.example/sex http://adult-dating.example/hookup https://nude-cams.example/live-sex
http://payday-loans.example/fast-cash https://instant-loan.example/no-credit-check http://debt-relief.example/apply-now https://bad-credit-loans.example/cash
http://replica-watches.example/rolex https://fake-handbags.example/louis-outlet http://cheap-jerseys.example/wholesale https://designer-outlet-sale.example/cheap
https://free-iphone.example/winner http://click-here-win.example/prize https://gift-card-generator.example/free http://you-won.example/claim-now
http://crack-keygen.example/download https://warez-torrents.example/full-version-free http://serial-keys.example/crack https://free-movies-download.example/torrent
https://get-rich-quick.example/make-money http://bitcoin-doubler.example/invest https://forex-signals.example/profit http://earn-cash-online.example/work-from-home
http://buy-followers.example/instagram-likes https://cheap-backlinks.example/seo-links http://link-farm.example/links/page9 https://seo-spam-network.example/backlinks
http://adserver-popup.example/banner https://click-tracker.example/ads/pixel http://popunder-ads.example/redirect https://spam-blog.example/auto-posts
""".split()
#: Ordinary addresses: public institutions, reference works, news, shops and code, and made-up private sites.
ORDINARY_URLS = """
https://www.loc.gov/collections/ https://www.gutenberg.org/ebooks/84 https://archive.org/details/texts https://www.who.int/news-room/fact-sheets
https://www.weather.gov/forecast https://www.nps.gov/yell/planyourvisit https://www.bnf.fr/fr/collections https://www.bundestag.de/dokumente https://www.boe.es/diario
https://www.ox.ac.uk/admissions/undergraduate https://www.mit.edu/research/ https://www.ethz.ch/en/studies.html https://www.uni-heidelberg.de/de/studium
https://www.nature.com/articles https://arxiv.org/abs/1706.03762 https://pubmed.ncbi.nlm.nih.gov/advanced https://www.jstor.org/journals https://plos.org/publish
https://www.theguardian.com/world/europe https://www.lemonde.fr/culture https://www.spiegel.de/politik https://elpais.com/economia https://www.reuters.com/markets
https://docs.python.org/3/library/re.html https://spark.apache.org/docs/latest https://www.postgresql.org/docs https://stackoverflow.com/questions https://www.kernel.org/doc
https://www.ikea.com/products/tables https://www.lego.com/themes https://www.imdb.com/title https://www.nationalgeographic.com/animals https://www.metmuseum.org/art
https://garden-notes.example/2019/05/tomatoes http://village-school.example/calendar https://anna-bakes.example/recipes/bread http://city-library.example/opening-hours
https://old-maps.example/archive/1850 http://bird-watching.example/blog/owls https://chess-club.example/results http://river-walks.example/routes/north
https://family-doctor.example/appointments http://folk-music.example/concerts https://physics-notes.example/lectures/optics http://local-history.example/page/12
""".split()


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as struct(rule, verdict), or null. A rule fits its host and all subdomains."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct character 3- to 5-grams of host and path; the two never share a gram.

    A leading "www." and the host's last label (com, org) say nothing about a site and are left out.
    """
    site, found = host.removeprefix("www."), set()
    for part, text in (("h", f"^{site.rpartition('.')[0] or site}$"), ("p", f"^{path}$")):
        for n in (3, 4, 5):
            found.update(crc32((part + text[i:i + n]).encode("utf-8", "replace")) % BUCKETS for i in range(len(text) - n + 1))
    return np.fromiter(sorted(found), dtype=np.int64, count=len(found))


def train_url_model(hosts: Sequence[str], paths: Sequence[str], spam: Sequence[int], epochs: int = 1000,
                    rate: float = 20.0, penalty: float = 1e-5, prior: float = PRIOR) -> np.ndarray:
    """Weights of the n-gram buckets, and the bias last. Gradient descent from zero, so reruns agree.

    Grams without a weight add nothing, so an unknown address gets the `prior`.
    """
    rows = [url_features(h, p) for h, p in zip(hosts, paths, strict=True)]
    used = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *rows]))
    x = np.zeros((len(rows), len(used)))
    for i, found in enumerate(rows):
        x[i, np.searchsorted(used, found)] = 1 / np.sqrt(max(1, len(found)))
    y, w, bias = np.asarray(spam, dtype=float), np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    for _ in range(epochs):
        w -= rate * (x.T @ (1 / (1 + np.exp(-x @ w - bias)) - y) / max(1, len(y)) + penalty * w)
    out = np.zeros(BUCKETS + 1)
    out[used], out[-1] = w, bias
    return out


def spam_probability(host: str, path: str, weights: np.ndarray) -> float:
    """Without a host there is nothing to judge, and the probability is 0."""
    if not host:
        return 0.0
    found = url_features(host, path)
    return float(1 / (1 + np.exp(-(weights[found].sum() / np.sqrt(max(1, len(found))) + weights[-1]))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url, spam (1 or 0)."""
    return spark.createDataFrame([(u, 1) for u in SPAM_URLS] + [(u, 0) for u in ORDINARY_URLS], "url string, spam int")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = (), threshold: float = 0.5,
                max_labelled: int = 10_000) -> DataFrame:
    """Judge every row of `pages` by its url: adds host, path, rule, spam_score and verdict.

    A fitting rule decides; else the model blocks at `threshold` and above.
    Null urls and those without `://` have an empty host and path, and are
    allowed, as no rule fits them and the model has nothing to judge. `labelled`
    (url, spam) is small by purpose: more than `max_labelled` rows are an error.
    Columns of `pages` with the names added here are replaced.
    """
    rows = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "spam").limit(max_labelled + 1).collect()
    if len(rows) > max_labelled:
        raise ValueError(f"more than {max_labelled} labelled URLs")
    weights = train_url_model([r.host for r in rows], [r.path for r in rows], [r.spam for r in rows])

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in parts:
            yield pd.Series([spam_probability(h, p, weights) for h, p in zip(host, path, strict=True)], dtype="float64")

    out = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    out = out.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("spam_score", score("host", "path"))
    return (out.withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("spam_score") >= threshold, "block").otherwise("allow"))).drop("_rule"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The crawl policy's verdict on every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, labelled_urls(spark), CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict", "spam_score")
