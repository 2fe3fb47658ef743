"""Quality classifier with hierarchical empirical Bayes.

A logistic model turns features of a text into evidence for good prose. The site a document comes
from says more: sites differ in their share of good documents. That share is estimated for every
host and for every path of a host by grouped aggregation, and shrunk: paths towards their host,
hosts towards the whole corpus, the more the fewer documents they have. How much is itself
estimated from how much hosts differ, and paths from their own host. A document's posterior combines
its own evidence with the share of the other documents of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.logistic import Logistic, fit_logistic
from strata.llm.tables import sample_by_id, saved

N_FEATURES = 7
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*range(33, 39), 42, 43, 47, *range(60, 65), *range(91, 97), *range(123, 127)]] = True
STOPS = np.zeros(256, bool)
STOPS[[44, 46]] = True


def text_features(text: str) -> list[float]:
    """Length, distinct words, word length, and shares of letters, capitals, symbols and
    sentence marks. Whole text; an empty one has only zeros."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * N_FEATURES
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = counts[LETTERS].sum()
    return [
        float(np.log1p(len(words))),
        len(set(words)) / len(words) ** 0.9,
        min(len(raw) / len(words), 50.0),
        letters / len(raw),
        counts[CAPITALS].sum() / (letters + 1),
        counts[SYMBOLS].sum() / len(words),
        min(counts[STOPS].sum() / len(words), 2.0),
    ]


def _with_features(docs: DataFrame, host: str, path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_features(t.as_py() or "") for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], batch["path"], found], ["doc_id", "host", "path", "features"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    return rows.mapInArrow(run, "doc_id long, host string, path string, features array<double>")


def train(features: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> Logistic:
    """The document model, from at most `most_rows` labelled rows, chosen by a hash of the id."""
    labelled = features.join(labels.where("doc_id is not null and quality is not null").select("doc_id", "quality"), "doc_id")
    rows = sample_by_id(labelled, most_rows).select("features", "quality").toPandas()
    return fit_logistic(np.array(rows["features"].tolist(), float).reshape(len(rows), N_FEATURES), rows["quality"].to_numpy(float))


def _strength(share: Column, rows: Column, centre: Column, freedom: Column) -> Column:
    """Pseudo-count of a Beta prior by the method of moments over groups: the less the groups'
    shares differ from their `centre` beyond chance, the stronger the prior. `freedom` is each group's part
    in the degrees of freedom."""
    binomial = centre * (1 - centre)
    spread = F.sum(rows * (share - centre) * (share - centre)) - F.sum(freedom * binomial)
    ratio = F.sum(rows * binomial) / F.greatest(spread, 1e-6 * F.sum(rows))
    return F.least(F.lit(1e4), F.greatest(F.lit(2.0), ratio - 1))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """(doc_id, own_score, site_share, score) for every row of `docs`: the text's own
    probability of good quality, the share of good ones among its path's other documents, and both combined.

    NULL texts count as empty; NULL hosts and paths are a site of their own; repeated rows give
    repeated rows; other columns are ignored; an empty table gives an empty result. Without labels of both classes every text has the
    same own score."""
    features = saved(_with_features(docs, host, path), "quality-features")
    model = train(features, labels)
    terms = F.lit(model.intercept - float(np.sum(model.mean / model.scale * model.weights)))
    for i, weight in enumerate(model.weights / model.scale):
        terms = terms + F.col("features")[i] * float(weight)
    own = features.select("doc_id", "host", "path", terms.alias("evidence"), (1 / (1 + F.exp(-terms))).alias("own"))

    paths = saved(own.groupBy("host", "path").agg(F.sum("own").alias("good"), F.count(F.lit(1)).alias("n")), "quality-sites")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"), F.count(F.lit(1)).alias("paths"))
    sites = saved(
        paths.join(hosts.withColumnRenamed("host", "site_host"), F.col("host").eqNullSafe(F.col("site_host")))
        .select("site_host", F.col("path").alias("site_path"), "good", "n", "host_good", "host_n", "paths"),
        "quality-shares",
    )
    path_rate, host_rate = F.col("good") / F.col("n"), F.col("host_good") / F.col("host_n")
    overall = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else overall
    pulls = sites.agg(
        _strength(host_rate, F.col("n"), F.lit(overall), 1 / F.col("paths")).alias("host"),
        _strength(path_rate, F.col("n"), host_rate, 1 - 1 / F.col("paths")).alias("path"),
    ).first()
    scored = own.join(sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
    # The document itself is left out: its evidence counts once.
    others = lambda good, n, pull, towards: (F.col(good) - F.col("own") + pull * towards) / (F.col(n) - 1 + pull)
    host_share = others("host_good", "host_n", pulls["host"] or 2.0, F.lit(overall))
    scored = scored.withColumn("site_share", others("good", "n", pulls["path"] or 2.0, host_share))
    log_odds = F.col("evidence") + _log_odds(F.col("site_share")) - _log_odds(F.lit(float(overall)))
    return scored.select("doc_id", F.col("own").alias("own_score"), "site_share", (1 / (1 + F.exp(-log_odds))).alias("score"))
