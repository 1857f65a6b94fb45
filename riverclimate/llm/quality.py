"""Document quality by co-training a text classifier and a metadata classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.llm.tables import free_name, stored, uniform

#: Bytes that make one feature each: ASCII punctuation, space and line end.
MARKS = [b for b in range(128) if not chr(b).isalnum() and (b > 31 or b == 10) and b < 127]
SOURCES = 32


def text_features(text: str | None) -> np.ndarray:
    """Shares of marks, letters and digits, and how words and lines repeat; all but the last lie in [0, 1]."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / max(1, len(words))
    return np.concatenate([np.sqrt(counts[MARKS]), [
        counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum(), marked,
        len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
        min(1.0, len(raw) / max(1, len(words)) / 20), np.log1p(len(words)) / 10]]).astype(np.float32)


def _text_view(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_features(t) for t in batch], dtype=object)

    return features(text)


def _page_view() -> Column:
    """Language, source and length, as the table states them; missing values are a value of their own."""
    slot = lambda c, n: F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(n))
    one_hot = lambda c, n: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (slot(c, n) == i).cast("float"))
    length = F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")) / 10
    return F.concat(one_hot("lang", 8), one_hot("source", SOURCES), F.array(length.cast("float"), (length * length).cast("float")))


@dataclass
class QualityModel:
    """A classifier for each view, and one that calibrates and weighs the two."""

    text: LogisticRegressionModel
    page: LogisticRegressionModel
    both: LogisticRegressionModel


def _margin(model: LogisticRegressionModel, view: str) -> Column:
    """Log odds of good quality, with bounded coefficients written into the plan."""
    weights = F.array(*[F.lit(float(x)) for x in model.coefficients])
    return F.aggregate(F.zip_with(view, weights, lambda a, b: a * b), F.lit(float(model.intercept)), lambda a, x: a + x)


def _fit(rows: DataFrame, view: str, strength: float = 1e-4) -> LogisticRegressionModel:
    ready = rows.select(array_to_vector(F.col(view).cast("array<double>")).alias("features"), "label", "weight")
    return LogisticRegression(maxIter=40, regParam=strength, weightCol="weight").fit(ready)


def fit_quality(docs: DataFrame, labels: DataFrame, rounds: int = 2, confident: float = 0.98,
                labelled_rows: int = 50_000) -> QualityModel | None:
    """Co-train on ``docs`` (``doc_id, text, lang, source, n_chars``) and ``labels`` (``doc_id, quality`` 0 or 1).

    At most about ``labelled_rows`` labelled documents are used, chosen by a
    hash of their id; a fifth of each class is held out. In each round either view's
    classifier labels all other documents of which it is ``confident``, and
    these count half in fitting the other view. The held-out labels then fit
    how the log odds of both views combine. Repeated labels of a document
    count once, by their mean; NULL ones don't count. Fewer than two labelled
    documents of a class are an error, as no model could be fitted and held
    against anything. Returns None for a table without documents.
    """
    given = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("label"))
    share = min(1.0, labelled_rows / max(1, given.count()))
    given = given.where(uniform(3, F.col("doc_id")) < share)
    rows = docs.select("doc_id", _text_view(F.col("text")).alias("text_view"), _page_view().alias("page_view"))
    rows = stored(rows.join(given, "doc_id", "left"))
    # The window sees the labelled rows alone, whose number is bounded.
    place = F.row_number().over(Window.partitionBy("label").orderBy(uniform(4, F.col("doc_id")), "doc_id"))
    known = stored(rows.where("label is not null").withColumn("weight", F.lit(1.0)).withColumn("held", place % 5 == 1))
    train, held = known.where("not held").drop("held"), known.where("held")
    if train.select("label").distinct().count() < 2:
        if rows.isEmpty():
            return None
        raise ValueError("a quality model needs labels of at least two documents of each class")
    open_rows = rows.where("label is null")
    views = ("text_view", "page_view")
    models = {view: _fit(train, view) for view in views}
    edge = float(np.log(confident / (1 - confident)))
    for _ in range(rounds):
        odds = {view: _margin(models[view], view) for view in views}
        for view, other in (views, views[::-1]):
            taught = open_rows.withColumn("odds", odds[other]).where(F.abs("odds") > edge)
            taught = taught.withColumn("label", (F.col("odds") > 0).cast("double")).withColumn("weight", F.lit(0.5)).drop("odds")
            models[view] = _fit(train.unionByName(taught), view)
    pair = held.withColumn("odds", F.array(*[_margin(models[v], v) for v in views]))
    return QualityModel(models["text_view"], models["page_view"], _fit(pair, "odds", 1e-3))


def with_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality") -> DataFrame:
    """``docs`` with the probability of good quality from both views; without a model, as for an empty table, 1.

    NULL and empty texts are scored like any other.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))
    text_view = free_name(docs, "text_view")
    page_view = free_name(docs, "page_view")
    viewed = docs.withColumn(text_view, _text_view(F.col("text"))).withColumn(page_view, _page_view())
    a, b = (float(x) for x in model.both.coefficients)
    odds = _margin(model.text, text_view) * a + _margin(model.page, page_view) * b + float(model.both.intercept)
    return viewed.withColumn(name, 1 / (1 + F.exp(-odds))).drop(text_view, page_view)
