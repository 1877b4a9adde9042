"""Mixing: sample documents so that sources, languages and topics reach target shares of the tokens.

Documents fall into cells, one for each combination of source, language and
topic. Iterative proportional fitting (raking) rescales the cells' token
weights to one marginal after the other until all targets hold together. The
ratio of a cell's weight to its tokens is the probability with which its
documents are drawn; a cell that should weigh more than it has is kept whole,
and its documents carry a weight above 1.
"""

from __future__ import annotations

import logging
import uuid

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import extend, spare_name, words
from leadflow.sources.storage import work_dir

#: Up to so many cells (some 100 bytes each) are raked in memory on the driver; more of them in Spark.
DRIVER_CELLS = 100_000
_TOPIC_FEATURES = 512
_log = logging.getLogger(__name__)


def _topic_vectors(docs: DataFrame, text: str, into: str) -> DataFrame:
    spread, counts = (spare_name(docs.columns, n) for n in ("_spread", "_counts"))
    count = HashingTF(numFeatures=_TOPIC_FEATURES, inputCol=spread, outputCol=counts)
    return Normalizer(inputCol=counts, outputCol=into).transform(
        count.transform(docs.withColumn(spread, words(F.lower(text))))).drop(spread, counts)


def _fit(vectors: DataFrame, topics: int, seed: int) -> KMeansModel | None:
    # The solver for rows suits sparse vectors; left to choose, Spark first reads them all to see whether they are.
    return None if vectors.isEmpty() else KMeans(k=topics, seed=seed, featuresCol="vector", maxIter=10, solver="row").fit(vectors)


def learn_topics(docs: DataFrame, text: str = "text", topics: int = 8, seed: int = 0) -> KMeansModel | None:
    """Cluster the word counts of all documents that are not blank; None if there are none."""
    filled = docs.select(F.col(text).alias("text")).filter(F.length(F.trim("text")) > 0)
    return _fit(_topic_vectors(filled, "text", "vector").select("vector"), topics, seed)


def _nearest(rows: DataFrame, model: KMeansModel | None, vector: str, filled: Column, topic: str) -> DataFrame:
    cluster = spare_name(rows.columns, "_cluster")
    if model is None:
        return rows.drop(vector).withColumn(topic, F.lit(None).cast("int"))
    near = model.copy().setFeaturesCol(vector).setPredictionCol(cluster).transform(rows)
    return near.withColumn(topic, F.when(filled, F.col(cluster))).drop(vector, cluster)


def add_topic(docs: DataFrame, model: KMeansModel | None, text: str = "text", topic: str = "topic") -> DataFrame:
    """Add the nearest topic cluster of every document. NULL and blank texts have a NULL topic."""
    vector = spare_name(docs.columns, "_vector")
    return _nearest(_topic_vectors(docs, text, vector), model, vector, F.length(F.trim(text)) > 0, topic)


def label_documents(docs: DataFrame, text: str = "text", topic: str = "topic", tokens: str = "n_tokens", keep_text: bool = True,
                    topics: int = 8, seed: int = 0) -> DataFrame:
    """Learn topics from all documents, and add the topic and the number of words to each.

    The same as :func:`learn_topics` and :func:`add_topic`, but every text is
    split into words once: its counts are written, to a folder of this run under
    ``spark.checkpoint.dir``, and learned from and judged there. Columns of the
    added names are replaced; ``keep_text`` tells whether the text stays.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in (topic.lower(), tokens.lower()) and (keep_text or c != text)]
    vector, filled = spare_name([*docs.columns, tokens], "_vector"), spare_name(docs.columns, "_filled")
    counted = _topic_vectors(docs, text, vector).select(
        *kept, F.size(words(F.col(text))).cast("long").alias(tokens), F.coalesce(F.length(F.trim(text)) > 0, F.lit(False)).alias(filled), vector)
    path = f"{work_dir(spark)}/leadflow/topics/{uuid.uuid4().hex}"
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    model = _fit(counted.filter(filled).select(F.col(vector).alias("vector")), topics, seed)
    return _nearest(counted, model, vector, F.col(filled), topic).drop(filled)


def _category(column: str) -> Column:
    """A non-NULL string for every value, with NULL a category of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def evened_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares proportional to the tokens of every value raised to ``power``: below 1, small values gain."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), power).alias("part"))
    return totals.select(dimension, (F.col("part") / totals.agg(F.sum("part")).scalar()).alias("share"))


def _rake_in_memory(tokens: np.ndarray, values: list[np.ndarray], shares: list[np.ndarray], rounds: int, tolerance: float) -> tuple[np.ndarray, float]:
    """The cells' weights, and by which part of it a target was still missed at most; ``values`` numbers each cell's value in every dimension, ``shares`` has each cell's target there."""
    weight, total, off = tokens.copy(), tokens.sum(), 0.0
    for _ in range(rounds):
        off = 0.0
        for value, share in zip(values, shares):
            now = np.bincount(value, weight)[value]
            factor = np.divide(share * total, now, out=np.zeros_like(weight), where=now > 0)
            weight = weight * factor
            off = max(off, np.abs(factor[weight > 0] - 1).max(initial=0.0))
        if off <= tolerance:
            break
    return weight, off


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 20, tolerance: float = 1e-3) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that every dimension's weights follow its target shares.

    Each target has the dimension's column and ``share``. Weights add up to all
    tokens. Values without a target get weight 0. Rounds end when no value is
    off by more than ``tolerance`` of its target. If some still are after
    ``rounds`` rounds, as happens where targets contradict each other, a warning
    in the log says by how much.
    """
    def finish(weighed: DataFrame, off: float) -> DataFrame:
        if off > tolerance:
            _log.warning("raking missed a target by %.1f%% after %d rounds", 100 * off, rounds)
        return weighed

    if cells.count() <= DRIVER_CELLS:
        aimed = cells
        for i, (dimension, target) in enumerate(targets.items()):
            aimed = aimed.join(target.select(dimension, F.col("share").alias(f"share{i}")), dimension, "left")
        local = aimed.toPandas()
        local["weight"], off = _rake_in_memory(
            local["tokens"].to_numpy(float), [local[d].factorize(use_na_sentinel=False)[0] for d in targets],
            [local.pop(f"share{i}").fillna(0).to_numpy(float) for i in range(len(targets))], rounds, tolerance)
        rows = local[[*cells.columns, "weight"]].itertuples(index=False, name=None)
        return finish(F.broadcast(cells.sparkSession.createDataFrame(list(rows), extend(cells.schema, "weight double"))), off)

    total = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {dimension: target.checkpoint() for dimension, target in targets.items()}
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension, target in targets.items():
            now = cells.groupBy(dimension).agg(F.sum("weight").alias("now")).join(target, dimension, "left").select(
                dimension, F.when(F.col("now") > 0, F.coalesce("share", F.lit(0.0)) * total / F.col("now")).otherwise(0.0).alias("factor"))
            cells = cells.join(now, dimension).withColumn("weight", F.col("weight") * F.col("factor")).withColumn(
                "off", F.greatest("off", F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))).drop("factor")
        cells = cells.checkpoint()
        off = cells.agg(F.max("off")).first()[0] or 0.0
        cells = cells.drop("off")
        if off <= tolerance:
            break
    return finish(cells, off)


def mix_sources(docs: DataFrame, dimensions: list[str], tokens: str, targets: dict[str, DataFrame] | None = None,
                power: float = 0.7, seed: int = 0, repeat: bool = False) -> DataFrame:
    """Draw documents so that the drawn tokens follow the targets; add ``probability`` and ``weight``.

    ``targets`` has a table of (value as string, ``share``) for each dimension;
    those not given are the corpus shares evened out by ``power``. Documents
    with a ``weight`` above 1 should be repeated that often in training: their
    cell has fewer tokens than its target. With ``repeat`` they are repeated
    here: by the whole part of the weight, and once more by chance for the rest.

    A NULL value is a category of its own. Documents of 0 or NULL tokens weigh
    nothing and are drawn with their cell. Repeated rows are drawn one by one.
    An empty table gives an empty result. Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("probability", "weight")]
    cell = {d: spare_name(docs.columns, f"_{i}") for i, d in enumerate(dimensions)}
    luck = spare_name(docs.columns, "_luck")
    path = f"{work_dir(spark)}/leadflow/mixing/{uuid.uuid4().hex}"
    docs.select(*kept, *[_category(d).alias(c) for d, c in cell.items()], F.rand(seed).alias(luck)).write.parquet(path)
    schema = extend(docs.select(kept).schema, ", ".join([*(f"{c} string" for c in cell.values()), f"{luck} double"]))
    staged = spark.read.schema(schema).parquet(path)

    cells = staged.groupBy(*cell.values()).agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("tokens")).checkpoint()
    wanted = {c: (targets[d].select(_category(d).alias(c), "share") if targets and d in targets else evened_shares(cells, c, power))
              for d, c in cell.items()}
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    rates = rake(cells, wanted).select(*cell.values(), F.least(ratio, F.lit(1.0)).alias("probability"), F.greatest(ratio, F.lit(1.0)).alias("weight"))
    drawn = staged.join(rates, list(cell.values())).filter(F.col(luck) < F.col("probability"))
    if repeat:  # where a weight is above 1 all documents are drawn, so their luck is still even between 0 and 1
        times = F.when(F.col("weight") > 1, F.ceil(F.col("weight") - F.col(luck))).otherwise(1).cast("int")
        drawn = drawn.withColumn(luck, F.explode(F.array_repeat(F.lit(0), times)))
    return drawn.select(*kept, "probability", "weight")
