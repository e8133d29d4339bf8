"""Toxicity score: boosted trees over dense text features, calibrated to a probability.

The word list is learned from labelled documents, the trees from others and
the calibration from yet others, so none of them trusts what it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import materialize

MAX_TRAINING_ROWS = 30_000
LEXICON_WORDS = 500
MIN_WORD_DOCUMENTS = 3
NEAR_WORDS = 5
TOXIC_FROM = 0.7

SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer usted ustedes ti tus vosotros".split()
)
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"[^\W\d_]+(?:[*@$!0-9.\-_][^\W\d_]+)+|[^\W\d_]*[@$013457][^\W\d_]+", re.UNICODE)
WORD = re.compile(r"[^\W\d_]+", re.UNICODE)
FEATURES = ("lexicon_density", "lexicon_weight", "strongest_word", "near_second_person", "second_person", "capitals", "marks", "shouting", "disguised", "disguised_lexicon")


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all are 0 for a null or empty one."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    hits = [i for i, known in enumerate(map(lexicon.__contains__, words)) if known]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size = max(1, len(raw))
    disguised = DISGUISED.findall(text)
    plain = (re.sub(r"[\W\d_]", "", w.lower().translate(DISGUISES)) for w in disguised)
    found = [lexicon[words[i]] for i in hits] + [lexicon[w] for w in plain if w in lexicon]
    return [
        len(hits) / n,
        sum(found) / n,
        max(found, default=0.0),
        near / n,
        sum(map(SECOND_PERSON.__contains__, words)) / n,
        float(((raw >= 65) & (raw <= 90)).sum()) / size,
        float(((raw > 32) & (raw < 48)).sum()) / size,
        text.count("!") / size,
        len(disguised) / n,
        (len(found) - len(hits)) / n,
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``features`` beside the other columns of ``docs``, without the text."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)
    rest = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(text.as_py(), sent.value) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(values, pa.list_(pa.float64()))], [*rest, "features"])

    schema = docs.drop("text").schema.add("features", T.ArrayType(T.DoubleType()))
    return docs.select(*rest, "text").mapInArrow(measure, schema)


def toxic_words(labelled: DataFrame, size: int = LEXICON_WORDS) -> dict[str, float]:
    """The words most typical of toxic documents, with the logarithm of their odds as weight."""
    totals = labelled.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    words = labelled.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word <> ''")
    seen = words.groupBy("word").agg(F.sum("label").alias("t"), (F.count("*") - F.sum("label")).alias("c"))
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    top = seen.where(F.col("t") >= MIN_WORD_DOCUMENTS).withColumn("weight", weight).where("weight > 1").orderBy(F.desc(F.col("weight") * F.sqrt("t")), "word").limit(size)
    return {r.word: r.weight for r in top.collect()}


class ToxicityModel:
    """Word list, trees and calibration, fitted on labelled documents.

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (0 or 1). At most
    ``max_rows`` of its rows are used, chosen by a hash of the id. Where they
    hold only one class, every score is that class's share.
    """

    def __init__(self, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        order = F.xxhash64("doc_id", F.lit("toxicity"))
        chosen = labelled.where("label in (0, 1)").select("doc_id").orderBy(order, "doc_id").limit(max_rows)
        rows = labelled.where("label in (0, 1)").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
        rows = materialize(rows.select("text", F.col("label").cast("double").alias("label"), F.pmod(order, F.lit(10)).alias("part")))
        self.share = rows.agg(F.avg("label")).first()[0] or 0.0
        self.lexicon = toxic_words(rows.where("part < 5"))
        measured = materialize(with_features(rows.where("part >= 5"), self.lexicon)).withColumn("vector", array_to_vector("features"))
        trees, held_back = measured.where("part < 8"), measured.where("part >= 8")
        self.trees = self.curve = None
        if all(part.select("label").distinct().count() == 2 for part in (trees, held_back)):
            self.trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(trees.select("vector", "label"))
            self.curve = IsotonicRegression(featuresCol="raw_score", labelCol="label").fit(self._raw(held_back).select("raw_score", "label"))

    def _raw(self, measured: DataFrame) -> DataFrame:
        return self.trees.transform(measured).withColumn("raw_score", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every whole text; null texts count as empty."""
        docs = docs.select("doc_id", "text")
        if self.trees is None:
            return docs.select("doc_id", F.lit(float(self.share)).alias("score"))
        measured = with_features(docs, self.lexicon).withColumn("vector", array_to_vector("features"))
        scored = self.curve.setPredictionCol("score").transform(self._raw(measured))
        return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with labels learned from two thirds of the ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    scores = ToxicityModel(docs.join(labels, "doc_id")).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
