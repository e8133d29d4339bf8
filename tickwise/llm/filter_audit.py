"""How text filters interact: what each removes, hides and loses in every order of application.

Each document becomes a bit mask of the filters that it fails, and equal masks
are counted together. A recursive query then extends every order by one unused
filter at a time. It looks only at these counts, so its cost doesn't depend on
the number of documents.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import materialize

# The letter of each filter and its bit in a document's mask.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKS = "[#$%&*|]"
COUNTS = ("docs", "good", "toxic")

ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, filter, applied, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), f.letter, o.applied | f.bit, o.step + 1,
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (o.applied | f.bit) = 0, x.docs, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & f.bit > 0 AND x.failed & o.applied = 0, x.docs, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & f.bit > 0 AND x.failed & o.applied > 0, x.docs, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed = f.bit, x.docs, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & f.bit > 0 AND x.failed & o.applied = 0, x.good, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & f.bit > 0 AND x.failed & o.applied = 0, x.toxic, 0L))
  FROM orders o JOIN {filters} f ON o.applied & f.bit = 0 JOIN {cells} c ON c.part = o.part
)
SELECT * FROM orders WHERE step > 0 LIMIT ALL
"""


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (the mask of filters A to D) and a ``digest`` of every whole text."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    measured = texts.withColumn("words", words).select(
        "doc_id",
        "part",
        F.size("words").alias("n"),
        F.size(F.array_distinct("words")).alias("distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("capitals"),
        F.length("text").alias("characters"),
        F.col("text").rlike(MARKS).alias("marked"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    fails = {
        "A": F.col("n") < MIN_WORDS,
        "B": 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("n"),
        "C": 100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("characters"),
        "D": F.col("marked"),
    }
    failed = sum((F.when(fail, FILTERS[letter]).otherwise(0) for letter, fail in fails.items()), F.lit(0))
    return measured.select("doc_id", "part", failed.alias("failed"), "digest")


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` with its ``cells``: documents, good and toxic ones for each mask that occurs.

    All copies of a text fail filter E but those with the smallest id. Rows of
    one id are counted together first, then those of one text, so a text that
    a large share of the documents repeat is summed before it is shuffled.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    marked = text_failures(docs).join(marks, "doc_id", "left")
    rows = marked.groupBy("doc_id", "digest", "part", "failed").agg(F.count("*").alias("docs"), *(F.count(c).alias(c) for c in COUNTS[1:]))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    texts = rows.groupBy("digest", "part", "failed").agg(
        F.min(F.struct(place.alias("place"), *COUNTS)).alias("first"), *(F.sum(c).alias(c) for c in COUNTS)
    )
    least = texts.groupBy("digest").agg(F.min("first.place").alias("least"))
    texts = texts.join(least, "digest").withColumn("original", F.col("first.place") == F.col("least"))
    first: dict[str, Column] = {c: F.when(F.col("original"), F.col(f"first.{c}")).otherwise(0) for c in COUNTS}
    both = F.array(
        F.struct("failed", *(first[c].alias(c) for c in COUNTS)),
        F.struct(F.col("failed").bitwiseOR(FILTERS["E"]).alias("failed"), *((F.col(c) - first[c]).alias(c) for c in COUNTS)),
    )
    cells = texts.select("part", F.inline(both)).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at each step of every order in which they can run.

    A removes texts of few words, B those that repeat their words, C those in
    capitals, D those with markup characters, and E copies of a text with a
    smaller id. Returns one row per ``part`` (language), ``filter_order`` and
    ``step``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (would fail it, but were gone), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (removed ones that
    ``labels`` call good or toxic), and ``shapley``: what this filter removes,
    summed over all orders.

    A null language is the part with an empty name, and a null text is empty.
    Rows that repeat an id and its text stay together under filter E. A null
    id counts as larger than all others. Labels of a repeated id hold if any of
    its rows has them. No documents give no rows; other columns aren't read.
    """
    spark = docs.sparkSession
    filters = spark.createDataFrame(list(FILTERS.items()), "letter string, bit int")
    cells = materialize(mask_cells(docs, labels))
    steps = materialize(spark.sql(ORDERS_SQL, cells=cells, filters=filters))
    # a step looks the same in all orders that begin with it
    later = F.lit(1)
    for left in range(1, len(FILTERS)):
        later = F.when(F.col("step") == len(FILTERS) - left, factorial(left)).otherwise(later)
    shares = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * later).alias("shapley"))
    whole = steps.where(F.col("step") == len(FILTERS)).select("part", F.col("filter_order").alias("whole"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    begun = whole.withColumn("filter_order", F.substring("whole", F.lit(1), F.col("step")))
    return begun.join(steps.drop("step", "applied"), ["part", "filter_order"]).join(shares, ["part", "filter"]).select(
        "part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents with the reviewers' labels."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
