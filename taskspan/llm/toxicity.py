"""Toxicity scores from boosted trees over a few dense features of a text.

The features are densities of learned insult stems, how often a second-person
word stands near one, and the rates of capitals, punctuation and obfuscated
words.  An isotonic regression on rows that the trees did not see turns the
trees' output into a probability.

The stems are learned too: beginnings of words that far more toxic than clean
documents contain.  Everything runs as column expressions and MLlib models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOXIC_FROM = 0.3  # texts with this probability or more count as toxic
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "ihr", "euch", "euer", "dich", "dein", "deine", "vous", "votre", "vos",
                 "toi", "ton", "usted", "ustedes", "eres", "tus")
# Signs and digits that stand for letters in disguised words, and those letters.
DISGUISES, LETTERS = "013457@$!|", "oieastasii"
STEM_LENGTHS = (3, 4, 5, 7, 9, 40)
FEATURES = ("strong_density", "weak_density", "strong_found", "weak_found", "near_second_person", "capital_rate",
            "shouted_rate", "exclamation_rate", "punctuation_rate", "obfuscated_rate", "log_words")


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems, trees and calibration; without trees every text gets ``base_rate``."""

    strong: tuple[str, ...]
    weak: tuple[str, ...]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def undisguised(text: Column) -> Column:
    """Lower case, with the usual stand-ins for letters undone."""
    return F.translate(F.lower(text), DISGUISES, LETTERS)


def learn_stems(labelled: DataFrame, most_stems: int = 80, least_odds: float = 5.0) -> list[tuple[str, float]]:
    """Word beginnings that toxic documents contain far more often than clean ones, with their odds ratios.

    ``labelled`` has ``text`` and ``toxic``.  Each document counts once for each
    stem.  A stem must occur in one toxic document of 100, and in 5 at least.
    """
    words = F.array_distinct(F.regexp_extract_all(undisguised(F.col("text")), F.lit(r"\p{L}{3,}"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(
        words, lambda word: F.array(*[F.substring(word, 1, length) for length in STEM_LENGTHS]))))
    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"], totals["all"] - totals["toxic"]
    odds = ((F.col("in_toxic") + 0.5) / (toxic + 1)) / ((F.col("in_clean") + 0.5) / (clean + 1))
    found = (labelled.select("toxic", F.explode(stems).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
             .where(F.col("in_toxic") >= max(5, toxic / 100)).withColumn("odds", odds).where(F.col("odds") >= least_odds)
             .orderBy((F.col("in_toxic") * F.log("odds")).desc(), F.length("stem").desc(), "stem").limit(20 * most_stems))
    chosen: list[tuple[str, float]] = []
    for row in found.collect():
        if len(chosen) < most_stems and not any(row["stem"].startswith(stem) or stem.startswith(row["stem"]) for stem, _ in chosen):
            chosen.append((row["stem"], row["odds"]))
    return chosen


def with_features(frame: DataFrame, strong: tuple[str, ...], weak: tuple[str, ...]) -> DataFrame:
    """Add the dense features of ``text``, each a rate or a logarithm; an empty text gets zeros."""
    plain = undisguised(F.col("text"))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def stems(of: tuple[str, ...]) -> str:
        return f"(?:{'|'.join(of)})" if of else "(?!)"

    person = rf"(?<!\p{{L}})(?:{'|'.join(SECOND_PERSON)})(?:[^\p{{L}}]{{1,3}}\p{{L}}{{1,30}}){{0,3}}[^\p{{L}}]{{1,3}}{stems(strong + weak)}"
    counted = frame.withColumns({
        "words": count(F.col("text"), r"\S+"), "chars": F.length("text").cast("double"),
        "strong_count": count(plain, rf"(?<!\p{{L}}){stems(strong)}"), "weak_count": count(plain, rf"(?<!\p{{L}}){stems(weak)}"),
        "near_count": count(plain, person), "capitals": count(F.col("text"), r"\p{Lu}"),
        "shouted": count(F.col("text"), r"(?<!\p{L})\p{Lu}{3,}(?!\p{L})"), "exclamations": count(F.col("text"), "[!?]{1,20}"),
        "punctuation": count(F.col("text"), r"\p{P}"), "obfuscated": count(F.col("text"), r"\p{L}[0-9@$!|*]{1,5}\p{L}"),
    })
    words, chars = F.greatest("words", F.lit(1.0)), F.greatest("chars", F.lit(1.0))
    return counted.withColumns({
        "strong_density": F.col("strong_count") / words, "weak_density": F.col("weak_count") / words,
        "strong_found": F.least("strong_count", F.lit(5.0)), "weak_found": F.least("weak_count", F.lit(5.0)),
        "near_second_person": F.col("near_count") / words, "capital_rate": F.col("capitals") / chars,
        "shouted_rate": F.col("shouted") / words, "exclamation_rate": F.col("exclamations") / words,
        "punctuation_rate": F.col("punctuation") / chars, "obfuscated_rate": F.col("obfuscated") / words,
        "log_words": F.log1p("words"),
    })


def fit(labelled: DataFrame, rounds: int = 15, depth: int = 3, seed: int = 7) -> ToxicityModel:
    """Learn stems, trees and calibration from ``text`` and ``toxic`` (0 or 1).

    Give it a bounded sample: its features, not its texts, are gathered on the
    driver.  Three quarters of the rows train the trees, the rest the
    calibration.  Rows of one kind only, or none, give a constant model.
    """
    labelled = labelled.where(F.col("toxic").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"),
                                                                  F.col("toxic").cast("int").alias("toxic"))
    stems = learn_stems(labelled)
    strong = tuple(stem for stem, odds in stems if odds >= 50)
    weak = tuple(stem for stem, odds in stems if odds < 50)
    rows = (with_features(labelled, strong, weak)
            .select(F.col("toxic").cast("double").alias("label"), (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"), *FEATURES)
            .orderBy("label", *FEATURES).toPandas())
    base_rate = float(rows["label"].mean()) if len(rows) else 0.0
    for kept in (rows[rows["calibrates"]], rows[~rows["calibrates"]]):
        if kept["label"].nunique() < 2:
            return ToxicityModel(strong, weak, base_rate)

    spark = labelled.sparkSession
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.createDataFrame(rows).coalesce(2))
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, maxBins=64, minInstancesPerNode=5, seed=seed,
                          maxMemoryInMB=64).fit(known.where(~F.col("calibrates")))
    held = trees.transform(known.where("calibrates")).select("label", vector_to_array("probability")[1].alias("tree_score"))
    calibration = IsotonicRegression(featuresCol="tree_score", labelCol="label", predictionCol="score").fit(held)
    return ToxicityModel(strong, weak, base_rate, trees, calibration)


def score(frame: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; null texts count as empty.

    Every row and column of ``frame`` is kept; a column that already has the
    name of the score is replaced.
    """
    if model.trees is None:
        return frame.withColumn(score_column, F.lit(model.base_rate))
    kept = F.struct(*[F.col(f"`{name}`") for name in frame.columns if name != score_column])
    features = with_features(frame.select(kept.alias("kept"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")),
                             model.strong, model.weak).select("kept", *FEATURES)
    scored = model.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features))
    scored = model.calibration.transform(scored.select("kept", vector_to_array("probability")[1].alias("tree_score")))
    return scored.select("kept.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias(score_column))


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int = 8000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    An id that has several labels counts as toxic if one of them says so.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
