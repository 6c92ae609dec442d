"""Outlier and modelling jobs: cluster-based flags, split, forest, importances and scores."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan import tables
from taskspan.operators import metrics
from taskspan.operators import model as M
from taskspan.operators import outliers as O
from taskspan.operators.enrich import volume_weight_product
from taskspan.operators.encoding import FEATURES, encode, feature_names, fit_encoder
from taskspan.operators.forest import ForestModel
from taskspan.operators.quantiles import group_quantiles
from taskspan.operators.ranking import with_one_row_left
from taskspan.plans.exports import LANDING_FOLDER
from taskspan.plans.inputs import enriched_picks
from taskspan.session import checkpoint_root, new_work_dir, stored
from taskspan.sources import raw_exports
from taskspan.tables import read_or_empty

INSPECTION_SAMPLE = 10_000
SAMPLE_SEED = 55


# Reference points for outlier scores that stay comparable from run to run: the hot article and three parts of the
# catalogue, each early and late in the first site's orders.  Values are in the order of ``outliers.NUMERIC_FEATURES``.
REFERENCE_CENTRES = [[order, article, 1.0, 0.7, 1800.0, tour, 8.0, 3.0, 100.0, 40.0, 1500.0]
                     for article in (118_811, 1_035_000, 1_100_000, 1_165_000) for order, tour in ((2_015_000, 301_000), (2_045_000, 303_000))]


def _stored_features(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The features of the enriched picks that outliers are found by, and ``more`` columns, stored once.

    The outlier fit, the flags and the model matrix all read them; storing
    cuts the long lineage (merge, three frequency joins) once.
    """
    checkpoint_root(spark)
    return stored(enriched_picks(spark, folder).select(S.PICK_ID, *O.NUMERIC_FEATURES, S.BOX_TYPE, *more), "enriched")


def cluster_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    flags, _ = O.cluster_outlier_flags(_stored_features(spark, folder))
    return flags


def outlier_scores_fixed_centres(spark: SparkSession, folder: str,
                                 centres: list[list[float]] = REFERENCE_CENTRES) -> DataFrame:
    """Scores and flags against given centres, which are not refitted."""
    flags, _ = O.cluster_outlier_flags(_stored_features(spark, folder), centres=centres)
    return flags


def _with_flags(enriched: DataFrame) -> DataFrame:
    flags, _ = O.cluster_outlier_flags(enriched)
    return enriched.join(flags.select(S.PICK_ID, "outlier"), S.PICK_ID)


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded features that the forest learns from, one row per pick of the year."""
    return M.encoded_features(_with_flags(_stored_features(spark, folder, S.START, S.TARGET)))


def article_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the simplest forecast, which a forest has to beat: the article's median time on training days.

    Articles without training rows get the median of all training rows.
    """
    checkpoint_root(spark)
    features = [S.QUANTITY, S.WEIGHT, S.VOLUME, S.SLOT]
    picks = enriched_picks(spark, folder).select(S.ARTICLE_ID, S.TARGET, *features, F.to_date(S.START).alias("day")).checkpoint()
    rows = M.chronological_split(picks, day="day").dropna(subset=features)
    train = rows.where((F.col("split") == "train") & (F.col(S.TARGET) > 0))
    typical = group_quantiles(train, [S.ARTICLE_ID], S.TARGET, {"_typical": 0.5}).select(S.ARTICLE_ID, "_typical")
    overall = group_quantiles(train, [], S.TARGET, {"_overall": 0.5}).select("_overall")
    test = with_one_row_left(rows.where("split = 'test'").join(typical, S.ARTICLE_ID, "left"), overall)
    pairs = test.select(F.col(S.TARGET).alias(metrics.T_COL), F.coalesce("_typical", "_overall").alias(metrics.P_COL)).checkpoint()
    return metrics.score_sweep(pairs, [], "banded_accuracy_macro", (1.0, 1.5, 2.0)).select("metric", "margin", "value", "n_pairs")


def outlier_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = _stored_features(spark, folder)
    _, fit = O.cluster_outlier_flags(df)
    return O.cluster_summary(df, fit)


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_outlier_flags(spark, folder).groupBy("outlier").agg(F.count(F.lit(1)).alias("n"))


def outlier_inspection_sample(spark: SparkSession, folder: str, n: int = INSPECTION_SAMPLE,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) picks, the same for the same seed whatever the partitioning.

    Each pick gets a seeded hash of its id as a random key; the n smallest
    keys win (a distributed top-n), so every pick is equally likely.
    """
    df = enriched_picks(spark, folder)
    key = F.xxhash64(F.lit(seed), F.col(S.PICK_ID))
    return df.orderBy(key, S.PICK_ID).limit(n).select(S.PICK_ID, S.TARGET, S.PRODUCT, S.TOUR_ID)


def chronological_split(spark: SparkSession, folder: str, fractions: tuple[float, ...] = (0.5, 0.5)) -> DataFrame:
    df = enriched_picks(spark, folder).select(S.PICK_ID, F.to_date(S.START).alias("day"))
    return M.chronological_split(df, fractions).select(S.PICK_ID, "day", "split")


@dataclass
class ModelRun:
    model: ForestModel
    names: list[str]
    predictions: DataFrame
    scores: DataFrame


def _encoded(spark: SparkSession, folder: str, zero_for_missing: bool = False, split: tuple[float, ...] | None = None) -> tuple[DataFrame, list[str]]:
    """The encoded picks of the year with outlier flags and, if wanted, their split, and the names of the features."""
    rows = _with_flags(_stored_features(spark, folder, S.START, S.TARGET)).withColumn("day", F.to_date(S.START))
    rows = stored(M.chronological_split(rows, split) if split else rows, "flagged")
    encoder = fit_encoder(rows, M.MATRIX_NUMERIC, zero_for_missing=zero_for_missing)
    kept = [S.PICK_ID, "day", S.TARGET, *(["split"] if split else [])]
    return encode(rows, encoder).select(*kept, FEATURES), feature_names(encoder)


def train_and_score(spark: SparkSession, folder: str, fractions: tuple[float, ...] = (0.5, 0.5),
                    fill_nulls: bool = False, metric: str = "banded_accuracy_macro",
                    margins: tuple[float, ...] = (1.0, 1.5, 2.0),
                    settings: M.ForestSettings | None = None) -> ModelRun:
    """Flag outliers, build the matrix, split by date, fit the forest, predict test days and score them.

    The forest, the predictions and the scores are stored below ``spark.checkpoint.dir``.  The
    same picks and settings give the same forest, so a later call reads what is stored.
    """
    settings = settings or M.ForestSettings()
    log = tables.pick_log(spark, folder)
    content = F.xxhash64(*log.columns)
    content = log.agg(F.count("*"), F.bit_xor(content), F.sum(content.cast("decimal(20)"))).first()
    wanted = repr((tuple(content), fractions, fill_nulls, metric, margins, settings))
    done = f"{checkpoint_root(spark).rstrip('/')}/taskspan/forests/{hashlib.sha256(wanted.encode()).hexdigest()}"
    found = read_or_empty(spark, done, "path string, names array<string>").first()
    if found is None:
        path = new_work_dir(spark, "duration_model")
        rows, names = _encoded(spark, folder, fill_nulls, fractions)
        model = M.fit_forest(rows.where("split = 'train'"), settings)
        model.write().save(f"{path}/forest")
        M.predict_seconds(model, rows.where("split = 'test'")).select(S.PICK_ID, F.col(S.TARGET).alias("truth"), "prediction").write.parquet(f"{path}/predictions")
        pairs = spark.read.parquet(f"{path}/predictions").select(F.col("truth").alias(metrics.T_COL), F.col("prediction").alias(metrics.P_COL))
        # Every row tells how many test rows were scored, also where zero truths take no part.
        scores = metrics.score_sweep(pairs, [], metric, margins).withColumn("n_pairs", F.max("n_pairs").over(Window.partitionBy()))
        scores.select("metric", "margin", "value", "n_pairs").write.parquet(f"{path}/scores")
        # Written last, so that what it points to is complete.
        spark.createDataFrame([(path, names)], "path string, names array<string>").coalesce(1).write.mode("append").parquet(done)
        found = path, names
    path, names = found
    return ModelRun(ForestModel.load(f"{path}/forest"), list(names), spark.read.parquet(f"{path}/predictions"), spark.read.parquet(f"{path}/scores"))


def forest_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return train_and_score(spark, folder).predictions


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    run = train_and_score(spark, folder)
    return M.feature_importance(run.model, run.names, spark)


def duration_model_train_score(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job; keeps the forest and the score table."""
    return train_and_score(spark, folder).scores


def duration_model_long_window(spark: SparkSession, folder: str) -> DataFrame:
    """The long-window variant: fractions 0.7 and 0.7, zero-filled nulls, pooled accuracy at five margins."""
    return train_and_score(spark, folder, fractions=(0.7, 0.7), fill_nulls=True, metric="banded_accuracy_pooled", margins=(1.0, 1.5, 2.0, 3.0, 5.0)).scores


def walk_forward_backtest(spark: SparkSession, folder: str, settings: M.ForestSettings | None = None) -> DataFrame:
    """How well forecasts hold through the year: each month scored by a forest that has learnt from all days before it.

    One row per month with training rows: ``month``, ``n_train``, ``n_scored``, ``accuracy`` (banded, at
    one second), ``mape`` and ``medape``.
    """
    rows, _ = _encoded(spark, folder)
    forecasts = M.walk_forward(rows, f"{new_work_dir(spark, 'walk_forward')}/forecasts", settings)
    groups = ["month", "n_train"]
    sweep = metrics.score_sweep(forecasts, groups, "banded_accuracy_macro", (1.0,))
    scored = forecasts.groupBy(*groups).agg(F.count("*").alias("n_scored"))
    value = {name: F.max(F.when(F.col("metric") == name, F.col("value"))) for name in ("banded_accuracy_macro", "mape", "medape")}
    scores = sweep.groupBy(*groups).agg(value["banded_accuracy_macro"].alias("accuracy"), value["mape"].alias("mape"), value["medape"].alias("medape"))
    return scored.join(scores, groups).select("month", "n_train", "n_scored", "accuracy", "mape", "medape")


# What an export line tells about a pick before it starts.
KNOWN_BEFORE = [S.QUANTITY, S.WEIGHT, S.VOLUME, S.SLOT, S.PRODUCT]


def save_forecaster(picks: DataFrame, path: str, settings: M.ForestSettings | None = None) -> None:
    """Fit a forest on picks with their times and save it to ``path`` together with its encoding.

    It needs only what is known before a pick starts; missing numbers count as 0.
    """
    rows = picks.where(F.col(S.TARGET) > 0).select(S.PICK_ID, S.TARGET, S.BOX_TYPE, *KNOWN_BEFORE).checkpoint()
    encoder = fit_encoder(rows, KNOWN_BEFORE, zero_for_missing=True)
    forest = M.fit_forest(encode(rows, encoder), settings)
    PipelineModel([*encoder.stages, forest]).write().save(path)


def forecast_lines(lines: DataFrame, export_folder: str, path: str) -> DataFrame:
    """Forecast the pick time of every accepted export line by the model saved at ``path``.

    Columns: ``source_file``, ``line_no``, ``los_pick_id``, ``predicted_seconds``.  Stamps
    are not read, so lines without valid ones get a forecast too.
    """
    picks = raw_exports.typed_rows(lines, export_folder, ("line_no",)).withColumn(S.PRODUCT, volume_weight_product())
    scored = PipelineModel.load(path).transform(picks)
    return scored.select(S.SOURCE_FILE, "line_no", S.PICK_ID, F.exp("prediction").alias("predicted_seconds"))


def forecast_new_exports(spark: SparkSession, folder: str, export_folder: str = LANDING_FOLDER, settings: M.ForestSettings | None = None) -> DataFrame:
    """Learn from all picks of the year, save the model, and forecast the picks of new export files by the reloaded model."""
    path = new_work_dir(spark, "forecaster")
    checkpoint_root(spark)
    save_forecaster(enriched_picks(spark, folder), f"{path}/model", settings)
    forecast_lines(tables.pick_export_lines(spark, folder), export_folder, f"{path}/model").write.parquet(f"{path}/forecasts")
    return spark.read.parquet(f"{path}/forecasts")
