"""The forecast chain as staged jobs: features -> split -> train -> evaluate -> compare -> publish.

Each stage writes its output under one run folder and the next stage reads
those files, so a lost executor costs at most the current stage, and every
intermediate table (features, splits, residuals, predictions, comparison)
is kept for inspection.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import evaluate as ev
from turnstile.plans import features as feat
from turnstile.plans import model as mdl
from turnstile.plans.split import MIN_ROWS, TooFewRows, chronological_split
from turnstile.plans.star import load_star, star_games
from turnstile.plans.weather_gaps import completed_weather, with_weather
from turnstile.session import new_run_dir, path_exists, pin_utc
from turnstile.sources import landing
from turnstile.sources.sinks import versions, write_csv, write_parquet

FOREST_NAME = "random_forest"
log = logging.getLogger(__name__)


class ForecastRun:
    """One run of the chain over a landing folder; each stage is computed once."""

    name = FOREST_NAME

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        out: str | None = None,
        start=feat.DEFAULT_START,
        end=feat.DEFAULT_END,
        run_ts: dt.datetime | None = None,
        fill_weather: bool = False,
    ):
        pin_utc(spark)
        self.spark, self.folder = spark, folder
        self.out = out or new_run_dir(spark, "forecast")
        self.start, self.end, self.fill_weather = start, end, fill_weather
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

    @cached_property
    def star(self):
        star, _ = load_star(self.spark, self.folder, f"{self.out}/star")
        return star

    @cached_property
    def features(self) -> DataFrame:
        """ml_features_attendance, fully refreshed for this run.

        With ``fill_weather``, weather that a game lacks comes from other landings.
        """
        games = star_games(self.star)
        if self.fill_weather:
            found = write_parquet(completed_weather(landing.Landing.read(self.spark, self.folder)), f"{self.out}/completed_weather")
            games = with_weather(games, found)
        table = feat.feature_table(games, self.start, self.end)
        return write_parquet(table, f"{self.out}/ml_features_attendance")

    @cached_property
    def splits(self) -> DataFrame:
        """Feature rows with their split; each part is also written whole."""
        labelled = write_parquet(chronological_split(self.features), f"{self.out}/splits/all")
        for part in ("train", "valid", "test"):
            write_parquet(labelled.filter(F.col("split") == part).drop("split"), f"{self.out}/splits/{part}")
        return labelled

    @property
    def train(self) -> DataFrame:
        return self.splits.filter(F.col("split") == "train")

    @cached_property
    def model_path(self) -> str:
        return f"{self.out}/models/{self.name}"

    @cached_property
    def model(self) -> PipelineModel:
        """Fitted on the training part only; preprocessing and forest are saved together."""
        fitted = self.fit(self.train.persist())
        fitted.write().save(self.model_path)
        return PipelineModel.load(self.model_path)

    def fit(self, train: DataFrame) -> PipelineModel:
        return mdl.fit(train)

    @cached_property
    def scored(self) -> DataFrame:
        """Validation and test rows with predictions (written)."""
        holdout = self.splits.filter(F.col("split").isin("valid", "test"))
        preds = mdl.score(self.model, holdout).select(*ev.CONTEXT, "split", "pred_attendance")
        return write_parquet(preds, f"{self.out}/predictions/{self.name}")

    @cached_property
    def train_metrics(self) -> DataFrame:
        scored = mdl.score(self.model, self.train).select("split", "attendance", "pred_attendance")
        return write_parquet(ev.metrics(scored), f"{self.out}/metrics/train")

    @cached_property
    def residuals(self) -> DataFrame:
        valid = self.scored.filter(F.col("split") == "valid")
        return write_parquet(ev.residuals(valid), f"{self.out}/residuals/{self.name}")

    @cached_property
    def test_intervals(self) -> DataFrame:
        """Test predictions with 95% intervals from the validation residuals (written)."""
        q95 = self.residuals.agg(F.max("q95")).scalar()
        test = self.scored.filter(F.col("split") == "test").drop("split")
        write_parquet(test, f"{self.out}/test_predictions/{self.name}")
        return write_parquet(ev.with_intervals(test, q95), f"{self.out}/test_intervals/{self.name}")

    @cached_property
    def comparison(self) -> DataFrame:
        table = ev.model_comparison({self.name: self.scored})
        write_csv(table, f"{self.out}/model_comparison")
        return write_parquet(table, f"{self.out}/model_comparison_table")

    def publish(self, table: str | None = None) -> DataFrame:
        """Upsert the test forecasts into the published table.

        ``table`` names a lasting table that keeps what earlier runs published;
        it begins with the landed forecasts. Without it the table is this run's own.
        """
        current = landing.read_table(self.spark, self.folder, landing.PUBLISHED_FORECASTS)
        rows = ev.forecast_rows(self.test_intervals, ev.MODEL_NAME, ev.INTERVAL_METHOD, self.run_ts)
        return publish_version(table or f"{self.out}/published_forecasts", rows, current)


class RidgeRun(ForecastRun):
    """The chain with a ridge regression in the forest's place."""

    name = "ridge"

    def __init__(self, spark: SparkSession, folder: str, alpha: float = 1.0, **options):
        super().__init__(spark, folder, **options)
        self.alpha = alpha

    def fit(self, train: DataFrame) -> PipelineModel:
        return mdl.fit_ridge(train, self.alpha)


def publish_version(table: str, rows: DataFrame, first: DataFrame) -> DataFrame:
    """Write the next version of a forecast table: its newest one (``first`` if none) with ``rows`` put in by key.

    Readers take the newest complete version, so a failed write changes nothing.
    Of two runs that publish at once, one fails and can be repeated.
    """
    spark = rows.sparkSession
    complete, begun = versions(spark, table)
    current = spark.read.parquet(f"{table}/v{complete}") if complete else first
    return write_parquet(ev.publish(current, rows), f"{table}/v{begun + 1}")


def build_feature_table(spark: SparkSession, folder: str, start=feat.DEFAULT_START, end=feat.DEFAULT_END) -> DataFrame:
    return ForecastRun(spark, folder, start=start, end=end).features


def export_feature_splits(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastRun(spark, folder).splits.select("game_id", "game_date", "split")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.medians(ForecastRun(spark, folder).train)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.modes(ForecastRun(spark, folder).train)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    run = ForecastRun(spark, folder)
    return mdl.category_table(run.train)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    run = ForecastRun(spark, folder)
    pre, kept = mdl.preprocessing(run.train)
    return mdl.assembled(pre.fit(run.train), run.splits, kept)


def train_attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    run = ForecastRun(spark, folder)
    run.train_metrics
    return run.scored.select("game_id", "split", "attendance", "pred_attendance")


def train_ridge_model(spark: SparkSession, folder: str, alpha: float = 1.0, out: str | None = None) -> DataFrame:
    """Fit and save the ridge regression, write its validation and test metrics, and return its predictions there."""
    run = RidgeRun(spark, folder, alpha, out=out)
    write_parquet(ev.metrics(run.scored), f"{run.out}/metrics/{run.name}")
    return run.scored.select("game_id", "split", "attendance", "pred_attendance")


def monthly_backtest(features: DataFrame, out: str, fit=mdl.fit) -> DataFrame:
    """Predictions for every month from a model fitted on all earlier games (written, with metrics per month).

    Months with fewer than 30 earlier games are left out. Each month's model is
    fitted by Spark in turn; there is one for each calendar month.
    """
    month = F.trunc("game_date", "month")
    rows = features.where("attendance is not null").withColumn("fold_month", month)
    parts = []
    for fold in [r[0] for r in rows.select("fold_month").distinct().orderBy("fold_month").collect()]:
        train = rows.where(F.col("game_date") < F.lit(fold)).drop("fold_month").persist()
        n, mean = train.agg(F.count("*"), F.avg("attendance")).first()
        if n >= MIN_ROWS:
            scored = mdl.score(fit(train), rows.where(F.col("fold_month") == F.lit(fold)))
            found = scored.select("game_id", "fold_month", F.lit(n).cast("long").alias("train_games"), "attendance", F.lit(mean).alias("baseline_attendance"), "pred_attendance")
            parts.append(write_parquet(found, f"{out}/backtest/{fold:%Y-%m}"))
        train.unpersist()
    if not parts:
        raise TooFewRows(f"no month has {MIN_ROWS} earlier games")
    folds = reduce(DataFrame.unionByName, parts)
    write_parquet(folds.groupBy("fold_month").agg(*ev.accuracy_aggs("attendance", "pred_attendance")), f"{out}/metrics/backtest")
    return folds


def backtest_attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the forest before every month and predict that month's games."""
    run = ForecastRun(spark, folder)
    return monthly_backtest(run.features, run.out)


def score_saved_model(spark: SparkSession, folder: str, locations: dict[str, str] | None = None) -> DataFrame:
    """Reload saved models by name and score every feature row; a missing model is skipped, an unreadable one raises."""
    run = ForecastRun(spark, folder)
    if locations is None:
        run.model
        locations = {FOREST_NAME: run.model_path}
    parts = []
    for name, path in locations.items():
        if not path_exists(spark, path):
            log.warning("model %s is missing at %s and is skipped", name, path)
            continue
        model = PipelineModel.load(path)
        parts.append(
            mdl.score(model, run.features).select("game_id", F.lit(name).alias("model_name"), "pred_attendance")
        )
    if not parts:
        return spark.createDataFrame([], "game_id bigint, model_name string, pred_attendance double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def residual_quantile(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastRun(spark, folder).residuals


def evaluate_attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    run = ForecastRun(spark, folder)
    return run.test_intervals.select(*ev.CONTEXT, "pred_attendance", "lo95", "hi95")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastRun(spark, folder).comparison


def publish_forecasts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return ForecastRun(spark, folder).publish(table)


def forecast_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load, features, split, train, evaluate, compare and publish, in order."""
    run = ForecastRun(spark, folder)
    run.train_metrics
    run.comparison
    return run.publish()
