"""Predict trip duration and tip probability from features available before payment.

Both are generalised linear models over categorical features. Trips with identical features are first
aggregated into one weighted row, which gives the same fit: training takes one pass over the trips, and
the solver's work is bounded by the number of feature combinations, not by the number of trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.times import is_weekend, utc_clock
from triplake.operators.frames import broadcast_if_small
from triplake.operators.zones import with_zone_columns
from triplake.plans.silver import ROUTE, dataset_trips
from triplake.scratch import cut_lineage, new_scratch_path
from triplake.sources.dataset import Dataset

FIRST_SCORED_DATE = "2024-08-01"

_INPUTS = ("service_type", "pickup_datetime", *ROUTE, "trip_distance")
# Maximum number of coefficients the solver supports. Training fails if a model needs more.
MAX_LEVELS = 4096


@dataclass(frozen=True)
class TripModel:
    """GLM specification. Each term is a tuple of features, with one coefficient per combination of their values.

    ``penalty`` is the L2 regularisation strength. It doesn't scale with the number of trips, so it
    only matters for rare levels.
    """

    family: str
    label: str
    terms: tuple[tuple[str, ...], ...]
    penalty: float
    output_name: str
    output: str

    def train(self, trips: DataFrame, zones: DataFrame, path: str) -> None:
        """Fit the model on ``trips`` and save it to a new path. Saves an empty model if there are no trips."""
        feature_cols = sorted({feature for term in self.terms for feature in term})
        training_df = cut_lineage(
            _with_features(trips, zones)
            .groupBy(feature_cols)
            .agg(F.count("*").alias("trips"), F.avg(F.expr(self.label)).alias("label"))
            .select(self._levels(), "trips", "label")
        )
        stages = []
        if trip_count := training_df.agg(F.sum("trips")).first()[0]:
            vectorizer = CountVectorizer(
                inputCol="levels", outputCol="features", vocabSize=MAX_LEVELS + 1
            ).fit(training_df)
            if len(vectorizer.vocabulary) > MAX_LEVELS:
                raise ValueError(
                    f"The terms {self.terms} have more than {MAX_LEVELS} levels. Use coarser ones."
                )
            stages = [
                vectorizer,
                GeneralizedLinearRegression(
                    family=self.family,
                    weightCol="trips",
                    regParam=self.penalty / trip_count,
                    tol=1e-3,
                ),
            ]
        Pipeline(stages=stages).fit(training_df).save(path)

    def score(self, trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
        """Add predictions from the model saved at ``path``, or nulls if it was trained on no data."""
        model = PipelineModel.load(path)
        if not model.stages:
            return trips.withColumn(self.output_name, F.lit(None).cast("double"))
        predictions = model.transform(
            _with_features(trips, zones).select("*", self._levels())
        )
        return predictions.select(
            *trips.columns, F.expr(self.output).alias(self.output_name)
        )

    def _levels(self) -> Column:
        """Build an array with each term's categorical level as a string, such as ``hour=8 weekend=false``."""

        def build_level_sql(term: tuple[str, ...]) -> str:
            return " || ' ' || ".join(
                f"'{feature}=' || coalesce(string({feature}), '?')" for feature in term
            )

        return F.expr(
            f"array({', '.join(build_level_sql(term) for term in self.terms)}) AS levels"
        )


DURATION = TripModel(
    family="gaussian",
    # On a log scale effects are multiplicative and the fit approximates the median, which minimises absolute error.
    label="log1p(duration_min)",
    terms=(
        ("distance_octave",),
        ("distance_step",),
        ("service_type",),
        ("hour", "weekend"),
        ("pu_kind", "do_kind"),
        ("pu_kind", "distance_octave"),
        ("crosses_boroughs",),
    ),
    penalty=1.0,
    output_name="predicted_min",
    output="least(600D, greatest(0D, expm1(prediction)))",
)

TIP = TripModel(
    family="binomial",
    label="if(tip_amount > 0, 1D, 0D)",
    terms=(
        ("service_type", "fare_sign"),
        ("service_type", "pu_kind"),
        ("service_type", "do_kind"),
        ("service_type", "day_part"),
        ("service_type", "is_long"),
        ("service_type", "pu_borough"),
        # All zones missing from the zone lookup table share the null level.
        ("pu_listed_id",),
    ),
    penalty=25.0,
    output_name="tip_probability",
    output="prediction",
)

MODELS = {"duration": DURATION, "tip": TIP}


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    zones = broadcast_if_small(zones)
    trips = with_zone_columns(
        trips,
        zones,
        "pu_location_id",
        pu_borough="borough",
        pu_kind="service_zone",
        pu_listed_id="location_id",
    )
    trips = with_zone_columns(
        trips, zones, "do_location_id", do_borough="borough", do_kind="service_zone"
    )
    hour = F.hour(utc_clock("pickup_datetime"))
    return trips.withColumns(
        {
            "hour": hour,
            "day_part": F.floor(hour / 6),
            "weekend": is_weekend("pickup_datetime"),
            # A distance of 0 usually means it wasn't measured, so it maps to the null level.
            "distance_octave": F.expr("floor(log2(nullif(trip_distance, 0) + 0.25))"),
            "distance_step": F.expr("floor(6 * log2(nullif(trip_distance, 0) + 0.25))"),
            "is_long": F.expr("trip_distance >= 8"),
            "crosses_boroughs": F.expr("pu_borough != do_borough"),
            "fare_sign": F.signum("fare_amount"),
        }
    )


def picked_up_since(start_date: str) -> Column:
    """Build a filter for silver trips on or after ``start_date``. Enables partition pruning on stored tables."""
    return F.to_date("pickup_date") >= F.to_date(F.lit(start_date))


def score_later_trips(
    model: TripModel,
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    cutoff_date: str = FIRST_SCORED_DATE,
) -> DataFrame:
    """Train on the trips before ``cutoff_date``, save the model, and score the trips from that date on."""
    is_holdout = picked_up_since(cutoff_date)
    model.train(trips.filter(~is_holdout), zones, path)
    return model.score(trips.filter(is_holdout), zones, path)


def _train_and_score(model: TripModel, spark: SparkSession, data_dir: str) -> DataFrame:
    zones = Dataset(spark, data_dir).zones()
    return score_later_trips(
        model, dataset_trips(spark, data_dir), zones, new_scratch_path(spark, "model")
    )


def trip_duration_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout trips with the duration predicted at pickup by a model trained on earlier trips."""
    return _train_and_score(DURATION, spark, data_dir).select(
        *_INPUTS, "duration_min", DURATION.output_name
    )


def tip_propensity_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout trips with the tip probability predicted by a model trained on earlier trips."""
    scored_df = _train_and_score(TIP, spark, data_dir)
    return scored_df.selectExpr(
        *_INPUTS, "fare_amount", "tip_amount > 0 AS tipped", TIP.output_name
    )
