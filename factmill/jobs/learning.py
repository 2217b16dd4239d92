"""Jobs that train Spark ML models on the blended facts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from factmill.jobs.context import with_snapshot
from factmill.jobs.workspace import YEAR_2020, draft, recipes
from factmill.model import Keyed, Run
from factmill.operators.blend_window import WindowColumn, WindowRule, blend_window
from factmill.operators.colocation import apply_per_key
from factmill.operators.columns import derive, project
from factmill.operators.joint_blend import Blend, blend_in_place
from factmill.sources.scratch import new_scratch_path, holding_scope, stage

log = logging.getLogger(__name__)

TRAINING_END = dt.date(2020, 10, 1)
SEGMENTS = 5

# To avoid leakage, features use only data available at call end, never outcomes or later calls.
_CALL_FEATURES = {
    "log_seconds": "ln(num_duration_seconds)",
    "code_k": "zeroifnull(flg_k_disp_made)",
    "code_m": "zeroifnull(flg_m_disp_made)",
    "code_a": "zeroifnull(flg_a_disp_made)",
    "log_worth": "log1p(greatest(num_attrib, 0))",
    "worth_unknown": "int(num_attrib is null)",
    "first_call": "int(time_previous_call is null)",
    "called_today": "int(date(time_previous_call) <=> date(time_call_start))",
    "log_days_since_call": "zeroifnull(log1p(datediff(time_call_start, time_previous_call)))",
}
_PREVIOUS_CALL = WindowRule(
    [WindowColumn("time_previous_call", "time_call_start", function="lag")],
    partition_by="customer_id",
    order_by="time_call_start",
)
_CUSTOMER_MEASURES = ["cnt_calls", "sum_seconds", "sum_outcome_amount"]


def learn_call_conversion(
    spark: SparkSession,
    data_dir: str,
    run: Run = YEAR_2020,
    model_path: str | None = None,
    training_end: dt.date = TRAINING_END,
) -> DataFrame:
    """Train and save a conversion model on calls before ``training_end``, then score the rest."""
    examples = conversion_examples(spark, data_dir, run)
    is_training = col("time_call_start") < lit(training_end)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    if training.isEmpty():
        log.warning(
            "no call starts before %s; the model gives all calls even odds",
            training_end,
        )
        training = _create_placeholder_examples(spark)

    model_path = model_path or new_scratch_path(spark, "conversion-model")
    train_conversion_model(training).save(model_path)
    scored = PipelineModel.load(model_path).transform(holdout)
    probability = vector_to_array(col("probability"))[1]
    return scored.select("call_id", "converted", probability.alias("probability"))


def conversion_examples(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Build and stage the features and ``converted`` label for each call."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_crm")
    facts.apply(*recipes("collect_dispositions", "collect_outcomes"))
    tables = facts.staged("calls", "crm", "dispositions", "outcomes")
    blend_recipes = recipes("blend_dispositions", "blend_outcomes")
    base_columns = {
        "call_id": "call_id",
        "time_call_start": "time_call_start",
        "converted": "int(sum_outcome_amount is not null)",
        "category": "lower(trim(cat_attrib))",
    }

    def build_examples(calls, crm, *sources, held_by) -> DataFrame:
        blends = [
            Blend(
                Keyed(source, facts.fact(blend_recipe.source_id).key), blend_recipe.rule
            )
            for source, blend_recipe in zip(sources, blend_recipes)
        ]
        # Apply the blend joins first, while the rows are still narrow.
        calls = blend_in_place(
            Keyed(calls, facts.fact("calls").key), blends, run.id, held_by
        )
        enriched = with_snapshot(
            blend_window(calls, _PREVIOUS_CALL, key=["call_id"]), crm
        )
        return project(enriched, base_columns | _CALL_FEATURES)

    with holding_scope():
        # growth=2 because the blend and snapshot columns double the row width.
        return stage(apply_per_key(tables, ["customer_id"], build_examples, growth=2))


def _create_placeholder_examples(spark: SparkSession) -> DataFrame:
    """Create one example per class with zeroed features, so training yields a constant model."""
    columns = dict.fromkeys(_CALL_FEATURES, "0") | {
        "category": "''",
        "converted": "int(id)",
    }
    return project(spark.range(2), columns)


def train_conversion_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, hashing categories to fix its size and handle unseen values."""
    # Declaring both classes keeps the model binary even if only one of them occurs.
    labelled = examples.withMetadata(
        "converted", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    stages = [
        FeatureHasher(
            inputCols=["category"], outputCol="category_slots", numFeatures=256
        ),
        VectorAssembler(
            inputCols=[*_CALL_FEATURES, "category_slots"], outputCol="features"
        ),
        LogisticRegression(labelCol="converted", regParam=0.002, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled)


def learn_customer_segments(
    spark: SparkSession,
    data_dir: str,
    run: Run = YEAR_2020,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Cluster customers by call count, total call duration and total spend."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_outcomes")
    customers = stage(
        facts.read("calls")
        .unionByName(facts.read("outcomes"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("call_id").alias("cnt_calls"),
            F.sum("num_duration_seconds").alias("sum_seconds"),
            zeroifnull(F.sum("sum_outcome_amount")).alias("sum_outcome_amount"),
        )
        .filter("cnt_calls > 0")
    )
    return segment_customers(customers, num_segments)


def segment_customers(customers: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Add ``segment`` using k-means on the three measures, log-transformed and standardised."""
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    log_columns = {f"log_{name}": f"log1p({name})" for name in _CUSTOMER_MEASURES}
    features = derive(customers, log_columns)
    stages = [
        VectorAssembler(inputCols=list(log_columns), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The default block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_segments,
            predictionCol="segment",
            solver="row",
            seed=1,
            maxIter=100,
            tol=0.005,
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(*customers.columns, "segment")
