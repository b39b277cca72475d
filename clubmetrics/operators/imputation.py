"""Age-bracket imputation: predict the age bracket of members without a birth date.

Features per member key come from the profile (home country, join year and month, email
opt-in) and from the member's non-voucher sale lines (spend, lines, transactions, returns, spend
share per marketing category and per sales channel); the label is never a feature. A random
forest is trained with Spark ML on labelled keys. A validation slice of the training keys picks
between the forest and the most common bracket: the forest must do better there by more than chance.

One predicted bracket per member suits a list of members. Counts by age need the brackets' shares
as well: without a forest, spread_brackets deals members over the brackets as known ages are spread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .. import workspace
from ..functions import columns as X
from ..sources.tables import StarTables
from . import sales as L

CATEGORY_NAMES = tuple(name for name, _ in C.PRODUCT_CATEGORIES) + (C.OTHER_CATEGORY,)
CHANNELS = ("Store", "Outlet", "Online")


def member_labels(customers: DataFrame, label: str = C.MEMBER_LABEL) -> DataFrame:
    """Per member key: its known bracket (NULL when every row is unknown) and profile."""
    members = customers.where(
        (F.col("customer_type") == label) & F.col("date_joined").isNotNull()
    ).withColumn(
        "age_bracket",
        X.age_bracket(X.age_in_years("date_of_birth", "date_joined")),
    )
    known = F.when(F.col("age_bracket") != C.UNKNOWN_AGE_BAND, F.col("age_bracket"))
    return members.groupBy("dim_customer_key").agg(
        F.max(known).alias("label"),
        F.first("country", ignorenulls=True).alias("country"),
        F.min("date_joined").alias("date_joined"),
        F.max(F.col("contact_by_email").cast("int")).alias("email"),
    )


def purchase_features(t: StarTables) -> DataFrame:
    """Per customer key, aggregates of its non-voucher sale lines (all dates)."""
    channels = L.location_channels(t.location, t.channel_map).drop("location_code")
    lines = (
        L.non_voucher(t.fact)
        .join(L.window_dates(t.date, None, None).select("dim_date_key"), "dim_date_key")
        .join(channels, "dim_location_key", "left")
        .join(t.product.select("dim_product_key", "product_group"), "dim_product_key", "left")
        .withColumn("mkt_prod_category", X.product_category("product_group"))
    )
    amt = F.coalesce(F.col("sale_amount_incl_gst").cast("double"), F.lit(0.0))
    aggs = [
        F.sum(amt).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sale_transaction").alias("txns"),
        F.count_if(amt < 0).alias("returns"),
    ]
    aggs += [
        F.sum(F.when(F.col("mkt_prod_category") == c, amt).otherwise(0.0)).alias(f"cat_{i}")
        for i, c in enumerate(CATEGORY_NAMES)
    ]
    aggs += [
        F.sum(F.when(F.col("sales_channel") == ch, amt).otherwise(0.0)).alias(f"ch_{i}")
        for i, ch in enumerate(CHANNELS)
    ]
    agg = lines.groupBy("dim_customer_key").agg(*aggs)
    total = F.greatest(F.abs(F.col("spend")), F.lit(1.0))
    shares = [
        (F.col(f"cat_{i}") / total).alias(f"cat_share_{i}") for i in range(len(CATEGORY_NAMES))
    ] + [(F.col(f"ch_{i}") / total).alias(f"ch_share_{i}") for i in range(len(CHANNELS))]
    return agg.select(
        "dim_customer_key",
        "spend",
        "lines",
        "txns",
        "returns",
        (F.col("spend") / F.greatest(F.col("txns"), F.lit(1))).alias("spend_per_txn"),
        *shares,
    )


NUMERIC_FEATURES = (
    ["join_year", "join_month", "email", "spend", "lines", "txns", "returns", "spend_per_txn"]
    + [f"cat_share_{i}" for i in range(len(CATEGORY_NAMES))]
    + [f"ch_share_{i}" for i in range(len(CHANNELS))]
)


def member_features(t: StarTables) -> DataFrame:
    base = member_labels(t.customer)
    feats = base.join(purchase_features(t), "dim_customer_key", "left")
    fill = {c: 0 for c in NUMERIC_FEATURES}
    return (
        feats.withColumn("join_year", F.year("date_joined"))
        .withColumn("join_month", F.month("date_joined"))
        .withColumn("country", F.coalesce(F.col("country"), F.lit("unknown")))
        .na.fill(fill)
    )


@dataclass
class AgeModel:
    pipeline_model: object | None  # fitted pipeline, or None for the most-common-bracket prior
    prior: str
    validation_accuracy: float
    prior_validation_accuracy: float

    def predict(self, features: DataFrame) -> DataFrame:
        if self.pipeline_model is None:
            return features.withColumn("predicted_age_bracket", F.lit(self.prior))
        return self.pipeline_model.transform(features)


def _pipeline(seed: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_ix", handleInvalid="keep"),
            StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["country_ix"], outputCols=["country_vec"]),
            VectorAssembler(inputCols=["country_vec", *NUMERIC_FEATURES], outputCol="features"),
            RandomForestClassifier(
                labelCol="label_ix", featuresCol="features", numTrees=40, maxDepth=6, seed=seed
            ),
        ]
    )


def _accuracy(pred: DataFrame, col: str) -> float:
    row = pred.agg(F.avg((F.col(col) == F.col("label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def fit_age_model(train: DataFrame, validation_mod: int = 4, seed: int = 7) -> AgeModel:
    """Fit on labelled keys; a slice of them (key % 5 == validation_mod) chooses between the
    forest and the prior."""
    fit_part = train.where(F.col("dim_customer_key") % 5 != validation_mod)
    val_part = train.where(F.col("dim_customer_key") % 5 == validation_mod)
    prior = fit_part.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    model = _pipeline(seed).fit(fit_part)
    labels = model.stages[0].labelsArray[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_age_bracket", labels=labels)
    val_pred = to_label.transform(model.transform(val_part))
    acc = _accuracy(val_pred, "predicted_age_bracket")
    prior_acc = _accuracy(val_part.withColumn("p", F.lit(prior)), "p")
    chance = (prior_acc * (1 - prior_acc) / max(1, val_part.count())) ** 0.5
    if acc <= prior_acc + chance:
        return AgeModel(None, prior, acc, prior_acc)
    full = _pipeline(seed).fit(train)
    full_labels = full.stages[0].labelsArray[0]

    class _Fitted:
        def transform(self, df: DataFrame) -> DataFrame:
            return IndexToString(
                inputCol="prediction", outputCol="predicted_age_bracket", labels=full_labels
            ).transform(full.transform(df))

    return AgeModel(_Fitted(), prior, acc, prior_acc)


def holdout_split(features: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    labelled = features.where(F.col("label").isNotNull())
    held = labelled.where(F.col("dim_customer_key") % modulus == 0)
    train = labelled.where(F.col("dim_customer_key") % modulus != 0)
    return train, held


def spread_brackets(members: DataFrame, known: DataFrame) -> DataFrame:
    """Give every member a bracket so that each bracket has the share it has among known labels.

    A member's place is set by a hash of its key, so reruns agree. There is one share per bracket."""
    counts = [tuple(r) for r in known.groupBy("label").count().orderBy("label").collect()]
    total, reached, bracket = sum(n for _, n in counts), 0, None
    place = F.pmod(F.xxhash64("dim_customer_key"), F.lit(1_000_000)) / 1_000_000
    for label, n in counts:
        reached += n
        below = place < reached / total
        bracket = F.when(below, label) if bracket is None else bracket.when(below, label)
    if bracket is None:
        bracket = F.lit(None).cast("string")
    return members.withColumn("predicted_age_bracket", bracket)


def accuracy_report(model: AgeModel, held: DataFrame) -> DataFrame:
    """Held-out accuracy next to the held-out share of its most common bracket."""
    pred = model.predict(held)
    spark = held.sparkSession
    acc = _accuracy(pred, "predicted_age_bracket")
    top = held.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    n = held.count()
    base = (top["count"] / n) if n else 0.0
    return spark.createDataFrame(
        [
            (
                n,
                acc,
                top["label"] if top else None,
                base,
                "random_forest" if model.pipeline_model is not None else "most_common_bracket",
            )
        ],
        "held_out_keys bigint, accuracy double, baseline_bracket string, baseline_accuracy double,"
        " model string",
    )


def impute_age_brackets(t: StarTables, for_counts: bool = False) -> tuple[DataFrame, DataFrame]:
    """(predictions for unlabelled member keys, held-out accuracy report).

    for_counts: without a forest, spread members over the brackets rather than give all the most
    common one. The features are written once, for every step of the training reads them."""
    spark = t.fact.sparkSession
    path = workspace.run_folder(spark, "age_features")
    member_features(t).write.parquet(path)
    features = spark.read.parquet(path)
    train, held = holdout_split(features)
    model = fit_age_model(train)
    report = accuracy_report(model, held)
    unlabelled = features.where(F.col("label").isNull())
    if for_counts and model.pipeline_model is None:
        predicted = spread_brackets(unlabelled, features.where(F.col("label").isNotNull()))
    else:
        predicted = model.predict(unlabelled)
    preds = predicted.select(
        "dim_customer_key", F.col("predicted_age_bracket").cast("string")
    )
    return preds, report
