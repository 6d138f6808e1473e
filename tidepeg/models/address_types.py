"""Classify addresses as exchanges, pools, bridges or other services using only behavioural features."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    lit,
    log,
    rint,
    substring,
    try_divide,
    unix_seconds,
)

from tidepeg.functions.assets import STABLECOINS, USDT
from tidepeg.functions.numbers import total
from tidepeg.models.training import SEED, repartition_deterministically
from tidepeg.operators.labels import normalise_addresses
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    deduplicate_transfers,
    explode_legs,
    get_payments,
)
from tidepeg.scratch import Staged, materialize

# Addresses ending in these hex digits (25% of all addresses) are held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

_FEATURE_DECIMALS = 4
_MISSING_FEATURE_VALUE = -100.0


def behaviour(transfers: DataFrame) -> DataFrame:
    """Build a ``behaviour`` feature array for every address that sent or received a stablecoin."""
    outgoing = col("outgoing")
    log_amount = log("amount")
    payments = deduplicate_transfers(
        get_payments(transfers, STABLECOINS),
        *ADDRESS_COLUMNS,
        "amount",
        "symbol",
        "block_timestamp"
    )
    by_counterparty = (
        explode_legs(payments)
        .groupBy(col("party").alias("address"), "counterparty")
        .agg(
            count_if(outgoing).alias("sent"),
            count_if(~outgoing).alias("received"),
            total("amount", outgoing).alias("sent_amount"),
            F.sum("amount").alias("turnover"),
            total(log_amount, outgoing).alias("sent_sizes"),
            total(log_amount, ~outgoing).alias("received_sizes"),
            F.min(log_amount).alias("smallest"),
            F.max(log_amount).alias("largest"),
            count_if(col("symbol") == USDT).alias("in_usdt"),
            count_if(col("amount") == rint("amount")).alias("whole_amounts"),
            F.min(unix_seconds("block_timestamp")).alias("first"),
            F.max(unix_seconds("block_timestamp")).alias("last"),
        )
    )
    sent_count = F.sum("sent")
    received_count = F.sum("received")
    has_sent = col("sent") > 0
    has_received = col("received") > 0
    mean_log_sent = try_divide(F.sum("sent_sizes"), sent_count)
    mean_log_received = try_divide(F.sum("received_sizes"), received_count)
    features = [
        sent_count,
        received_count,
        sent_count / (sent_count + received_count),
        count_if(has_sent),
        count_if(has_received),
        try_divide(count_if(has_sent), sent_count),
        try_divide(count_if(has_received), received_count),
        count_if(has_sent & has_received) / F.count("*"),
        F.sum("sent_amount") / F.sum("turnover"),
        mean_log_sent,
        mean_log_received,
        mean_log_sent - mean_log_received,
        F.max("largest") - F.min("smallest"),
        F.sum("in_usdt") / (sent_count + received_count),
        F.sum("whole_amounts") / (sent_count + received_count),
        F.max("last") - F.min("first"),
    ]
    rounded = [
        coalesce(F.round(feature, _FEATURE_DECIMALS), lit(_MISSING_FEATURE_VALUE))
        for feature in features
    ]
    return by_counterparty.groupBy("address").agg(array(*rounded).alias("behaviour"))


def classify_addresses(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each active address's type with a random forest trained on labelled addresses outside the holdout set."""
    known_types = (
        normalise_addresses(labels)
        .groupBy("address")
        .agg(F.min("label_type").alias("known_type"))
    )
    has_type = col("known_type").isNotNull()
    is_holdout = has_type & substring("address", -1, 1).isin(*HOLDOUT_SUFFIXES)
    with Staged(
        behaviour(transfers)
        .join(known_types, "address", "left")
        .withColumn("held_out", is_holdout)
    ) as staged:
        features_df = staged.frame.withColumn("features", array_to_vector("behaviour"))
        predictions = _predict_types(
            features_df.filter(has_type & ~col("held_out")), features_df
        )
        return materialize(
            predictions.select("address", "known_type", "held_out", "predicted_type")
        )


def _predict_types(train_df: DataFrame, features_df: DataFrame) -> DataFrame:
    class_counts = dict(sorted(train_df.groupBy("known_type").count().collect()))
    if len(class_counts) < 2:
        return features_df.withColumn(
            "predicted_type", lit(next(iter(class_counts), None)).cast("string")
        )
    types = lit(list(class_counts))
    # Balance classes with inverse-frequency weights. Integer weights sum exactly in any order.
    class_weights = lit(
        [
            round(10 * max(class_counts.values()) / count)
            for count in class_counts.values()
        ]
    )
    label = (array_position(types, col("known_type")) - 1).cast("int")
    weighted_df = train_df.withColumns(
        {"label": label, "weight": get(class_weights, label)}
    )
    examples = repartition_deterministically(
        weighted_df, "address", sum(class_counts.values())
    )
    model = RandomForestClassifier(
        weightCol="weight", numTrees=30, maxDepth=7, seed=SEED
    ).fit(examples)
    return model.transform(features_df).withColumn(
        "predicted_type", get(types, col("prediction").cast("int"))
    )


def held_out_recall(predictions: DataFrame) -> DataFrame:
    """Return the address count and recall for each type in the holdout set."""
    is_correct = (col("predicted_type").eqNullSafe(col("known_type"))).cast("double")
    holdout_by_type = predictions.filter("held_out").groupBy("known_type")
    return holdout_by_type.agg(
        F.count("*").alias("addresses"), avg(is_correct).alias("recall")
    )
