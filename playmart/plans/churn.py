"""Predicts which listeners will stop listening.

The model is trained on earlier moments whose outcome was already known at the
moment of prediction: what a listener had done by then, and whether they played
anything in the weeks after.  Listeners are described by a few numbers each, so
training and prediction work on one row per listener and moment.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timeparts import MS_PER_DAY
from playmart.operators.star import plays

HORIZON_MS = 28 * MS_PER_DAY
#: Days before the moment of prediction at which outcomes are learned; all end by that moment.
TRAINING_DAYS = (28, 35, 42, 56)
_FEATURES = ["all_plays", "recent_plays", "last_week", "days_since", "known_days", "active_days", "gap"]


def _described(played: DataFrame, moments: list[int]) -> DataFrame:
    """One row per moment and listener with a play before it, with ``churned`` as of the weeks after."""
    rows = played.groupBy("userId", F.floor(F.col("ts") / MS_PER_DAY).alias("day"), *[((F.col("ts") >= m) & (F.col("ts") <= m + HORIZON_MS)).alias(f"in{i}") for i, m in enumerate(moments)], *[(F.col("ts") < m).alias(f"before{i}") for i, m in enumerate(moments)]).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    each = F.array(*[F.struct(F.lit(m).alias("moment"), F.col(f"before{i}").alias("before"), F.col(f"in{i}").alias("after")) for i, m in enumerate(moments)])
    known = rows.select("userId", "day", "n", "first", "last", F.inline(each)).where("before or after")
    before = F.col("before")

    def since(days: int):
        return F.coalesce(F.sum(F.when(before & (F.col("last") >= F.col("moment") - days * MS_PER_DAY), F.col("n"))), F.lit(0))

    facts = known.groupBy("userId", "moment").agg(
        F.sum(F.when(before, F.col("n"))).alias("all"),
        since(14).alias("recent"),
        since(7).alias("week"),
        F.max(F.when(before, F.col("last"))).alias("last"),
        F.min(F.when(before, F.col("first"))).alias("first"),
        F.count_if(before).alias("days"),
        (~F.bool_or("after")).alias("churned"),
    ).where("all is not null")
    days_since, known_days = [(F.col("moment") - F.col(c)) / MS_PER_DAY for c in ("last", "first")]
    return facts.select(
        "userId",
        "moment",
        "churned",
        F.log1p("all").alias("all_plays"),
        F.log1p("recent").alias("recent_plays"),
        F.log1p("week").alias("last_week"),
        F.log1p(days_since).alias("days_since"),
        F.log1p(known_days).alias("known_days"),
        F.log1p("days").alias("active_days"),
        # How long the silence is for someone who plays this often.
        F.log1p(days_since * F.col("days") / (known_days + 1)).alias("gap"),
    )


def predict_listener_churn(events: DataFrame, moment: int | None = None) -> DataFrame:
    """Per listener with a play before ``moment``: the risk of playing nothing in the next 28 days, and whether it came true.

    ``moment`` is in epoch milliseconds, by default 28 days before the log's last
    event.  Plays from then on have no influence on the risk.  If the earlier
    outcomes are all alike, nothing can be learned, and the risk falls with the
    number of plays.
    """
    if moment is None:
        last = events.agg(F.max("ts")).first()[0]
        moment = (last or 0) - HORIZON_MS
    played = plays(events).select("userId", "ts")
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    # Outcomes up to ``moment`` count; a horizon that ends with it must not see plays at the moment itself.
    known = _described(played.where(F.col("ts") < moment), [moment - d * MS_PER_DAY for d in TRAINING_DAYS])
    train = vectors.transform(known.withColumn("label", F.col("churned").cast("double"))).select("features", "label")
    now = _described(played, [moment])
    if train.select("label").distinct().count() < 2:
        return now.select(F.col("userId").alias("user_id"), (1 / (1 + F.col("all_plays"))).alias("churn_risk"), "churned")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(train)
    risk = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(vectors.transform(now)).select(F.col("userId").alias("user_id"), risk.alias("churn_risk"), "churned")
