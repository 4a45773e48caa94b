"""Chance that an unpaid bill is still unpaid 60 days after its period.

A logistic regression (Spark ML) is trained on bills whose outcome is known:
those paid, and those still unpaid more than ``grace_days`` after the period
began. Features come from the bill and from how its apartment dealt with bills
that were due before it; training and scoring run on executors. A bill that has
been unpaid for that long already is late for certain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utility_ledger.functions.columns import date_lit
from utility_ledger.operators import billing
from utility_ledger.sources.tables import Ledger

FEATURES = ["log_amount", "month", "late_share", "paid_count", "owners"]


AS_OF = dt.date(2025, 1, 1)


def bill_features(ledger: Ledger, grace_days: int = 60, as_of: dt.date = AS_OF) -> DataFrame:
    """Priced bills of known apartments with features and, where the outcome is known, the label."""
    bills = billing.priced_bills(ledger.bills.filter(F.col("value").isNotNull()), ledger.utilities).join(
        ledger.apartments.select(F.col("id").alias("apart_id")), "apart_id", "left_semi",
    )
    age = F.datediff(date_lit(as_of), F.col("pay_period"))
    late = (F.datediff("pay_date", "pay_period") > grace_days).cast("double")
    labelled = bills.withColumn("label", F.coalesce(late, F.when(age > grace_days, 1.0)))
    # outcomes that were known when this bill's period began
    earlier = Window.partitionBy("apart_id").orderBy(F.unix_date("pay_period")).rangeBetween(Window.unboundedPreceding, -grace_days - 1)
    labelled = labelled.withColumns({"late_share": F.avg("label").over(earlier), "paid_count": F.count("label").over(earlier).cast("double")})
    owners = ledger.ownerships.groupBy("apart_id").agg(F.count_distinct("user_id").cast("double").alias("owners"))
    return (
        labelled.join(owners, "apart_id", "left")
        .select(
            "id", "apart_id", "util_name", "pay_period", "pay_date", "label",
            F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.month("pay_period").cast("double").alias("month"),
            F.coalesce("late_share", F.lit(0.5)).alias("late_share"),
            F.coalesce("paid_count", F.lit(0.0)).alias("paid_count"),
            F.coalesce("owners", F.lit(0.0)).alias("owners"),
        )
    )


def late_payment_model(training: DataFrame) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="util_name", outputCol="util_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["util_index"], outputCols=["util_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["util_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def predict_late_payment(ledger: Ledger, grace_days: int = 60, as_of: dt.date = AS_OF) -> DataFrame:
    features = bill_features(ledger, grace_days, as_of)
    model = late_payment_model(features).fit(features.filter(F.col("label").isNotNull()))
    unpaid = features.filter(F.col("pay_date").isNull())
    scored = model.transform(unpaid)
    age = F.datediff(date_lit(as_of), F.col("pay_period"))
    return scored.select(
        F.col("id").alias("bill_id"), "apart_id", "util_name", "pay_period", age.alias("age_days"),
        F.when(age >= grace_days, 1.0).otherwise(vector_to_array("probability")[1]).alias("p_late"),
    )
