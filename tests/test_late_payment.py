"""The late-payment model learns paying habits and scores every unpaid bill."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import tables
from utility_ledger.operators import late_payment
from utility_ledger.plans import insights
from utility_ledger.sources.tables import read_ledger


def test_late_payers_are_found_in_later_periods(spark):
    """Half of the apartments always pay late here; the model learns it from earlier periods."""
    ledger = read_ledger(spark, tables("sf0.01"))
    days = F.when(F.xxhash64("apart_id") % 2 == 0, 90).otherwise(10)
    known = late_payment.bill_features(ledger.with_bills(ledger.bills.withColumn("pay_date", F.date_add("pay_period", days))))
    # features only use outcomes known before a bill's period, so later bills tell the earlier ones nothing
    train, held_out = known.filter("pay_period < '2024-01-01'"), known.filter("pay_period >= '2024-01-01'")
    model = late_payment.late_payment_model(train).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.9


def test_scores_every_unpaid_bill_once(spark):
    folder = tables("sf0.001")
    scored = insights.predict_late_payment(spark, folder)
    assert scored.count() == scored.select("bill_id").distinct().count()
    assert scored.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
