"""How likely customers are to redeem a coupon, learned from what they did in earlier months."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.money import is_redeemed
from campaign_metrics.functions.segments import tenure_segment
from campaign_metrics.operators.eligibility import attach_coupons

# How many lines at the overall share are added to a customer's own, so that a few lines don't decide.
PRIOR_LINES = 10
ATTRIBUTES = ["Gender", "Location", "tenure_segment"]
CERTAIN = 1e-6  # no score comes closer to 0 or 1


def monthly_redemptions(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer and month: coupon-eligible lines with a status, and how many redeemed the coupon."""
    eligible = attach_coupons(sales, coupons).where(F.col("Coupon_Status").isNotNull())
    per_month = eligible.groupBy("CustomerID", F.trunc("Transaction_Date_fmt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_redeemed(F.col("Coupon_Status"))).alias("redeemed")
    )
    return per_month.join(customers.select("CustomerID"), ["CustomerID"], "inner")


def _own_share(share: float) -> Column:
    """A customer's redeemed share so far, drawn towards the overall one."""
    return (F.col("redeemed_before") + PRIOR_LINES * share) / (F.col("lines_before") + PRIOR_LINES)


def redemption_scores(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's chance of redeeming an eligible line in the latest month with such lines.

    A logistic regression learns from all earlier months how a customer's own share until then, and their gender,
    location and tenure segment, tell on the month's lines. Nothing of the latest month is used. Customers who always
    redeemed never score below their own share, and those who never did never above it.
    """
    # Kept while the model is fitted, so that the lines are read once for it and once for the scores.
    months = monthly_redemptions(sales, coupons, customers).persist()
    latest = months.agg(F.max("month")).first()[0]
    earlier = months.where(F.col("month") < F.lit(latest))
    lines, redeemed = earlier.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum("redeemed"), F.lit(0))).first()
    share = (redeemed + 1) / (lines + 2)

    attributes = customers.select("CustomerID", "Gender", "Location", tenure_segment(F.col("Tenure_Months")).alias("tenure_segment"))
    own = _own_share(share)
    evidence = F.log(own / (1 - own)).alias("evidence")
    totals = earlier.groupBy("CustomerID").agg(F.sum("lines").alias("lines_before"), F.sum("redeemed").alias("redeemed_before"))
    now = attributes.join(totals, ["CustomerID"], "left").fillna(0, ["lines_before", "redeemed_before"]).select("*", evidence)
    score = own
    if 0 < redeemed < lines:
        before = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0)).alias(f"{column}_before")
        outcomes = F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("redeemed").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("lines") - F.col("redeemed")).cast("double").alias("weight")),
        )
        past = earlier.select("*", so_far("lines"), so_far("redeemed")).join(attributes, ["CustomerID"])
        # Customers who were alike at the time make one sample, so samples grow far slower than customers do.
        alike = past.groupBy(*ATTRIBUTES, "lines_before", "redeemed_before").agg(
            F.sum("lines").alias("lines"), F.sum("redeemed").alias("redeemed")
        )
        samples = alike.select(*ATTRIBUTES, evidence, F.inline(outcomes)).where(F.col("weight") > 0).persist()
        model = Pipeline(
            stages=[
                FeatureHasher(inputCols=ATTRIBUTES, outputCol="attributes", numFeatures=256),
                VectorAssembler(inputCols=["evidence", "attributes"], outputCol="features"),
                LogisticRegression(weightCol="weight", regParam=1e-3),
            ]
        ).fit(samples)
        samples.unpersist()
        now = model.transform(now)
        learned = vector_to_array("probability")[1]
        always = F.col("redeemed_before") == F.col("lines_before")
        score = (
            F.when(F.col("lines_before") == 0, learned)
            .when(always, F.greatest(learned, own))
            .when(F.col("redeemed_before") == 0, F.least(learned, own))
            .otherwise(learned)
        )
    months.unpersist()
    bounded = F.greatest(F.least(score, F.lit(1 - CERTAIN)), F.lit(CERTAIN))
    return now.select("CustomerID", bounded.alias("redeem_probability"))
