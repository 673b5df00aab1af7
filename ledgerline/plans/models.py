"""Predictive and risk analytics: churn propensity, deposit forecast, multi-accounting score.

All three are built from the stored tables with Spark aggregates; the two
models train with Spark ML, so training data never passes through the
driver. Time references come from the data (the last ledger day), never
from the wall clock, so results are reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import strip_space
from .members import phone_key

DAY = 86400
HORIZON_DAYS = 30

CHURN_FEATURES = [
    "dep_cnt_30", "dep_amt_30", "dep_cnt_90", "dep_amt_90", "days_since_deposit", "ever_deposited",
    "wd_cnt_90", "wd_amt_90", "tenure_days",
]


def _last_ledger_day(deposits: DataFrame):
    return deposits.agg(F.max(F.to_date("create_time"))).scalar()


def _secs(a, b):
    return F.timestamp_diff("SECOND", a, b)


def churn_features(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, cutoff) -> DataFrame:
    """Per active member signed up before ``cutoff``: ledger activity before it and the 30-day label.

    ``churned`` is 1 when the member makes no deposit in the 30 days from
    ``cutoff`` (NULL would mean the window is not observed; the cut-offs
    used here always leave it inside the ledger).
    """
    t = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp_ntz")
    members = users.where((F.col("user_status") == 0) & (F.col("create_time").isNull() | (F.col("create_time") < t)))
    members = members.select("user_id", "create_time")
    d = deposits.select("user_id", "amount", "create_time").withColumn("age", _secs(F.col("create_time"), t))
    dep = d.groupBy("user_id").agg(
        F.count_if((F.col("age") > 0) & (F.col("age") <= 30 * DAY)).alias("dep_cnt_30"),
        F.sum(F.when((F.col("age") > 0) & (F.col("age") <= 30 * DAY), F.col("amount"))).alias("dep_amt_30"),
        F.count_if((F.col("age") > 0) & (F.col("age") <= 90 * DAY)).alias("dep_cnt_90"),
        F.sum(F.when((F.col("age") > 0) & (F.col("age") <= 90 * DAY), F.col("amount"))).alias("dep_amt_90"),
        F.min(F.when(F.col("age") > 0, F.col("age"))).alias("since"),
        F.count_if((F.col("age") <= 0) & (F.col("age") > -HORIZON_DAYS * DAY)).alias("future"),
    )
    w = withdrawals.select("user_id", "amount", "create_time").withColumn("age", _secs(F.col("create_time"), t))
    wd = w.groupBy("user_id").agg(
        F.count_if((F.col("age") > 0) & (F.col("age") <= 90 * DAY)).alias("wd_cnt_90"),
        F.sum(F.when((F.col("age") > 0) & (F.col("age") <= 90 * DAY), F.col("amount"))).alias("wd_amt_90"),
    )
    out = (
        members.join(dep, "user_id", "left")
        .join(wd, "user_id", "left")
    )
    return out.select(
        "user_id",
        F.coalesce(F.col("dep_cnt_30"), F.lit(0)).cast("double").alias("dep_cnt_30"),
        F.coalesce(F.col("dep_amt_30"), F.lit(0)).cast("double").alias("dep_amt_30"),
        F.coalesce(F.col("dep_cnt_90"), F.lit(0)).cast("double").alias("dep_cnt_90"),
        F.coalesce(F.col("dep_amt_90"), F.lit(0)).cast("double").alias("dep_amt_90"),
        F.coalesce(F.col("since") / DAY, F.lit(0)).cast("double").alias("days_since_deposit"),
        F.col("since").isNotNull().cast("double").alias("ever_deposited"),
        F.coalesce(F.col("wd_cnt_90"), F.lit(0)).cast("double").alias("wd_cnt_90"),
        F.coalesce(F.col("wd_amt_90"), F.lit(0)).cast("double").alias("wd_amt_90"),
        F.coalesce(_secs(F.col("create_time"), t) / DAY, F.lit(0)).cast("double").alias("tenure_days"),
        (F.coalesce(F.col("future"), F.lit(0)) == 0).cast("int").alias("churned"),
    )


def churn_propensity(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Probability that each active member makes no deposit in the 30 days after the cut-off.

    The cut-off is 30 days before the last ledger day, so the outcome is
    observed. A logistic regression is trained on the same features one
    horizon earlier (labels from the 30 days before the cut-off) and scores
    the members at the cut-off; ``churned`` is the observed outcome, kept for
    held-out evaluation. Features come from dated rows before the cut-off only:
    balances and last activity are stored as they are today, which would tell
    the outcome.
    """
    last_day = _last_ledger_day(deposits)
    cutoff = F.date_sub(last_day, HORIZON_DAYS).cast("timestamp_ntz")
    train_cut = F.date_sub(last_day, 2 * HORIZON_DAYS).cast("timestamp_ntz")
    train = churn_features(users, deposits, withdrawals, train_cut)
    score = churn_features(users, deposits, withdrawals, cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="churned", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "user_id",
        cutoff.alias("cutoff"),
        vector_to_array("probability")[1].alias("churn_probability"),
        "churned",
        *CHURN_FEATURES,
    )


def daily_deposit_series(deposits: DataFrame) -> DataFrame:
    """Deposit amount per calendar day from the first to the last ledger day, zero-filled."""
    daily = deposits.groupBy(F.to_date("create_time").alias("day")).agg(F.sum("amount").cast("double").alias("amount"))
    cal = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return cal.join(daily, "day", "left").select("day", F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"))


def _time_features(df: DataFrame, origin) -> DataFrame:
    return df.withColumn("t", F.datediff(F.col("day"), F.lit(origin)).cast("double")).withColumn(
        "dow", (F.dayofweek("day") - 1).cast("double")
    )


def deposit_forecast(deposits: DataFrame, horizon: int = 14) -> DataFrame:
    """Daily deposit totals forecast for the ``horizon`` days after the ledger ends.

    A linear trend plus a day-of-week effect is fitted by least squares to
    the whole zero-filled daily series, and
    forecasts are clipped at zero. The series has one row per day, so the fit
    is small whatever the ledger's size.
    """
    series = daily_deposit_series(deposits)
    bounds = series.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    origin, last = bounds["lo"], bounds["hi"]
    hist = _time_features(series, origin)
    future = series.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    future = _time_features(future, origin)
    stages = [
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(labelCol="amount", featuresCol="features", regParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(hist)
    pred = model.transform(future)
    return pred.select(
        "day",
        F.greatest(F.col("prediction"), F.lit(0.0)).cast("decimal(28,2)").alias("forecast_amount"),
        F.lit("trend+weekday").alias("method"),
    )


def _share_counts(df: DataFrame, key, name: str) -> DataFrame:
    keyed = df.select("user_id", key.alias("k")).where(F.col("k").isNotNull())
    sizes = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return keyed.join(sizes, "k").select("user_id", (F.col("n") - 1).alias(name))


def suspicious_account_score(
    users: DataFrame, devices: DataFrame, agents: DataFrame, deposits: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Multi-accounting and bonus-abuse score (0-100) per member, with the signals behind it.

    Signals: other accounts on the same phone number, device or registration
    address; an inviter that shares the member's phone or device (a member
    inviting itself); the size of the inviter's direct downline; and how much
    of what the member deposited it withdrew again. Group sizes are counted
    per key and joined back, so an address shared by a third of all members
    costs one aggregation, never a list of pairs.
    """
    pk = phone_key(F.col("phone"))
    dk = F.lower(strip_space(F.col("device_id")))
    ip = strip_space(F.col("register_ip"))
    phone = _share_counts(users, pk, "phone_shared")
    device = _share_counts(devices, F.when(dk != "", dk), "device_shared")
    address = _share_counts(users, F.when(ip != "", ip), "ip_shared")

    ident = users.select("user_id", pk.alias("pk")).join(devices.select("user_id", F.when(dk != "", dk).alias("dk")), "user_id", "left")
    inv = agents.where(F.col("inviter_user_id").isNotNull()).select("user_id", "inviter_user_id")
    fanout = inv.groupBy("inviter_user_id").agg(F.count(F.lit(1)).alias("inviter_fanout"))
    inviter_ident = ident.select(F.col("user_id").alias("inviter_user_id"), F.col("pk").alias("ipk"), F.col("dk").alias("idk"))
    referral = (
        inv.join(ident, "user_id", "left")
        .join(inviter_ident, "inviter_user_id", "left")
        .join(fanout, "inviter_user_id", "left")
        .select(
            "user_id",
            (F.coalesce(F.col("pk") == F.col("ipk"), F.lit(False)) | F.coalesce(F.col("dk") == F.col("idk"), F.lit(False))).alias(
                "inviter_shares_identity"
            ),
            "inviter_fanout",
        )
    )
    dep = deposits.groupBy("user_id").agg(F.sum("amount").alias("dep_total"), F.count(F.lit(1)).alias("dep_rows"))
    wd = withdrawals.groupBy("user_id").agg(F.sum("amount").alias("wd_total"))
    money = dep.join(wd, "user_id", "full").select(
        "user_id",
        F.coalesce(F.col("dep_rows"), F.lit(0)).alias("dep_rows"),
        F.when(F.col("dep_total") > 0, F.coalesce(F.col("wd_total"), F.lit(0)) / F.col("dep_total")).cast("double").alias(
            "withdrawal_ratio"
        ),
    )
    base = users.select("user_id")
    for part in (phone, device, address, referral, money):
        base = base.join(part, "user_id", "left")
    s = base.select(
        "user_id",
        F.coalesce(F.col("phone_shared"), F.lit(0)).cast("bigint").alias("phone_shared"),
        F.coalesce(F.col("device_shared"), F.lit(0)).cast("bigint").alias("device_shared"),
        F.coalesce(F.col("ip_shared"), F.lit(0)).cast("bigint").alias("ip_shared"),
        F.coalesce(F.col("inviter_shares_identity"), F.lit(False)).alias("inviter_shares_identity"),
        F.coalesce(F.col("inviter_fanout"), F.lit(0)).cast("bigint").alias("inviter_fanout"),
        F.col("withdrawal_ratio"),
        F.coalesce(F.col("dep_rows"), F.lit(0)).cast("bigint").alias("deposit_rows"),
    )

    def capped(c, cap):
        return F.least(F.col(c).cast("double"), F.lit(float(cap))) / cap

    bonus = F.when((F.col("withdrawal_ratio") >= 0.9) & (F.col("deposit_rows") <= 2), F.lit(1.0)).otherwise(F.lit(0.0))
    score = (
        25 * capped("phone_shared", 3)
        + 25 * capped("device_shared", 3)
        + 10 * capped("ip_shared", 5)
        + 20 * F.col("inviter_shares_identity").cast("double")
        + 5 * capped("inviter_fanout", 50)
        + 15 * bonus
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("phone_shared") > 0, F.lit("shared_phone")),
            F.when(F.col("device_shared") > 0, F.lit("shared_device")),
            F.when(F.col("ip_shared") > 0, F.lit("shared_address")),
            F.when(F.col("inviter_shares_identity"), F.lit("self_referral")),
            F.when(F.col("inviter_fanout") > 50, F.lit("referral_farm")),
            F.when(bonus > 0, F.lit("deposit_withdraw")),
        )
    )
    return s.select("*", F.round(score, 2).alias("score"), reasons.alias("reasons"))
