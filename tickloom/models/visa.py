"""Models trained on cases filed before a cutoff date and used to score later cases.

Each model falls back to a constant prediction when there is no usable training data.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tickloom.functions.text import normalize_code, null_if_empty, occupation_code
from tickloom.models.features import category_tokens, title_tokens, with_hashed_features
from tickloom.operators.cases import get_latest_records
from tickloom.operators.rows import max_row_per_key
from tickloom.operators.wages import get_cases_with_annual_wage
from tickloom.workspace import materialize

_WAGE_CATEGORIES = ("soc_code", "wage_level", "worksite_state", "company")
_DENIAL_CATEGORIES = (
    "wage_level",
    "wage_unit_of_pay",
    "full_time_position",
    "h1b_dependent",
    "visa_class",
    "company",
)

_DEFAULT_WAGE = 100_000.0

# Additive smoothing applied to each (token, code) count in naive Bayes.
_SMOOTHING = 0.1


def predict_wages(applications: DataFrame, cutoff_date: date) -> DataFrame:
    """Return `annual_wage` and `predicted_wage` for each test case, using ridge regression on the log wage."""
    tokens = concat(category_tokens(*_WAGE_CATEGORIES), title_tokens("job_title"))
    cases = materialize(
        get_cases_with_annual_wage(
            applications, "received_date", "job_title", *_WAGE_CATEGORIES
        )
        .withColumn("soc_code", occupation_code("soc_code"))
        .select("case_number", "received_date", "annual_wage", tokens.alias("tokens"))
    )
    train, test = _split(cases.withColumn("label", log("annual_wage")), cutoff_date)
    lower, upper = (
        train.approxQuantile("label", [0.25, 0.75], 0.001)
        or [math.log(_DEFAULT_WAGE)] * 2
    )
    if train.isEmpty():
        scored = test.withColumn("prediction", lit(lower))
    else:
        # Exclude outliers: a wage with the wrong pay unit is off by a factor of 12 to 2080 and would bias the fit.
        margin = max(3 * (upper - lower), 1.0)
        lower, upper = lower - margin, upper + margin
        inliers = train.filter(col("label").between(lower, upper))
        # Give the L2 penalty the weight of one case. Spark divides it by the label standard deviation.
        reg_param = inliers.agg(stddev_pop("label") / F.count("*")).first()[0]
        estimator = LinearRegression(
            solver="l-bfgs", regParam=reg_param, standardization=False, tol=1e-3
        )
        scored = estimator.fit(with_hashed_features(inliers)).transform(
            with_hashed_features(test)
        )
    predicted = exp(least(greatest("prediction", lit(lower)), lit(upper)))
    return scored.select(
        "case_number", "annual_wage", predicted.alias("predicted_wage")
    )


def predict_denials(applications: DataFrame, cutoff_date: date) -> DataFrame:
    """Return `denied` and `denial_probability` for each decided test case, using logistic regression."""
    status = normalize_code("case_status")
    cases = materialize(
        get_latest_records(
            applications, "received_date", "case_status", *_DENIAL_CATEGORIES
        )
        .filter(status.isin("denied", "certified", "certified - withdrawn"))
        .withColumns(
            {
                "denied": status == "denied",
                "tokens": category_tokens(*_DENIAL_CATEGORIES),
            }
        )
        .select("case_number", "received_date", "denied", "tokens")
    )
    train, test = _split(
        cases.withColumn("label", col("denied").cast("double")), cutoff_date
    )
    # Collapse identical cases into one weighted example so each solver iteration scans far fewer rows.
    examples = materialize(
        train.groupBy("tokens", "label").agg(F.count("*").alias("weight"))
    )
    count, denials = examples.agg(
        F.sum("weight"), F.sum(col("label") * col("weight"))
    ).first()
    if not denials or denials == count:
        smoothed_rate = ((denials or 0) + 1) / ((count or 0) + 2)
        return test.select(
            "case_number", "denied", lit(smoothed_rate).alias("denial_probability")
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=2 / count, standardization=False, tol=1e-3
    )
    model = estimator.fit(with_hashed_features(examples))
    probability = vector_to_array("probability")[1].alias("denial_probability")
    return model.transform(with_hashed_features(test)).select(
        "case_number", "denied", probability
    )


def predict_occupations(applications: DataFrame, cutoff_date: date) -> DataFrame:
    """Return `known_code` and `predicted_code` for each non-training case, using naive Bayes on the job title."""
    cases = materialize(
        get_latest_records(applications, "received_date", "job_title", "soc_code")
        .filter(col("job_title").isNotNull())
        .withColumn("known_code", null_if_empty(occupation_code("soc_code")))
        .select(
            "case_number",
            "received_date",
            F.lower("job_title").alias("title"),
            "known_code",
        )
    )
    is_train = coalesce(
        col("known_code").isNotNull() & (col("received_date") < cutoff_date), lit(False)
    )
    to_score = cases.filter(~is_train)
    examples = materialize(
        cases.filter(is_train).groupBy("title", col("known_code").alias("code")).count()
    )
    priors = examples.groupBy("code").agg(F.sum("count").alias("cases"))
    most_frequent_code = priors.agg(F.max(struct("cases", "code"))["code"]).scalar()
    predictions = materialize(
        _predict_most_likely_codes(
            to_score.select("title").distinct(), examples, priors
        )
    )
    return to_score.join(predictions, "title", "left").select(
        "case_number",
        "known_code",
        coalesce("code", most_frequent_code).alias("predicted_code"),
    )


def _predict_most_likely_codes(
    titles: DataFrame, examples: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return the most likely `code` for each title, among codes that co-occur with one of its tokens in training.

    The model is a DataFrame of counts by token and code, so it scales to any number of tokens and codes.
    """
    token = explode(array_distinct(title_tokens("title"))).alias("token")
    counts = materialize(
        examples.select("*", token)
        .groupBy("token", "code")
        .agg(F.sum("count").alias("uses"))
    )
    vocabulary = materialize(counts.select("token").distinct())
    unseen_log_prob = log(
        _SMOOTHING / (F.sum("uses") + _SMOOTHING * vocabulary.count())
    )
    code_stats = materialize(
        counts.groupBy("code").agg(unseen_log_prob.alias("unseen")).join(priors, "code")
    )
    known_tokens = (
        titles.select("title", token)
        .join(vocabulary, "token", "left_semi")
        .withColumn("tokens", F.count("*").over(Window.partitionBy("title")))
    )
    # Score every token as unseen for the code, then add the log-likelihood gain of the observed tokens.
    scored = (
        known_tokens.join(counts, "token")
        .groupBy("title", "tokens", "code")
        .agg(F.sum(log1p(col("uses") / _SMOOTHING)).alias("gain"))
        .join(code_stats, "code")
        .withColumn(
            "score",
            F.round(log("cases") + col("tokens") * col("unseen") + col("gain"), 9),
        )
    )
    return max_row_per_key(scored, ["title"], ["score", "code"])


def _split(cases: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    received_date = col("received_date")
    return cases.filter(received_date < cutoff_date), cases.filter(
        received_date >= cutoff_date
    )
