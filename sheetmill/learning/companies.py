"""Predictive models for registered companies. Companies whose `bin` ends in 0 or 1 form the holdout set (`held_out`)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    date_diff,
    explode,
    lit,
    lower,
    regexp_extract_all,
    trim,
    when,
)

from sheetmill.functions.values import is_n_digits, read_date
from sheetmill.learning.bayes import TokenModel
from sheetmill.reports.register import get_current_companies, add_listed_flag
from sheetmill.scratch import stage

_HOLDOUT_EXPR = "right(bin, 1) IN ('0', '1') AS held_out"
_NUM_HASH_FEATURES = 4096
_BASE_COLUMNS = ("bin", "held_out", "is_listed")
_RISK_FEATURES = {
    "size_class": "krp",
    "division": "left(oked_1, 2)",
    "region": "left(kato, 2)",
    "address_crowd": "string(int(log(4, coalesce(same_legal_address, 1))))",
    "head_crowd": "string(int(log(4, coalesce(same_head_fio, 1))))",
    **{
        f"under_{years}_years": f"age_days < {years} * 365.25"
        for years in (1, 2, 4, 6, 8, 10, 12, 15, 20)
    },
}


def predict_activity_division(register: DataFrame) -> DataFrame:
    """Predict each company's `division`, the first two digits of its main activity code, from its name tokens."""
    companies = get_current_companies(
        register, ["oked_1", "full_name_ru", "full_name_kz"]
    ).select(
        "bin",
        F.expr(_HOLDOUT_EXPR),
        when(is_n_digits(col("oked_1"), 5), F.expr("left(oked_1, 2)")).alias(
            "division"
        ),
        lower(concat_ws(" ", "full_name_ru", "full_name_kz")).alias("names"),
    )
    companies = stage(companies, "companies")
    distinct_tokens = array_distinct(
        regexp_extract_all("names", lit(r"[\p{L}\p{Nd}]+"), 0)
    )
    tokens = companies.withColumn("token", explode(distinct_tokens))

    def select_training_rows(df: DataFrame) -> DataFrame:
        return df.filter("NOT held_out AND division IS NOT NULL").withColumnRenamed(
            "division", "label"
        )

    model = TokenModel.fit(
        select_training_rows(companies), select_training_rows(tokens)
    )
    return model.predict(companies.drop("names"), tokens, ["bin"])


def predict_listing_risk(register: DataFrame, listed: DataFrame) -> DataFrame:
    """Predict each company's probability (`score`) of being on a list of unreliable taxpayers.

    Fits a logistic regression on size class, age, activity, region, and the number of companies that share the
    company's legal address or director.
    """
    examples = _build_company_features(register, listed)
    positive_rate = (
        examples.filter("NOT held_out")
        .selectExpr("coalesce(avg(int(is_listed)), 0D)")
        .first()[0]
    )
    if positive_rate in (0, 1):
        return examples.select(*_BASE_COLUMNS, lit(positive_rate).alias("score"))
    hasher = FeatureHasher(
        inputCols=list(_RISK_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    features_df = hasher.transform(examples)
    train_df = features_df.filter("NOT held_out").selectExpr(
        "features", "double(is_listed) AS label"
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(train_df)
    return model.transform(features_df).select(
        *_BASE_COLUMNS, F.round(vector_to_array("probability")[1], 6).alias("score")
    )


def _build_company_features(register: DataFrame, listed: DataFrame) -> DataFrame:
    string_cols = ["krp", "oked_1", "kato", "legal_address", "head_fio"]
    companies = add_listed_flag(
        get_current_companies(
            register, ["snapshot_date", "registration_date", *string_cols]
        ),
        listed,
    )
    companies = companies.select(
        "bin",
        F.expr(_HOLDOUT_EXPR),
        "is_listed",
        date_diff("snapshot_date", read_date(trim("registration_date"))).alias(
            "age_days"
        ),
        *(trim(col_name).alias(col_name) for col_name in string_cols),
    )
    companies = enriched = stage(companies, "companies")
    for col_name in ("legal_address", "head_fio"):
        shared_value_counts = (
            companies.groupBy(col_name)
            .agg(count("*").alias(f"same_{col_name}"))
            .filter(f"same_{col_name} > 1")
        )
        enriched = enriched.join(
            stage(shared_value_counts, "shared-values"), col_name, "left"
        )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _RISK_FEATURES.items())
    return stage(enriched.selectExpr(*_BASE_COLUMNS, *feature_exprs), "examples")
