"""Tests for the feature extraction used to predict industries."""

from pyspark.sql.functions import lit

from scrubwell.learning import industries
from tests.support import Report, to_multiset, make_reports_df


def test_extracts_distinct_features_per_company_id(spark):
    report = Report("Banana Banana", "Oslo", "Food", stage="Seed", country="Norway")
    df = make_reports_df(
        spark, [report, report._replace(company="BANANA banána", location="Bergen")] * 2
    )
    companies_df = industries._aggregate_companies(df).withColumn("id", lit(7))
    features = ["any company", "word banana", "part banana"]
    features += ["location oslo", "location bergen", "stage seed", "country norway"]
    assert to_multiset(industries._extract_features(df, companies_df)) == to_multiset(
        (7, "food", feature) for feature in features
    )
