"""Loan application jobs: distance to the branch, landing URL parts, campaign counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import haversine_distance
from tidemark.functions.urls import url_host, url_parameter, url_path
from tidemark.operators.joins import join_summary
from tidemark.sources.tables import read_table

# URL parameter naming the marketing source.
SOURCE_PARAMETER = "utm_source"


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def applicant_branch_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from each applicant to the application's branch, in miles and km.

    Applications without a known branch, a coordinate, or with a coordinate out of range
    give no row. The branch table is broadcast after its size is checked.
    """
    apps = _applications(spark, data_dir).select("application_id", "branch_id", "applicant_lat", "applicant_lon")
    branches = read_table(spark, data_dir, "branches").select("branch_id", "lat", "lon")
    in_range = lambda lat, lon: (F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
    apps = apps.where(in_range("applicant_lat", "applicant_lon"))
    branches = branches.where(in_range("lat", "lon"))
    joined = join_summary(apps, branches, ["branch_id"])
    return joined.select(
        "application_id", "branch_id",
        haversine_distance("applicant_lat", "applicant_lon", "lat", "lon", "mi").alias("distance_mi"),
        haversine_distance("applicant_lat", "applicant_lon", "lat", "lon", "km").alias("distance_km"))


def application_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and marketing source of each application's landing URL."""
    apps = _applications(spark, data_dir).where(F.col("landing_url").isNotNull())
    return apps.select("application_id", url_host("landing_url").alias("url_host"),
                       url_path("landing_url").alias("url_path"),
                       url_parameter("landing_url", SOURCE_PARAMETER).alias("utm_source"))


def campaign_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, funded applications and requested total per marketing source (NULL is a source)."""
    apps = _applications(spark, data_dir)
    return apps.groupBy(url_parameter("landing_url", SOURCE_PARAMETER).alias("utm_source")).agg(
        F.count(F.lit(1)).alias("applications"), F.count("loan_id").alias("funded"),
        F.sum("requested_amount").cast("bigint").alias("requested_total"))
