"""Every report with reference SQL returns exactly the SQL's rows (DuckDB)."""

import importlib

import pytest

from compare import duck, duck_rows, spark_rows
from shoplens.plans.sql import oracle_queries

MODULES = ["shoplens.streaming.windows", "shoplens.streaming.ads", "shoplens.plans.reports", "shoplens.plans.actions", "shoplens.plans.categories", "shoplens.plans.pages", "shoplens.plans.areas",
           "shoplens.plans.users", "shoplens.plans.ads"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(data_root):
    return duck(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, data_root, con, name):
    got = spark_rows(job(name)(spark, f"{data_root}/sf0.01"))
    want = duck_rows(con, oracle_queries()[name])
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duck(f"{data_root}/odd")


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql_on_odd_rows(spark, data_root, odd_con, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    con = odd_con
    got = spark_rows(job(name)(spark, f"{data_root}/odd"))
    assert got == duck_rows(con, oracle_queries()[name])


@pytest.mark.parametrize("name", ["session_summary", "hourly_area_traffic", "ad_clicks_by_local_day",
                                  "daily_ad_counts", "user_retention", "heavy_users_per_day",
                                  "windowed_ad_counts_watermark", "page_conversion"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, con, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(job(name)(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duck_rows(con, oracle_queries()[name])
