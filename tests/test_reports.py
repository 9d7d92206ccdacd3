import pytest
from pyspark.sql import functions as F

from loglens.plans import reports
from loglens.sources import tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, sf_dir):
    return {
        "log": tables.access_log(spark, sf_dir),
        "lookup": tables.host_country(spark, sf_dir),
        "users": tables.users(spark, sf_dir),
        "messages": tables.message_lines(spark, sf_dir),
        "text": tables.text_lines(spark, sf_dir),
    }


def test_requests_per_country_matches_sql(inputs, duck):
    df = reports.requests_per_country(inputs["log"], inputs["lookup"])
    assert_same_rows(df, duck.sql(reports.REQUESTS_PER_COUNTRY_SQL).fetchall(), ordered=True)


def test_urls_per_country_matches_sql(inputs, duck):
    df = reports.urls_per_country(inputs["log"], inputs["lookup"])
    assert_same_rows(df, duck.sql(reports.URLS_PER_COUNTRY_SQL).fetchall(), ordered=True)


def test_user_messages_matches_sql(inputs, duck):
    df = reports.user_messages(inputs["users"], inputs["messages"])
    assert_same_rows(df, duck.sql(reports.USER_MESSAGES_SQL).fetchall(), ordered=True)


def test_requests_per_host_matches_sql(inputs, duck):
    df = reports.requests_per_host(inputs["log"])
    assert_same_rows(df, duck.sql(reports.REQUESTS_PER_HOST_SQL).fetchall(), ordered=True)


def test_word_count_matches_sql(inputs, duck):
    df = reports.word_count(inputs["text"])
    assert_same_rows(df, duck.sql(reports.WORD_COUNT_SQL).fetchall(), ordered=True)


def test_report_laws(inputs):
    log, lookup = inputs["log"], inputs["lookup"]
    per_host = reports.requests_per_host(log)
    distinct_with_host = (log.where(F.col("line").isNotNull() & ~F.col("line").rlike("^ +$"))
                          .select("line_id").distinct().count())
    assert per_host.agg(F.sum("requests")).first()[0] == distinct_with_host
    r1 = {r.country: r.requests for r in reports.requests_per_country(log, lookup).collect()}
    r2 = reports.urls_per_country(log, lookup).groupBy("country").agg(F.sum("requests").alias("n"))
    for row in r2.collect():
        assert row.n <= r1[row.country]
    doubled = lookup.unionByName(lookup).repartition(7)
    assert (reports.requests_per_country(log, doubled).collect()
            == reports.requests_per_country(log, lookup).collect())
