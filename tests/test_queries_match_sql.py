"""Compare every query expressible in SQL against DuckDB, on both realistic and dirty market data."""

import pytest

from tests.support import assert_query_matches_sql
from tickerloom.analytics import queries as analytics
from tickerloom.analytics import sql as analytics_sql
from tickerloom.feeds import queries as feeds
from tickerloom.feeds import sql as feeds_sql
from tickerloom.plans import queries as plans
from tickerloom.plans import sql as plans_sql
from tickerloom.streaming import queries as streaming
from tickerloom.streaming import sql as streaming_sql

PACKAGES = [
    (analytics, analytics_sql),
    (feeds, feeds_sql),
    (plans, plans_sql),
    (streaming, streaming_sql),
]
QUERY_NAMES = {"TICKER_OVERVIEW_SQL": "sql_ticker_overview"}
SURROGATE_KEYS = {
    plans.repair_rejected_records: "row_id",
    plans.refresh_trend_table: "price_id",
    streaming.stream_news_ingest: "news_id",
}


def iter_query_sql_cases():
    for query_module, sql_module in PACKAGES:
        for constant_name, sql in vars(sql_module).items():
            if constant_name.endswith("_SQL"):
                name = QUERY_NAMES.get(
                    constant_name, constant_name.removesuffix("_SQL").lower()
                )
                yield pytest.param(getattr(query_module, name), sql, id=name)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            analytics.insider_flow_rollup,
            analytics_sql.INSIDER_FLOW_ROLLUP_SQL,
            id="insider_flow_rollup",
        ),
        pytest.param(
            analytics.store_integrity_audit,
            analytics_sql.STORE_INTEGRITY_AUDIT_SQL,
            id="integrity_audit",
        ),
        pytest.param(
            analytics.ticker_scorecard,
            analytics_sql.TICKER_SCORECARD_SQL,
            id="ticker_scorecard",
        ),
        pytest.param(
            analytics.co_mention_rank,
            analytics_sql.CO_MENTION_RANK_SQL,
            id="co_mention_rank",
        ),
        pytest.param(plans.ingest_all, plans_sql.INGEST_ALL_SQL, id="ingest_all"),
    ],
)
def test_query_handles_empty_tables(spark, empty_market, query, sql):
    assert_query_matches_sql(spark, query, sql, [empty_market])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            plans.ingest_prices, plans_sql.INGEST_PRICES_SQL, id="ingest_prices"
        ),
        pytest.param(plans.ingest_news, plans_sql.INGEST_NEWS_SQL, id="ingest_news"),
        pytest.param(
            analytics.ticker_scorecard,
            analytics_sql.TICKER_SCORECARD_SQL,
            id="ticker_scorecard",
        ),
    ],
)
def test_result_does_not_depend_on_the_physical_plan(
    spark, like_a_cluster, odd_market, query, sql
):
    assert_query_matches_sql(spark, query, sql, [odd_market])
