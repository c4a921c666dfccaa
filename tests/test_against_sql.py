"""Compare every query expressible in SQL with DuckDB's results on the same tables."""

import pytest

from tests.support import assert_same_rows, run_sql
from tickyard.audits import queries as audits
from tickyard.audits import sql as audits_sql
from tickyard.market import bars
from tickyard.market import queries as market
from tickyard.market import sql as market_sql
from tickyard.plans import queries as plans
from tickyard.plans import sql as plans_sql
from tickyard.sources import queries as sources
from tickyard.sources import sql as sources_sql
from tickyard.sources.catalog import read_table

SQL_BY_QUERY = {
    plans.request_resolve: plans_sql.RESOLVED_REQUESTS,
    plans.calendar_expand: plans_sql.REQUESTED_DAYS,
    plans.fetch_manifest: plans_sql.MANIFEST,
    plans.weekday_filter: plans_sql.WEEKDAY_TICKS,
    plans.previous_weekday: plans_sql.PREVIOUS_WEEKDAYS,
    plans.weekday_feed_id: plans_sql.TICKS_WITH_FEED_ID,
    plans.feed_calendar: plans_sql.FEED_CALENDAR,
    plans.http_fetch: plans_sql.FIRST_RESPONSES,
    plans.table_layout: plans_sql.STORED_DAYS,
    plans.reload_replace_days: plans_sql.TOTALS_AFTER_RELOAD,
    plans.merge_new_ticks: plans_sql.DAYS_AFTER_MERGE,
    plans.repair_double_loads: plans_sql.DAYS_AFTER_REPAIR,
    plans.clean_tick_table: plans_sql.DAYS_AFTER_CLEANING,
    plans.archive_old_ticks: plans_sql.TOTALS_BY_TIER,
    sources.conform_types: sources_sql.CONFORMED_TICKS_SQL,
    sources.rebalance: sources_sql.ALL_TICKS_SQL,
    sources.http_insert_sink: sources_sql.ALL_TICKS_SQL,
    audits.contract_check: audits_sql.SCHEMA_VIOLATIONS,
    audits.delivery_lateness: audits_sql.DELIVERY_DELAYS,
    audits.header_drift: audits_sql.HEADER_DRIFT,
    audits.redelivery_diff: audits_sql.REDELIVERY_CHANGES,
    audits.reconcile_landing_table: audits_sql.RECONCILED_DAYS,
    audits.float_precision_loss: audits_sql.FLOAT_PRECISION_LOSS,
    audits.feed_availability: audits_sql.FEED_AVAILABILITY,
    audits.coverage_gaps: audits_sql.COVERAGE_GAPS,
    audits.intraday_outages: audits_sql.INTRADAY_OUTAGES,
    audits.daily_count_anomalies: audits_sql.COUNT_ANOMALIES,
    audits.column_profile: audits_sql.COLUMN_PROFILE,
    audits.tick_rule_violations: audits_sql.VIOLATIONS_BY_DAY,
    market.minute_bars: market_sql.MINUTE_BARS,
    market.daily_bars: market_sql.DAILY_BARS,
    market.volume_bars: market_sql.VOLUME_BARS,
    market.filled_price_grid: market_sql.FILLED_PRICE_GRID,
    market.rolling_vwap: market_sql.ROLLING_VWAP,
    market.trade_quote_match: market_sql.MATCHED_QUOTES,
    market.trading_costs: market_sql.SPREAD_COSTS,
    market.momentum_backtest: market_sql.MOMENTUM_PNL,
    market.time_weighted_spread: market_sql.TIME_WEIGHTED_SPREAD,
    market.order_flow_imbalance: market_sql.ORDER_FLOW_IMBALANCE,
    market.realized_volatility: market_sql.REALIZED_VOLATILITY,
    market.price_spikes: market_sql.PRICE_SPIKES,
    market.continuous_futures: market_sql.CONTINUOUS_FUTURES,
    market.term_structure: market_sql.TERM_STRUCTURE,
    market.option_chain: market_sql.OPTION_CHAIN,
    market.daily_tick_summary: market_sql.DAILY_SUMMARY,
    market.intraday_volume_curve: market_sql.INTRADAY_VOLUME_CURVE,
    market.top_contracts: market_sql.TOP_CONTRACTS,
    market.turnover_rollup: market_sql.TURNOVER_ROLLUP,
    market.return_correlation: market_sql.RETURN_CORRELATION,
    market.correlation_clusters: market_sql.CORRELATION_CLUSTERS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


def test_volume_bars_match_sql_when_duplicate_runs_are_split(spark, awkward_dir):
    bars_df = bars.volume_bars(read_table(spark, awkward_dir, "ticks"), max_run=37)
    assert_same_rows(bars_df, run_sql(awkward_dir, market_sql.VOLUME_BARS))
