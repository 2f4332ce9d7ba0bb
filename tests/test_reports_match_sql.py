"""Every report against its reference SQL, run by DuckDB on the same files.

The clean sf0.01 tables and the odd copy (nulls, repeated rows, repeated keys,
case and white-space variants) are both checked. Reports with a stated row
order are compared in order.
"""

import pytest

from clickmart.plans import reports as r
from clickmart.plans.oracle import oracle_queries
from clickmart.plans.quality_gate import input_quality_gate
from clickmart.sources import ingest
from clickmart.streaming import continuous as stream

from compare import duckdb_rows, same_rows

REPORTS = {
    "last_paid_click_attribution": r.last_paid_click_attribution,
    "last_paid_click_top10": r.last_paid_click_top10,
    "first_paid_click_attribution": r.first_paid_click_attribution,
    "leads_current_state": r.leads_current_state,
    "conversion_paths": r.conversion_paths,
    "utm_tag_spellings": r.utm_tag_spellings,
    "campaign_mart_by_id": r.campaign_mart_by_id,
    "campaign_cash_mart": r.campaign_cash_mart,
    "lead_payment_reconciliation": r.lead_payment_reconciliation,
    "automated_traffic_filter": r.automated_traffic_filter,
    "cross_device_attribution": r.cross_device_attribution,
    "campaign_mart_history": r.campaign_mart_history,
    "input_quality_gate": input_quality_gate,
    "leads_by_click_hour": r.leads_by_click_hour,
    "reactivated_buyers": r.reactivated_buyers,
    "first_click_cohorts": r.first_click_cohorts,
    "latest_paid_visit_per_visitor": r.latest_paid_visit_per_visitor,
    "sessions_leads_range_join": r.sessions_leads_range_join,
    "paid_sessions": r.paid_sessions,
    "organic_sessions": r.organic_sessions,
    "lost_purchases_by_later_click": r.lost_purchases_by_later_click,
    "leads_by_learning_format": r.leads_by_learning_format,
    "learning_format_revenue_by_source": r.learning_format_revenue_by_source,
    "days_to_lead_distribution": r.days_to_lead_distribution,
    "lead_attribution_coverage": r.lead_attribution_coverage,
    "campaign_assists": r.campaign_assists,
    "time_decay_attribution": r.time_decay_attribution,
    "touches_before_lead": r.touches_before_lead,
    "campaign_funnel_counts": r.campaign_funnel_counts,
    "campaign_daily_costs": r.campaign_daily_costs,
    "campaign_performance_mart": r.campaign_performance_mart,
    "campaign_top15_by_revenue": r.campaign_top15_by_revenue,
    "export_mart_csv": r.export_mart_csv,
    "converting_campaign_days": r.converting_campaign_days,
    "unit_economics": r.unit_economics,
    "unit_economics_integer": r.unit_economics_integer,
    "campaign_unit_metrics_all": r.campaign_unit_metrics_all,
    "campaign_totals": r.campaign_totals,
    "source_unit_economics": r.source_unit_economics,
    "source_daily_roi": r.source_daily_roi,
    "campaign_payback_days": r.campaign_payback_days,
    "weekly_campaign_funnel": r.weekly_campaign_funnel,
    "campaign_cumulative_revenue": r.campaign_cumulative_revenue,
    "campaign_rolling_unit_economics": r.campaign_rolling_unit_economics,
    "campaign_daily_conversion": r.campaign_daily_conversion,
    "unattributed_spend": r.unattributed_spend,
    "spend_reconciliation_daily": r.spend_reconciliation_daily,
    "unmatched_paid_tags": r.unmatched_paid_tags,
    "daily_visits": r.daily_visits,
    "daily_leads": r.daily_leads,
    "daily_lead_outcomes": r.daily_lead_outcomes,
    "click_to_lead_conversion": r.click_to_lead_conversion,
    "lead_to_payment_conversion": r.lead_to_payment_conversion,
    "channel_spend_daily": r.channel_spend_daily,
    "channel_spend_monthly": r.channel_spend_monthly,
    "daily_total_spend": r.daily_total_spend,
    "daily_organic_users": r.daily_organic_users,
    "organic_share_daily": r.organic_share_daily,
    "organic_spend_daily": r.organic_spend_daily,
    "organic_users_shifted": r.organic_users_shifted,
    "spend_organic_lag_correlation": r.spend_organic_lag_correlation,
    "lag_correlation_by_platform": r.lag_correlation_by_platform,
    "dedup_sessions": r.dedup_sessions,
    "dedup_leads": r.dedup_leads,
    "lead_id_conflicts": r.lead_id_conflicts,
    "lead_purchase_flags": r.lead_purchase_flags,
    "lead_status_distribution": r.lead_status_distribution,
    "top_visitors_by_visits": r.top_visitors_by_visits,
    "ingest_sessions": ingest.ingest_sessions,
    "ingest_leads": ingest.ingest_leads,
    "ingest_ad_spend": ingest.ingest_ad_spend,
    "stream_daily_visits": stream.stream_daily_visits,
    "stream_channel_spend_daily": stream.stream_channel_spend_daily,
    "stream_daily_organic_users": stream.stream_daily_organic_users,
    "stream_lead_to_payment_conversion": stream.stream_lead_to_payment_conversion,
    "stream_last_paid_click_attribution": stream.stream_last_paid_click_attribution,
}

ORDERED = {
    "automated_traffic_filter",
    "last_paid_click_top10", "campaign_performance_mart", "campaign_top15_by_revenue",
    "lead_to_payment_conversion", "channel_spend_daily", "spend_organic_lag_correlation",
    "lag_correlation_by_platform", "top_visitors_by_visits", "stream_channel_spend_daily",
    "stream_lead_to_payment_conversion",
}

SQL = oracle_queries()


def test_every_report_has_reference_sql():
    assert set(REPORTS) <= set(SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = str(data_root / dataset)
    result = REPORTS[name](spark, data_dir)
    expected_cols, expected = duckdb_rows(data_dir, SQL[name])
    assert result.columns == expected_cols
    ok, why = same_rows(result.collect(), expected, ordered=name in ORDERED)
    assert ok, f"{name} on {dataset}: {why}"
