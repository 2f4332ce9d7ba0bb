"""The reports and jobs, each a function of (spark, data_dir).

``data_dir`` holds the input tables as ``sessions.parquet``, ``leads.parquet``,
``vk_ads.parquet`` and ``ya_ads.parquet``. Jobs that write a table take an
optional ``output`` folder; without one they write a fresh folder under the
session's shared checkpoint folder. Each function returns a DataFrame; jobs
return the table they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import attribution as attr
from clickmart.operators import diagnostics as diag
from clickmart.operators import economics as econ
from clickmart.operators import funnel
from clickmart.operators import history
from clickmart.operators import paths
from clickmart.operators import payments as pay
from clickmart.operators import people
from clickmart.operators import quality
from clickmart.operators import scoring
from clickmart.operators import sketches
from clickmart.operators import spend
from clickmart.operators import tags
from clickmart.operators import timeseries as ts
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.session import new_output_dir
from clickmart.sources.readers import Tables, load_tables, scan_ad_spend, scan_leads, scan_sessions
from clickmart.sources.schemas import ATTRIBUTION, MART, UTM
from clickmart.sources.sinks import export_csv, read_csv, read_table, write_table, written_once

TOP10_COLUMNS = attr.ATTRIBUTED_COLUMNS[:-1]


# ---------------------------------------------------------------- shared steps

def ad_spend(t: Tables) -> DataFrame:
    return spend.union_ad_spend(t.vk_ads, t.ya_ads)


def attributed(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return attr.attribute_last_paid_click(t.sessions, t.leads, rules)


def mart_from(attributed_df: DataFrame, ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return funnel.campaign_mart(attributed_df, spend.campaign_daily_costs(ads), rules)


def mart(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return mart_from(attributed(t, rules), ad_spend(t), rules)


def organic_spend_series(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    organic = ts.daily_organic_users(t.sessions, rules)
    return ts.organic_spend_daily(organic, spend.daily_total_spend(ad_spend(t)))


def lag_correlation_from(spark: SparkSession, sessions: DataFrame, ads: DataFrame,
                         rules: Rules = DEFAULT_RULES, max_lag: int = ts.DEFAULT_MAX_LAG) -> DataFrame:
    organic = ts.daily_organic_users(sessions, rules)
    daily = ts.organic_spend_daily(organic, spend.daily_total_spend(ads))
    return ts.lag_correlations(ts.shift_organic_users(daily, max_lag), spark, max_lag)


# ------------------------------------------------------------ attribution

def last_paid_click_attribution(spark: SparkSession, data_dir: str, output: str | None = None,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit each visitor's last paid click with the first lead at or after it; write the table."""
    path = output or new_output_dir(spark, "last_paid_click_attribution")
    write_table(attributed(load_tables(spark, data_dir), rules), path)
    return read_table(spark, path, ATTRIBUTION)


def first_paid_click_attribution(spark: SparkSession, data_dir: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit each visitor's first paid click with the first lead at or after it."""
    t = load_tables(spark, data_dir)
    return attr.attribute_first_paid_click(t.sessions, t.leads, rules)


def first_click_cohorts(spark: SparkSession, data_dir: str,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors, leads, revenue and same-week spend per week and source of the first paid click."""
    t = load_tables(spark, data_dir)
    return econ.first_click_cohorts(attr.first_paid_visit_for_attribution(t.sessions, rules),
                                    t.leads, ad_spend(t), rules)


def cross_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each person's last paid click on any device with the first lead at or after it."""
    t = load_tables(spark, data_dir)
    return people.attribute_people(t.sessions, t.leads, t.payments)


def last_paid_click_top10(spark: SparkSession, data_dir: str, output: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ten attributed visitors with the largest deals; exported as CSV."""
    top = attr.top_visitors_by_amount(attributed(load_tables(spark, data_dir), rules), 10)
    rows = written_once(top, "last_paid_click_top10_rows")
    top = attr.top_visitors_by_amount(rows, 10).select(*TOP10_COLUMNS)
    export_csv(top, output or new_output_dir(spark, "last_paid_click_top10"), single_file=True)
    return top


def latest_paid_visit_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's last paid visit and count of paid visits."""
    return attr.latest_paid_visit_with_count(scan_sessions(spark, data_dir))


def leads_by_click_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited leads and purchases per weekday and hour of the credited click."""
    return diag.leads_by_click_hour(attributed(load_tables(spark, data_dir)))


def reactivated_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited purchases whose click came after thirty or more days without a visit."""
    t = load_tables(spark, data_dir)
    visits = [x.select("visitor_id", "visit_date") for x in (t.sessions, t.past_sessions)]
    return diag.reactivated_buyers(attributed(t), visits[0].unionByName(visits[1]))


def leads_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per CRM lead, in its latest known state."""
    return quality.leads_current_state(scan_leads(spark, data_dir))


def sessions_leads_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid visit with every lead of its visitor created at or after it."""
    t = load_tables(spark, data_dir)
    return attr.join_visits_to_leads(attr.paid_sessions(t.sessions), t.leads, how="left")


def paid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid visits with channel columns named as in the spend exports."""
    return attr.paid_sessions(scan_sessions(spark, data_dir))


def lost_purchases_by_later_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose credit went to a later paid click of the same visitor."""
    t = load_tables(spark, data_dir)
    return diag.lost_purchases_by_later_click(t.sessions, t.leads)


def leads_by_learning_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed leads per source, one column per course format."""
    return diag.leads_by_learning_format(attributed(load_tables(spark, data_dir)))


def learning_format_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed purchases and revenue per source and course format."""
    return diag.learning_format_revenue_by_source(attributed(load_tables(spark, data_dir)))


def days_to_lead_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the credited click to the lead, per source."""
    return diag.days_to_lead_distribution(attributed(load_tables(spark, data_dir)))


def touches_before_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead row, the visitor's visits, paid visits and organic visits up to the lead."""
    t = load_tables(spark, data_dir)
    return diag.touches_before_lead(t.sessions, t.leads)


def campaign_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to each utm triple beside those it assisted without credit."""
    t = load_tables(spark, data_dir)
    return diag.campaign_assists(t.sessions, attributed(t))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited purchases shared over each buyer's paid clicks with a seven-day half-life."""
    t = load_tables(spark, data_dir)
    return diag.time_decay_attribution(t.sessions, attributed(t))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per sequence of sources before the purchase."""
    t = load_tables(spark, data_dir)
    return paths.conversion_paths(t.sessions, t.leads)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales credited to each source by how many would be lost without it."""
    t = load_tables(spark, data_dir)
    return paths.markov_channel_attribution(t.sessions, t.leads)


def lead_sale_scoring(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How likely each lead ends in a sale. Writes the scores, and in ``evaluation`` beside
    them the log loss on leads that the models had not seen."""
    path, t = output or new_output_dir(spark, "lead_sale_scoring"), load_tables(spark, data_dir)
    scored = scoring.score_leads(written_once(scoring.lead_features(t.sessions, t.leads), "lead_features"))
    scores = read_table(spark, write_table(scored, f"{path}/scores"), scored.schema)
    write_table(scoring.log_loss(scores), f"{path}/evaluation")
    return scores


def lead_attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead-creation day, how many leads receive credit."""
    t = load_tables(spark, data_dir)
    return diag.lead_attribution_coverage(t.leads, attributed(t))


# ----------------------------------------------------------------- the mart

def campaign_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed funnel per click day and utm triple, before cost."""
    return funnel.campaign_funnel_counts(attributed(load_tables(spark, data_dir)))


def campaign_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign-day of the mart showed at the end of every day on which it changed."""
    t = load_tables(spark, data_dir)
    return history.campaign_mart_history(t.sessions, t.leads)


def recent_click_lead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that the clicks of the last fourteen days have brought and are still expected to bring."""
    t = load_tables(spark, data_dir)
    return history.recent_click_lead_forecast(t.sessions, t.leads)


def campaign_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per day and utm triple over both platforms, with the row count."""
    return spend.campaign_daily_costs(ad_spend(load_tables(spark, data_dir)), with_rows=True)


def campaign_performance_mart(spark: SparkSession, data_dir: str, output: str | None = None,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The day x campaign mart; written as a table and returned in revenue order."""
    path = output or new_output_dir(spark, "campaign_performance_mart")
    write_table(mart(load_tables(spark, data_dir), rules), path)
    return funnel.rank_campaigns_by_revenue(read_table(spark, path, MART))


def automated_traffic_filter(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The mart without automated visitors. Writes their ids with the signs that gave them
    away, the attribution without them, and the mart.

    Attribution has one row per visitor, so they are dropped there and not from the visit log.
    """
    path, t = output or new_output_dir(spark, "automated_traffic_filter"), load_tables(spark, data_dir)
    found = quality.automated_visitors(t.sessions)
    automated = read_table(spark, write_table(found, f"{path}/automated_visitors"), found.schema)
    write_table(attributed(t).join(automated, "visitor_id", "left_anti"), f"{path}/attribution")
    write_table(mart_from(read_table(spark, f"{path}/attribution", ATTRIBUTION), ad_spend(t)), f"{path}/mart")
    return funnel.rank_campaigns_by_revenue(read_table(spark, f"{path}/mart", MART))


def campaign_top15_by_revenue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The fifteen campaign-days with the most revenue; exported as CSV."""
    top = funnel.rank_campaigns_by_revenue(mart(load_tables(spark, data_dir)), 15)
    rows = written_once(top, "campaign_top15_rows")
    top = funnel.rank_campaigns_by_revenue(rows, 15).select(*funnel.TOP_COLUMNS)
    export_csv(top, output or new_output_dir(spark, "campaign_top15_by_revenue"), single_file=True)
    return top


def export_mart_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the mart as CSV into a new folder and read it back with the mart's types."""
    dest = output or new_output_dir(spark, "export_mart_csv")
    export_csv(mart(load_tables(spark, data_dir)), dest)
    return read_csv(spark, dest, MART)


def converting_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with at least one purchase."""
    return funnel.converting_campaign_days(mart(load_tables(spark, data_dir)))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI and cost/revenue ratios for each converting campaign-day."""
    return econ.unit_economics(mart(load_tables(spark, data_dir)), "exact")


def unit_economics_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit economics with whole-number (truncating) division."""
    return econ.unit_economics(mart(load_tables(spark, data_dir)), "integer")


def campaign_unit_metrics_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit economics for every mart row, day included."""
    return econ.campaign_unit_metrics_all(mart(load_tables(spark, data_dir)))


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period totals and ratios per utm triple."""
    return econ.campaign_totals(mart(load_tables(spark, data_dir)))


def source_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period funnel and ratios per source."""
    return econ.source_unit_economics(mart(load_tables(spark, data_dir)))


def source_daily_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI and cost per paying user per source and day."""
    return econ.source_daily_roi(mart(load_tables(spark, data_dir)))


def campaign_payback_days(spark: SparkSession, data_dir: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days from each campaign's first spend until cumulative revenue covers cumulative cost."""
    t = load_tables(spark, data_dir)
    return econ.campaign_payback_days(funnel.campaign_funnel_counts(attributed(t, rules), rules),
                                      spend.campaign_daily_costs(ad_spend(t)))


def weekly_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart per Monday-started week and utm triple."""
    return econ.weekly_campaign_funnel(mart(load_tables(spark, data_dir)))


def campaign_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue, cost and purchases per utm triple."""
    return econ.campaign_cumulative_revenue(mart(load_tables(spark, data_dir)))


def campaign_rolling_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day funnel sums, cost per lead, cost per paying user and ROI per campaign-day."""
    t = load_tables(spark, data_dir)
    return econ.campaign_rolling_unit_economics(mart(t), spend.campaign_daily_costs(ad_spend(t)))


def campaign_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase rates per campaign-day."""
    return econ.campaign_daily_conversion(mart(load_tables(spark, data_dir)))


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of campaign-days that the mart drops."""
    t = load_tables(spark, data_dir)
    return diag.unattributed_spend(spend.campaign_daily_costs(ad_spend(t)), mart(t))


def spend_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spend day, total spend against the cost the mart attributes."""
    t = load_tables(spark, data_dir)
    return diag.spend_reconciliation_daily(spend.daily_total_spend(ad_spend(t)), mart(t))


def unmatched_paid_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed utm triples that no spend export carries."""
    t = load_tables(spark, data_dir)
    return diag.unmatched_paid_tags(attributed(t), spend.spend_tags(ad_spend(t)))


def utm_tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that differ from their clean spelling, with the visits and spend under them."""
    t = load_tables(spark, data_dir)
    return tags.utm_tag_spellings(t.sessions, ad_spend(t))


def campaign_mart_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart per day and campaign id, so that renamed tags still meet their spend."""
    t = load_tables(spark, data_dir)
    ads = [x.select("campaign_id", "campaign_date", "daily_spent") for x in (t.vk_ads, t.ya_ads)]
    return tags.campaign_mart_by_id(attributed(t), ads[0].unionByName(ads[1]), t.campaign_tags)


def campaign_cash_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and refunds per campaign on the day the money moved, beside that day's spend."""
    t = load_tables(spark, data_dir)
    return pay.campaign_cash_mart(attributed(t), t.payments, ad_spend(t))


def lead_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in the CRM against the money received for them."""
    t = load_tables(spark, data_dir)
    return pay.lead_payment_reconciliation(t.leads, t.payments)


# ------------------------------------------------------------ daily series

def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows per day."""
    return funnel.daily_visits(scan_sessions(spark, data_dir))


def daily_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows per creation day."""
    return funnel.daily_leads(scan_leads(spark, data_dir))


def daily_lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, successful sales and purchases by either rule per creation day."""
    return funnel.daily_lead_outcomes(scan_leads(spark, data_dir))


def click_to_lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily leads over visits in percent, without matching visitors."""
    t = load_tables(spark, data_dir)
    return funnel.click_to_lead_conversion(t.sessions, t.leads)


def lead_to_payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily successful sales over leads in percent, ordered by day."""
    return funnel.lead_to_payment_conversion(scan_leads(spark, data_dir))


def channel_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per source per day, ordered by day and source."""
    return spend.channel_spend_daily(ad_spend(load_tables(spark, data_dir)))


def channel_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and active days per source per month."""
    return spend.channel_spend_monthly(ad_spend(load_tables(spark, data_dir)))


def daily_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per day over both platforms."""
    return spend.daily_total_spend(ad_spend(load_tables(spark, data_dir)))


# ------------------------------------------------------- organic and spend

def organic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits counted as organic traffic by source."""
    return ts.organic_sessions(scan_sessions(spark, data_dir))


def daily_organic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct organic visitors per day."""
    return ts.daily_organic_users(scan_sessions(spark, data_dir))


def organic_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's distinct visitors that came organically."""
    return diag.organic_share_daily(scan_sessions(spark, data_dir))


def organic_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic users beside total spend for each day with organic visits."""
    return organic_spend_series(load_tables(spark, data_dir))


def organic_users_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organic/spend series with organic users 1..7 elements ahead."""
    return ts.shift_organic_users(organic_spend_series(load_tables(spark, data_dir)))


def spend_organic_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily spend with organic users 1..7 observed days later."""
    t = load_tables(spark, data_dir)
    return lag_correlation_from(spark, t.sessions, ad_spend(t))


def lag_correlation_by_platform(spark: SparkSession, data_dir: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The lag correlation computed separately for each platform's spend."""
    sessions = scan_sessions(spark, data_dir)
    ads = scan_ad_spend(spark, data_dir)
    platforms = ["vk", "ya"]
    organic = ts.daily_organic_users(sessions, rules).withColumn(
        "platform", F.explode(F.array(*[F.lit(p) for p in platforms])))
    per_platform = ads.groupBy("platform", F.col("campaign_date").alias("visit_day")).agg(
        F.coalesce(F.sum("daily_spent"), F.lit(0).cast("bigint")).alias("total_spent"))
    daily = ts.organic_spend_daily(organic, per_platform, keys=["platform"])
    shifted = ts.shift_organic_users(daily, keys=["platform"])
    return ts.lag_correlations(shifted, spark, keys=["platform"], key_values=[(p,) for p in platforms])


# ------------------------------------------------------------ data quality

def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visit rows with their number of copies."""
    return quality.collapse_copies(scan_sessions(spark, data_dir))


def dedup_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead rows with their number of copies."""
    return quality.collapse_copies(scan_leads(spark, data_dir))


def lead_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead ids carried by more than one different row."""
    return quality.lead_id_conflicts(scan_leads(spark, data_dir))


def lead_purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead with the mart's purchase rule and the conversion report's sale rule."""
    return quality.lead_purchase_flags(scan_leads(spark, data_dir))


def lead_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per status and closing reason, with rule disagreements flagged."""
    return quality.lead_status_distribution(scan_leads(spark, data_dir))


def top_visitors_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 heaviest visitor ids, to spot automated traffic."""
    return quality.top_visitors_by_visits(scan_sessions(spark, data_dir), 20)


# ------------------------------------------------------------ sketches

def approx_daily_organic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct organic visitors per day."""
    return sketches.approx_daily_organic_users(scan_sessions(spark, data_dir))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return sketches.approx_daily_unique_visitors(scan_sessions(spark, data_dir))


def approx_campaign_daily_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clickers per paid campaign and day."""
    return sketches.approx_campaign_daily_clickers(scan_sessions(spark, data_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations", "Rules", "Tables", "DEFAULT_RULES", "UTM",
    "ATTRIBUTION", "MART", "TOP10_COLUMNS"}]
