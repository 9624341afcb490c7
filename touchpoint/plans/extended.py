"""Further reports over the same four inputs, as functions of (spark, folder).

Campaign- and medium-level conversion and unit economics, daily and weekly
series, data-quality checks, traffic rhythm and cohorts, lead-level models
(as-of and multi-touch credit), channel paths and the Markov removal effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import exact_ratio, lag_micros
from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.operators import acquisition, audience, budget, features, lag, leads as lead_ops, maturity, metrics, models, paths, quality, returns, spend, touches, traffic
from touchpoint.plans import core
from touchpoint.sources.readers import read_ad_feeds, read_inputs, read_leads, read_sessions, table_path
from touchpoint.sources.schemas import REQUIRED_COLUMNS


# Conversion and unit economics at other grains ------------------------------

def campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Click-to-lead and lead-to-payment conversion per campaign."""
    rates = metrics.conversion_rates(core.daily_funnel(spark, folder), by=fun.UTM_KEY)
    return rates.select(*fun.UTM_KEY, "visitors_count", "leads_count", "purchases_count",
                        "conversion_from_click_to_lead", "conversion_from_lead_to_payment")


def medium_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Click-to-lead and lead-to-payment conversion per traffic medium."""
    rates = metrics.conversion_rates(core.daily_funnel(spark, folder), by=["utm_medium"])
    return rates.select("utm_medium", "visitors_count", "leads_count", "purchases_count",
                        "conversion_from_click_to_lead", "conversion_from_lead_to_payment")


def campaign_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per visitor, lead, purchase and ROI per campaign over funded days."""
    econ = metrics.unit_economics(core.funded_campaign_mart(spark, folder), by=fun.UTM_KEY)
    return econ.select(*fun.UTM_KEY, "total_cost", "revenue", "cpu", "cpl", "cppu", "roi")


def campaign_roi_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns ranked by ROI within each source (ties share a rank)."""
    econ = campaign_unit_economics(spark, folder).filter(F.col("roi").isNotNull())
    within = Window.partitionBy("utm_source").orderBy(F.col("roi").desc())
    return econ.select(*fun.UTM_KEY, "roi", F.rank().over(within).alias("roi_rank"))


def daily_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visitors, leads, purchases, revenue, all spend of the day and ROI per source."""
    funnel, spend_rows = core._funnel_and_spend(spark, folder)
    daily = funnel.groupBy("visit_date", "utm_source").agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
    )
    cost = spend_rows.groupBy(F.col("campaign_date").alias("visit_date"), "utm_source").agg(
        F.sum("total_cost").alias("total_cost")
    )
    joined = daily.join(cost, ["visit_date", "utm_source"], "left")
    return joined.select(
        "visit_date", "utm_source", "visitors_count", "leads_count", "purchases_count", "revenue", "total_cost",
        exact_ratio(F.col("revenue") - F.col("total_cost"), F.col("total_cost"), 100).alias("roi"),
    )


def weekly_campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign funnel per Monday-started week."""
    return fun.weekly_funnel(core.daily_funnel(spark, folder))


def cumulative_campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running attributed revenue and matched spend per campaign."""
    return fun.cumulative_revenue(core.campaign_mart(spark, folder))


def campaign_day_anomalies(spark: SparkSession, folder: str, min_days: int = 7, factor: int = 3) -> DataFrame:
    """Campaign-days whose visitors exceed ``factor`` x the campaign's lower median day."""
    funnel = core.daily_funnel(spark, folder)
    campaign = Window.partitionBy(*fun.UTM_KEY)
    ranked = funnel.withColumn("_d", F.count(F.lit(1)).over(campaign)).withColumn(
        "_r", F.row_number().over(campaign.orderBy("visitors_count"))
    )
    median = F.max(F.when(F.col("_r") == F.ceil(F.col("_d") / 2), F.col("visitors_count"))).over(campaign)
    flagged = ranked.filter(F.col("_d") >= min_days).withColumn("median_visitors", median)
    return flagged.filter(F.col("visitors_count") > F.col("median_visitors") * factor).select(
        "visit_date", *fun.UTM_KEY, "visitors_count", "median_visitors"
    )


def normalized_utm_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The daily funnel after trimming and lower-casing UTM tags."""
    sessions = quality.clean_sessions_tags(read_sessions(spark, folder))
    return fun.daily_funnel(attr.last_paid_click(sessions, read_leads(spark, folder)))


def bot_filtered_conversion(spark: SparkSession, folder: str, max_daily_visits: int = 50) -> DataFrame:
    """Source conversion without the cookies flagged as bots (leads unfiltered)."""
    sessions = read_sessions(spark, folder)
    kept = quality.without_visitors(sessions, quality.bot_visitors(sessions, max_daily_visits))
    funnel = fun.daily_funnel(attr.last_paid_click(kept, read_leads(spark, folder)))
    rates = metrics.conversion_rates(funnel, by=["utm_source"])
    return rates.select(F.col("utm_source").alias("source"), "visitors_count", "leads_count",
                        "conversion_from_click_to_lead", "conversion_from_lead_to_payment")


# Spend ----------------------------------------------------------------------

def spend_without_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend rows that no attributed traffic matches."""
    funnel, spend_rows = core._funnel_and_spend(spark, folder)
    return fun.spend_without_traffic(spend_rows, funnel)


def paid_traffic_without_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed campaign-days without matching spend."""
    funnel, spend_rows = core._funnel_and_spend(spark, folder)
    return fun.traffic_without_spend(funnel, spend_rows)


def feed_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Days and keys reported by both feeds, with both totals."""
    feeds = read_ad_feeds(spark, folder)
    return fun.feed_overlap(feeds["ya_ads"], feeds["vk_ads"], ("ya", "vk"))


def ad_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, active days and feed share per platform ad."""
    return spend.ad_summary(read_ad_feeds(spark, folder))


def visitor_acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What each visitor cost in ad spend and earned in sales; the costs add up to all spend."""
    inputs = read_inputs(spark, folder)
    return acquisition.visitor_costs(inputs.sessions, inputs.leads, spend.spend_ledger(read_ad_feeds(spark, folder)))


def invalid_click_claim(spark: SparkSession, folder: str) -> DataFrame:
    """What clicks by crawlers cost on each campaign-day, to claim it back."""
    sessions = read_sessions(spark, folder)
    return acquisition.crawler_claims(sessions, spend.spend_ledger(read_ad_feeds(spark, folder)), quality.bot_visitors(sessions))


def spend_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative spend share by day per campaign across both feeds."""
    return spend.pacing(core.combined_spend_sum(spark, folder))


# Data quality -----------------------------------------------------------------

def input_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Schema checks of the four inputs as stored, then null counts per read column."""
    tables = {name: REQUIRED_COLUMNS["ads" if name.endswith("_ads") else name] for name in ("sessions", "leads", "ya_ads", "vk_ads")}
    reports = []
    for name, required in tables.items():
        df = spark.read.parquet(table_path(folder, name))  # a declared schema would hide what the files lack
        quality.check_columns(df, name, required)
        reports.append(quality.null_counts(df, name, list(required)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def duplicate_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total, distinct and repeated visit rows per day."""
    return quality.duplicate_rows_per_day(read_sessions(spark, folder))


def bot_visitor_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Cookies with more than 50 visits on some day."""
    return quality.bot_visitors(read_sessions(spark, folder))


def orphan_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose visitor never appears in the visit log."""
    return quality.orphan_leads(read_leads(spark, folder), read_sessions(spark, folder))


def utm_tag_variants(spark: SparkSession, folder: str) -> DataFrame:
    """UTM tags spelled several ways across visits and spend feeds."""
    return quality.tag_variants(read_sessions(spark, folder), list(read_ad_feeds(spark, folder).values()))


# Traffic --------------------------------------------------------------------

def hourly_visit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per weekday and hour, paid versus other."""
    return traffic.hourly_profile(read_sessions(spark, folder))


def returning_visitor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of visitors seen on an earlier day."""
    return traffic.returning_share(read_sessions(spark, folder))


def first_visit_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts by first-visit day with leads in 14 days and wins in 30."""
    return traffic.cohort_conversion(read_sessions(spark, folder), read_leads(spark, folder))


def landing_page_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and last-paid-click results per landing page path."""
    sessions = read_sessions(spark, folder)
    return traffic.landing_pages(sessions, attr.last_paid_click(sessions, read_leads(spark, folder)))


def content_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Paid visits, visitors and visitors with a later lead per creative."""
    return traffic.creative_performance(read_sessions(spark, folder), read_leads(spark, folder))


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors and exact visits per day and source."""
    return traffic.approx_daily_visitors(read_sessions(spark, folder))


# Leads ------------------------------------------------------------------------

def learning_format_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, wins, won revenue and win rate per learning format."""
    return lead_ops.format_revenue(read_leads(spark, folder))


def closing_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lead counts and amounts per normalized closing reason and status."""
    return lead_ops.reason_breakdown(read_leads(spark, folder))


def attribution_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit day's attributed figures as they stood 0 to 28 days later."""
    return maturity.funnel_by_age(read_sessions(spark, folder), read_leads(spark, folder))


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns that pay for clicks of the same visitors, UTM tags cleaned."""
    return audience.audience_overlap(quality.clean_sessions_tags(read_sessions(spark, folder)))


def lead_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """CRM stage mix of attributed leads per source."""
    return lead_ops.status_mix(core.paid_click_attribution(spark, folder))


def lost_attribution_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads the last-paid-click mart does not credit, with the reason."""
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    return lead_ops.lost_won_leads(leads, sessions, attr.last_paid_click(sessions, leads))


def visits_before_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Prior visits, paid visits and time since the first visit per lead."""
    return lead_ops.visits_before(read_leads(spark, folder), read_sessions(spark, folder))


def lead_lag_percentiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of won-lead lag per paid source."""
    attributed = core.paid_click_attribution(spark, folder)
    lags = attributed.filter(F.col("status_id") == 142).select(
        "visitor_id", "utm_source",
        F.floor(lag_micros("visit_date", "created_at") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )
    out = lag.lag_percentiles_by(lags, "utm_source", {"p50_seconds": (1, 2), "p90_seconds": (9, 10)})
    return out.select("utm_source", "won_leads", F.col("p50_seconds").cast("bigint"), F.col("p90_seconds").cast("bigint"))


def approx_lead_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the won-lead lag, without a global sort."""
    return lag.approx_lag_quantiles(core.won_lead_lag(spark, folder))


# Other attribution models -----------------------------------------------------

def asof_last_paid_click(spark: SparkSession, folder: str, lookback_days: int = 90) -> DataFrame:
    """Each lead credited to the latest paid visit before it, within the lookback."""
    return touches.asof_credit(read_sessions(spark, folder), read_leads(spark, folder), lookback_days)


def linear_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads split equally over their paid touches, per campaign."""
    return touches.touch_credit(read_sessions(spark, folder), read_leads(spark, folder), "linear")


def position_based_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads credited 40/20/40 over first, middle and last touches, per campaign."""
    return touches.touch_credit(read_sessions(spark, folder), read_leads(spark, folder), "position")


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads credited with weights halving every seven days before the lead."""
    return touches.touch_credit(read_sessions(spark, folder), read_leads(spark, folder), "time_decay")


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads and revenue per source under last, first and linear models."""
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    return touches.model_comparison(
        attr.last_paid_click(sessions, leads),
        attr.first_paid_click(sessions, leads),
        touches.touch_credit(sessions, leads, "linear"),
    )


# Channel paths ----------------------------------------------------------------

def _paths(spark: SparkSession, folder: str) -> DataFrame:
    # The runs feed both the path hashes and the path strings (and the chain's
    # pairs): written once to the checkpoint folder instead of being rebuilt
    # through their windows for every consumer.
    return paths.path_runs(read_sessions(spark, folder), read_leads(spark, folder)).checkpoint(eager=True)


def channel_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and converted visitors per source path."""
    return paths.path_counts(_paths(spark, folder))


def frequent_channel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths used by at least 0.1% of visitors with a path."""
    return paths.frequent_paths(_paths(spark, folder), 0.001)


def markov_removal_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Removal effect and credit share of each source in a Markov chain of paths."""
    return paths.markov_removal(_paths(spark, folder))


def shapley_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley credit of conversions per source over source coalitions."""
    return paths.shapley_split(_paths(spark, folder))



# Fitted and learned reports ---------------------------------------------------

def lead_win_propensity_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each lead's visitor at the moment the lead was created."""
    return features.lead_features(read_leads(spark, folder), read_sessions(spark, folder))


def lead_win_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a successful sale for every lead, learned from won and lost leads."""
    return models.win_propensity(read_leads(spark, folder), read_sessions(spark, folder))


def spend_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, the log-log least-squares line of leads on daily spend."""
    return models.response_curve(core.funded_campaign_mart(spark, folder)).drop("current_cost")


def budget_reallocation_plan(spark: SparkSession, folder: str, max_change: float = 2.0) -> DataFrame:
    """The daily ad budget divided anew over the campaigns for the most expected leads."""
    return budget.reallocate(models.response_curve(core.funded_campaign_mart(spark, folder)), max_change)


def campaign_revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign will have earned once its open leads are closed."""
    ledger = spend.spend_ledger(read_ad_feeds(spark, folder))
    return returns.revenue_outlook(asof_last_paid_click(spark, folder), read_leads(spark, folder), ledger)


def campaign_roi_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How far chance alone could have moved each campaign's return on investment."""
    return returns.roi_intervals(core.paid_click_attribution(spark, folder), core.funded_campaign_mart(spark, folder))


def campaign_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign segments by spend, revenue, ROI and conversion (k-means, k = 4)."""
    return models.campaign_segments(campaign_unit_economics(spark, folder), campaign_conversion(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed revenue per source forecast for the 14 days after the data ends."""
    return models.revenue_forecast(core.daily_funnel(spark, folder))


def revenue_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue forecast tested on the last 14 days, against a plain average."""
    return maturity.forecast_backtest(read_sessions(spark, folder), read_leads(spark, folder))


def lead_dedup_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead with the lead it duplicates (same visitor, one burst of requests)."""
    return models.merge_duplicate_leads(read_leads(spark, folder))
