"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant states in plain SQL what one report returns, over views named as the
input tables. Attribution is written
join-then-rank, the direct reading of the rule, so it checks the
rank-before-join plan of the Spark code independently. Rates are rounded half
away from zero with integer arithmetic; correlation guards against constant
series. Reports whose result is an estimate or a side effect have no SQL.
"""

from __future__ import annotations


def _ratio(a: str, b: str) -> str:
    """a / b rounded half away from zero to two places, as double; null on 0."""
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * "
            f"((200 * abs(CAST({a} AS HUGEINT)) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)")


def _percent(a: str, b: str) -> str:
    return _ratio(f"(CAST({a} AS HUGEINT) * 100)", b)


def _trunc(a: str, b: str) -> str:
    """Whole-number division truncating toward zero, as double; null on 0."""
    return f"CAST((CAST({a} AS HUGEINT)) // NULLIF({b}, 0) AS DOUBLE)"


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


SUCCESS = "'Успешная продажа'"
PURCHASE = f"(closing_reason = {SUCCESS} OR status_id = 142)"

PAID_CTE = """paid AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
           campaign AS utm_campaign
    FROM sessions
    WHERE medium IS NOT NULL AND medium <> 'organic'
)"""

ATTRIBUTION_TEMPLATE = """{name} AS (
    SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, created_at,
           amount, closing_reason, status_id, learning_format
    FROM (
        SELECT p.*, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
               l.learning_format,
               row_number() OVER (
                   PARTITION BY p.visitor_id
                   ORDER BY p.visit_date {visit_order}, p.utm_source ASC NULLS LAST,
                            p.utm_medium ASC NULLS LAST, p.utm_campaign ASC NULLS LAST,
                            l.created_at ASC NULLS LAST, l.lead_id ASC NULLS LAST,
                            l.amount ASC NULLS LAST, l.closing_reason ASC NULLS LAST,
                            l.status_id ASC NULLS LAST, l.learning_format ASC NULLS LAST
               ) AS rn
        FROM paid AS p
        LEFT JOIN leads AS l
            ON l.visitor_id = p.visitor_id AND l.created_at >= p.visit_date
    ) AS ranked
    WHERE rn = 1
)"""

# Last-click credit: latest visit first, an unknown time counting as latest.
ATTRIBUTED_CTE = PAID_CTE + ", " + ATTRIBUTION_TEMPLATE.format(
    name="attributed", visit_order="DESC NULLS FIRST")

# First-click credit: earliest visit first, an unknown time still counting as latest.
FIRST_ATTRIBUTED_CTE = PAID_CTE + ", " + ATTRIBUTION_TEMPLATE.format(
    name="first_attributed", visit_order="ASC NULLS LAST")

ADS_CTE = """ads AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM vk_ads
    UNION ALL
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent FROM ya_ads
)"""

COSTS_CTE = ADS_CTE + """, costs AS (
    SELECT campaign_date AS visit_date, utm_source, utm_medium, utm_campaign,
           CAST(SUM(daily_spent) AS BIGINT) AS total_cost, COUNT(*) AS ad_rows
    FROM ads
    GROUP BY 1, 2, 3, 4
)"""

FUNNEL_CTE = f"""funnel AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
           COUNT(visitor_id) AS visitors_count,
           COUNT(lead_id) AS leads_count,
           COUNT(lead_id) FILTER (WHERE {PURCHASE}) AS purchases_count,
           CAST(COALESCE(SUM(amount) FILTER (WHERE lead_id IS NOT NULL AND {PURCHASE}), 0) AS BIGINT)
               AS revenue
    FROM attributed
    GROUP BY 1, 2, 3, 4
)"""

MART_CTE = ATTRIBUTED_CTE + ", " + COSTS_CTE + ", " + FUNNEL_CTE + """, mart AS (
    SELECT f.utm_source, f.utm_medium, f.utm_campaign, c.total_cost, f.visitors_count,
           f.visit_date, f.leads_count, f.purchases_count, f.revenue
    FROM funnel AS f
    LEFT JOIN costs AS c
        ON c.visit_date = f.visit_date AND c.utm_source = f.utm_source
       AND c.utm_medium = f.utm_medium AND c.utm_campaign = f.utm_campaign
)"""

MART_ORDER = """ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST,
         visitors_count DESC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST"""

ORGANIC_WHERE = "source IS NOT NULL AND source NOT IN ('yandex', 'vk')"

ORGANIC_SERIES_CTE = ADS_CTE + f""", organic AS (
    SELECT CAST(visit_date AS DATE) AS visit_day, COUNT(DISTINCT visitor_id) AS organic_users
    FROM sessions
    WHERE {ORGANIC_WHERE}
    GROUP BY 1
), spend AS (
    SELECT campaign_date AS visit_day, COALESCE(SUM(daily_spent), 0) AS total_spent
    FROM ads
    GROUP BY 1
), series AS (
    SELECT o.visit_day, o.organic_users, CAST(COALESCE(s.total_spent, 0) AS BIGINT) AS ad_spent
    FROM organic AS o
    LEFT JOIN spend AS s ON s.visit_day = o.visit_day
), shifted AS (
    SELECT visit_day, organic_users, ad_spent,
""" + ",\n".join(
    f"           lead(organic_users, {k}) OVER (ORDER BY visit_day ASC NULLS LAST) AS ld_{k}"
    for k in range(1, 8)) + """
    FROM series
)"""

LAG_PAIRS = "\n    UNION ALL\n".join(
    f"    SELECT {k} AS lag_day, ad_spent AS x, ld_{k} AS y FROM shifted" for k in range(1, 8))

UNIT_METRICS = ",\n       ".join([
    f"{_ratio('(CAST(revenue AS HUGEINT) - total_cost) * 100', 'total_cost')} AS roi",
    f"{_ratio('total_cost', 'visitors_count')} AS cpu",
    f"{_ratio('total_cost', 'leads_count')} AS cpl",
    f"{_ratio('total_cost', 'purchases_count')} AS cppu",
    f"{_ratio('revenue', 'leads_count')} AS rpl",
    f"{_ratio('purchases_count', 'total_cost')} AS cpo",
    f"{_ratio('revenue', 'purchases_count')} AS aov",
])

UNIT_METRICS_INTEGER = ",\n       ".join([
    f"{_trunc('CAST(revenue AS HUGEINT) - total_cost', 'total_cost')} * 100 AS roi",
    f"{_trunc('total_cost', 'visitors_count')} AS cpu",
    f"{_trunc('total_cost', 'leads_count')} AS cpl",
    f"{_trunc('total_cost', 'purchases_count')} AS cppu",
    f"{_trunc('revenue', 'leads_count')} AS rpl",
    f"{_trunc('purchases_count', 'total_cost')} AS cpo",
    f"{_trunc('revenue', 'purchases_count')} AS aov",
])

# ------------------------------------------------------------------ attribution

LAST_PAID_CLICK_ATTRIBUTION_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT * FROM attributed"""

FIRST_PAID_CLICK_ATTRIBUTION_SQL = f"""WITH {FIRST_ATTRIBUTED_CTE}
SELECT * FROM first_attributed"""

LEADS_CURRENT_STATE_CTE = f"""current_leads AS (
    SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format
    FROM leads
    QUALIFY row_number() OVER (
        PARTITION BY lead_id
        ORDER BY COALESCE(closing_reason = {SUCCESS}, FALSE)::INT + COALESCE(status_id = 142, FALSE)::INT DESC,
                 closing_reason IS NULL, amount DESC NULLS LAST, created_at DESC NULLS LAST,
                 visitor_id ASC NULLS LAST, closing_reason ASC NULLS LAST, status_id ASC NULLS LAST,
                 learning_format ASC NULLS LAST) = 1
)"""

LEADS_CURRENT_STATE_SQL = f"""WITH {LEADS_CURRENT_STATE_CTE}
SELECT * FROM current_leads"""

LEADS_BY_CLICK_HOUR_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT CAST(isodow(visit_date) AS INT) AS click_weekday, CAST(hour(visit_date) AS INT) AS click_hour,
       COUNT(*) AS leads_count, COUNT(*) FILTER (WHERE {PURCHASE}) AS purchases_count
FROM attributed
WHERE lead_id IS NOT NULL
GROUP BY 1, 2"""

REACTIVATED_BUYERS_SQL = f"""WITH {ATTRIBUTED_CTE}, visits AS (
    SELECT visitor_id, visit_date FROM sessions
    UNION ALL
    SELECT visitor_id, visit_date FROM past_sessions
), returned AS (
    SELECT a.visitor_id,
           (SELECT MAX(v.visit_date) FROM visits AS v
            WHERE v.visitor_id = a.visitor_id AND v.visit_date < a.visit_date) AS previous_visit_date,
           a.visit_date, a.utm_source, a.utm_medium, a.utm_campaign, a.lead_id, a.amount
    FROM attributed AS a
    WHERE a.lead_id IS NOT NULL AND {PURCHASE}
)
SELECT visitor_id, previous_visit_date, visit_date,
       CAST(floor(epoch(visit_date - previous_visit_date) / 86400) AS INT) AS days_away,
       utm_source, utm_medium, utm_campaign, lead_id, amount
FROM returned
WHERE visit_date - previous_visit_date >= INTERVAL 720 HOURS"""

FIRST_CLICK_COHORTS_SQL = f"""WITH {PAID_CTE}, {LEADS_CURRENT_STATE_CTE}, first_visit AS (
    SELECT visitor_id, visit_date, utm_source
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY visitor_id
                   ORDER BY visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
                            utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST) AS rn
        FROM paid
        WHERE visitor_id IS NOT NULL
    ) AS ranked
    WHERE rn = 1
), {ADS_CTE}, spend AS (
    SELECT CAST(date_trunc('week', campaign_date) AS DATE) AS cohort_week, utm_source,
           CAST(SUM(daily_spent) AS BIGINT) AS spend
    FROM ads
    GROUP BY 1, 2
), cohorts AS (
    SELECT CAST(date_trunc('week', CAST(f.visit_date AS DATE)) AS DATE) AS cohort_week, f.utm_source,
           COUNT(DISTINCT f.visitor_id) AS visitors_count,
           COUNT(l.lead_id) AS leads_count,
           COUNT(l.lead_id) FILTER (WHERE {PURCHASE}) AS purchases_count,
           CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.lead_id IS NOT NULL AND {PURCHASE}), 0) AS BIGINT)
               AS revenue
    FROM first_visit AS f
    LEFT JOIN current_leads AS l ON l.visitor_id = f.visitor_id AND l.created_at >= f.visit_date
    GROUP BY 1, 2
)
SELECT c.*, s.spend,
       {_ratio('(CAST(c.revenue AS HUGEINT) - s.spend) * 100', 's.spend')} AS roi
FROM cohorts AS c
LEFT JOIN spend AS s ON s.cohort_week = c.cohort_week AND s.utm_source = c.utm_source"""

LAST_PAID_CLICK_TOP10_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, created_at, amount,
       closing_reason, status_id
FROM attributed
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST
LIMIT 10"""

LATEST_PAID_VISIT_PER_VISITOR_SQL = f"""WITH {PAID_CTE}
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign, paid_visits
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY visitor_id) AS paid_visits,
           row_number() OVER (PARTITION BY visitor_id
                              ORDER BY visit_date DESC NULLS FIRST, utm_source ASC NULLS LAST,
                                       utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST) AS rn
    FROM paid
) AS ranked
WHERE rn = 1"""

SESSIONS_LEADS_RANGE_JOIN_SQL = f"""WITH {PAID_CTE}
SELECT p.visitor_id, p.visit_date, p.utm_source, p.utm_medium, p.utm_campaign, l.lead_id,
       l.created_at, l.amount, l.closing_reason, l.status_id, l.learning_format
FROM paid AS p
LEFT JOIN leads AS l ON l.visitor_id = p.visitor_id AND l.created_at >= p.visit_date"""

PAID_SESSIONS_SQL = f"""WITH {PAID_CTE}
SELECT * FROM paid"""

ORGANIC_SESSIONS_SQL = f"""SELECT visitor_id, visit_date, source, medium, campaign,
       CAST(visit_date AS DATE) AS visit_day
FROM sessions
WHERE {ORGANIC_WHERE}"""

LOST_PURCHASES_BY_LATER_CLICK_SQL = f"""WITH {PAID_CTE}, latest AS (
    SELECT visitor_id, visit_date AS credited_visit_date
    FROM (SELECT visitor_id, visit_date,
                 row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST) AS rn
          FROM paid) AS r
    WHERE rn = 1
)
SELECT l.visitor_id, l.lead_id, l.created_at, l.amount, t.credited_visit_date
FROM leads AS l
JOIN latest AS t ON t.visitor_id = l.visitor_id
WHERE l.lead_id IS NOT NULL AND {PURCHASE.replace('closing_reason', 'l.closing_reason').replace('status_id', 'l.status_id')}
  AND t.credited_visit_date IS NOT NULL AND l.created_at < t.credited_visit_date
  AND EXISTS (SELECT 1 FROM paid AS p
              WHERE p.visitor_id = l.visitor_id AND p.visit_date IS NOT NULL
                AND p.visit_date <= l.created_at)"""

LEADS_BY_LEARNING_FORMAT_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT utm_source,
       COUNT(lead_id) FILTER (WHERE learning_format = 'group') AS group_format,
       COUNT(lead_id) FILTER (WHERE learning_format = 'base') AS base_format,
       COUNT(lead_id) FILTER (WHERE learning_format = 'premium') AS premium_format,
       COUNT(lead_id) FILTER (WHERE learning_format = 'bootcamp') AS bootcamp_format
FROM attributed
GROUP BY utm_source"""

LEARNING_FORMAT_REVENUE_BY_SOURCE_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT utm_source, learning_format, COUNT(*) AS purchases_count,
       CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS revenue
FROM attributed
WHERE lead_id IS NOT NULL AND {PURCHASE}
GROUP BY 1, 2"""

DAYS_TO_LEAD_DISTRIBUTION_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT utm_source,
       CAST(date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS days_to_lead,
       COUNT(*) AS leads_count,
       COUNT(*) FILTER (WHERE {PURCHASE}) AS purchases_count
FROM attributed
WHERE lead_id IS NOT NULL
GROUP BY 1, 2"""

# Touches written as the direct join of each lead row with all earlier visits of its visitor.
TOUCHES_BEFORE_LEAD_SQL = f"""WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no FROM leads
)
SELECT l.visitor_id, l.lead_id, l.created_at,
       COALESCE({PURCHASE}, FALSE) AS purchase,
       CASE WHEN l.created_at IS NOT NULL THEN COUNT(s.visitor_id) END AS visits_before,
       CASE WHEN l.created_at IS NOT NULL THEN
           COUNT(s.visitor_id) FILTER (WHERE s.medium IS NOT NULL AND s.medium <> 'organic') END
           AS paid_visits_before,
       CASE WHEN l.created_at IS NOT NULL THEN
           COUNT(s.visitor_id) FILTER (WHERE s.source IS NOT NULL AND s.source NOT IN ('yandex', 'vk')) END
           AS organic_visits_before
FROM numbered AS l
LEFT JOIN sessions AS s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
GROUP BY l.row_no, l.visitor_id, l.lead_id, l.created_at, l.closing_reason, l.status_id"""

CAMPAIGN_ASSISTS_SQL = f"""WITH {ATTRIBUTED_CTE}, purchases AS (
    SELECT visitor_id, utm_source, utm_medium, utm_campaign, amount
    FROM attributed
    WHERE lead_id IS NOT NULL AND COALESCE({PURCHASE}, FALSE)
), clicked AS (
    SELECT DISTINCT visitor_id, utm_source, utm_medium, utm_campaign FROM paid WHERE visitor_id IS NOT NULL
), assists AS (
    SELECT c.utm_source, c.utm_medium, c.utm_campaign, COUNT(*) AS assisted_purchases,
           CAST(COALESCE(SUM(p.amount), 0) AS BIGINT) AS assisted_revenue
    FROM clicked AS c
    JOIN purchases AS p ON p.visitor_id = c.visitor_id
    WHERE NOT (c.utm_source IS NOT DISTINCT FROM p.utm_source
               AND c.utm_medium IS NOT DISTINCT FROM p.utm_medium
               AND c.utm_campaign IS NOT DISTINCT FROM p.utm_campaign)
    GROUP BY 1, 2, 3
), credits AS (
    SELECT utm_source, utm_medium, utm_campaign, COUNT(*) AS credited_purchases,
           CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS credited_revenue
    FROM purchases
    GROUP BY 1, 2, 3
)
SELECT COALESCE(c.utm_source, a.utm_source) AS utm_source,
       COALESCE(c.utm_medium, a.utm_medium) AS utm_medium,
       COALESCE(c.utm_campaign, a.utm_campaign) AS utm_campaign,
       COALESCE(c.credited_purchases, 0) AS credited_purchases,
       COALESCE(c.credited_revenue, 0) AS credited_revenue,
       COALESCE(a.assisted_purchases, 0) AS assisted_purchases,
       COALESCE(a.assisted_revenue, 0) AS assisted_revenue
FROM credits AS c
FULL JOIN assists AS a
    ON c.utm_source IS NOT DISTINCT FROM a.utm_source
   AND c.utm_medium IS NOT DISTINCT FROM a.utm_medium
   AND c.utm_campaign IS NOT DISTINCT FROM a.utm_campaign"""

# Time decay written per click: each click's weight over the sum of its buyer's weights.
TIME_DECAY_ATTRIBUTION_SQL = f"""WITH {ATTRIBUTED_CTE}, purchases AS (
    SELECT visitor_id, visit_date AS last_click, utm_source, utm_medium, utm_campaign, amount
    FROM attributed
    WHERE lead_id IS NOT NULL AND COALESCE({PURCHASE}, FALSE) AND visit_date IS NOT NULL
), weighted AS (
    SELECT p.visitor_id, c.utm_source, c.utm_medium, c.utm_campaign, p.amount,
           pow(2.0, -date_diff('microsecond', c.visit_date, p.last_click) / (7.0 * 86400 * 1000000)) AS w
    FROM paid AS c
    JOIN purchases AS p ON c.visitor_id = p.visitor_id AND c.visit_date <= p.last_click
), shares AS (
    SELECT utm_source, utm_medium, utm_campaign, amount,
           w / SUM(w) OVER (PARTITION BY visitor_id) AS share
    FROM weighted
), decay AS (
    SELECT utm_source, utm_medium, utm_campaign, SUM(share) AS decay_purchases,
           COALESCE(SUM(share * amount), 0.0) AS decay_revenue
    FROM shares
    GROUP BY 1, 2, 3
), credits AS (
    SELECT utm_source, utm_medium, utm_campaign, COUNT(*) AS credited_purchases,
           CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS credited_revenue
    FROM purchases
    GROUP BY 1, 2, 3
)
SELECT COALESCE(c.utm_source, d.utm_source) AS utm_source,
       COALESCE(c.utm_medium, d.utm_medium) AS utm_medium,
       COALESCE(c.utm_campaign, d.utm_campaign) AS utm_campaign,
       COALESCE(c.credited_purchases, 0) AS credited_purchases,
       COALESCE(c.credited_revenue, 0) AS credited_revenue,
       COALESCE(d.decay_purchases, 0.0) AS decay_purchases,
       COALESCE(d.decay_revenue, 0.0) AS decay_revenue
FROM credits AS c
FULL JOIN decay AS d
    ON c.utm_source IS NOT DISTINCT FROM d.utm_source
   AND c.utm_medium IS NOT DISTINCT FROM d.utm_medium
   AND c.utm_campaign IS NOT DISTINCT FROM d.utm_campaign"""

LEAD_ATTRIBUTION_COVERAGE_SQL = f"""WITH {ATTRIBUTED_CTE}, created AS (
    SELECT DISTINCT CAST(created_at AS DATE) AS created_day, lead_id
    FROM leads WHERE lead_id IS NOT NULL
), credited AS (
    SELECT DISTINCT lead_id FROM attributed WHERE lead_id IS NOT NULL
)
SELECT c.created_day, COUNT(*) AS leads_count, COUNT(k.lead_id) AS credited_leads,
       COUNT(k.lead_id) / COUNT(*) AS credited_share
FROM created AS c
LEFT JOIN credited AS k ON k.lead_id = c.lead_id
GROUP BY 1"""

# --------------------------------------------------------------------- the mart

CAMPAIGN_FUNNEL_COUNTS_SQL = f"""WITH {ATTRIBUTED_CTE}, {FUNNEL_CTE}
SELECT * FROM funnel"""

CAMPAIGN_DAILY_COSTS_SQL = f"""WITH {COSTS_CTE}
SELECT * FROM costs"""

CAMPAIGN_PERFORMANCE_MART_SQL = f"""WITH {MART_CTE}
SELECT * FROM mart
{MART_ORDER}"""

CAMPAIGN_TOP15_BY_REVENUE_SQL = f"""WITH {MART_CTE}
SELECT visit_date, utm_source, utm_medium, utm_campaign, visitors_count, total_cost, leads_count,
       purchases_count, revenue
FROM mart
{MART_ORDER}
LIMIT 15"""

CONVERTING_CAMPAIGN_DAYS_SQL = f"""WITH {MART_CTE}
SELECT * FROM mart WHERE purchases_count > 0"""

UNIT_ECONOMICS_SQL = f"""WITH {MART_CTE}
SELECT utm_source, utm_medium, utm_campaign,
       {UNIT_METRICS}
FROM mart
WHERE purchases_count > 0"""

UNIT_ECONOMICS_INTEGER_SQL = f"""WITH {MART_CTE}
SELECT utm_source, utm_medium, utm_campaign,
       {UNIT_METRICS_INTEGER}
FROM mart
WHERE purchases_count > 0"""

CAMPAIGN_UNIT_METRICS_ALL_SQL = f"""WITH {MART_CTE}
SELECT visit_date, utm_source, utm_medium, utm_campaign,
       {UNIT_METRICS}
FROM mart"""

_SUMS = """CAST(SUM(visitors_count) AS BIGINT) AS visitors_count,
           CAST(SUM(leads_count) AS BIGINT) AS leads_count,
           CAST(SUM(purchases_count) AS BIGINT) AS purchases_count,
           CAST(SUM(revenue) AS BIGINT) AS revenue,
           CAST(SUM(total_cost) AS BIGINT) AS total_cost"""

CAMPAIGN_TOTALS_SQL = f"""WITH {MART_CTE}, totals AS (
    SELECT utm_source, utm_medium, utm_campaign,
           {_SUMS}
    FROM mart
    GROUP BY 1, 2, 3
)
SELECT *,
       {_ratio('(CAST(revenue AS HUGEINT) - total_cost) * 100', 'total_cost')} AS roi,
       {_ratio('total_cost', 'leads_count')} AS cpl,
       {_ratio('total_cost', 'purchases_count')} AS cppu,
       {_ratio('revenue', 'purchases_count')} AS aov
FROM totals"""

SOURCE_UNIT_ECONOMICS_SQL = f"""WITH {MART_CTE}, totals AS (
    SELECT utm_source,
           {_SUMS}
    FROM mart
    GROUP BY 1
)
SELECT *,
       {_ratio('total_cost', 'visitors_count')} AS cpu,
       {_ratio('total_cost', 'leads_count')} AS cpl,
       {_ratio('total_cost', 'purchases_count')} AS cppu,
       {_ratio('(CAST(revenue AS HUGEINT) - total_cost) * 100', 'total_cost')} AS roi
FROM totals"""

SOURCE_DAILY_ROI_SQL = f"""WITH {MART_CTE}, totals AS (
    SELECT visit_date, utm_source,
           {_SUMS}
    FROM mart
    GROUP BY 1, 2
)
SELECT *,
       {_ratio('(CAST(revenue AS HUGEINT) - total_cost) * 100', 'total_cost')} AS roi,
       {_ratio('total_cost', 'purchases_count')} AS cppu
FROM totals"""

_KNOWN_KEY = ("visit_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL "
              "AND utm_campaign IS NOT NULL")
_SAME_TRIPLE = ("{a}.utm_source = {b}.utm_source AND {a}.utm_medium = {b}.utm_medium "
                "AND {a}.utm_campaign = {b}.utm_campaign")

# Payback written as a self-join: the running sums of a day are the sums over
# all days of the same triple up to it.
CAMPAIGN_PAYBACK_DAYS_SQL = f"""WITH {ATTRIBUTED_CTE}, {COSTS_CTE}, {FUNNEL_CTE}, daily AS (
    SELECT COALESCE(f.visit_date, c.visit_date) AS visit_date,
           COALESCE(f.utm_source, c.utm_source) AS utm_source,
           COALESCE(f.utm_medium, c.utm_medium) AS utm_medium,
           COALESCE(f.utm_campaign, c.utm_campaign) AS utm_campaign,
           COALESCE(f.revenue, 0) AS revenue, COALESCE(c.total_cost, 0) AS cost
    FROM (SELECT * FROM funnel WHERE {_KNOWN_KEY}) AS f
    FULL JOIN (SELECT * FROM costs WHERE {_KNOWN_KEY}) AS c
        ON f.visit_date = c.visit_date AND {_SAME_TRIPLE.format(a="f", b="c")}
), first_spend AS (
    SELECT utm_source, utm_medium, utm_campaign, MIN(visit_date) AS first_spend_date
    FROM daily
    WHERE cost > 0
    GROUP BY 1, 2, 3
), cumulative AS (
    SELECT a.utm_source, a.utm_medium, a.utm_campaign, a.visit_date,
           SUM(b.revenue) AS cumulative_revenue, SUM(b.cost) AS cumulative_cost
    FROM daily AS a
    JOIN daily AS b ON {_SAME_TRIPLE.format(a="a", b="b")} AND b.visit_date <= a.visit_date
    GROUP BY 1, 2, 3, 4
), payback AS (
    SELECT c.utm_source, c.utm_medium, c.utm_campaign, MIN(c.visit_date) AS payback_date
    FROM cumulative AS c
    JOIN first_spend AS s ON {_SAME_TRIPLE.format(a="c", b="s")}
    WHERE c.visit_date >= s.first_spend_date AND c.cumulative_cost > 0
      AND c.cumulative_revenue >= c.cumulative_cost
    GROUP BY 1, 2, 3
), totals AS (
    SELECT utm_source, utm_medium, utm_campaign, SUM(cost) AS total_cost,
           SUM(revenue) AS total_revenue
    FROM daily
    GROUP BY 1, 2, 3
)
SELECT s.utm_source, s.utm_medium, s.utm_campaign, s.first_spend_date, p.payback_date,
       CAST(p.payback_date - s.first_spend_date AS INTEGER) AS payback_days,
       CAST(t.total_cost AS BIGINT) AS total_cost, CAST(t.total_revenue AS BIGINT) AS total_revenue
FROM first_spend AS s
JOIN totals AS t ON {_SAME_TRIPLE.format(a="s", b="t")}
LEFT JOIN payback AS p ON {_SAME_TRIPLE.format(a="s", b="p")}"""

WEEKLY_CAMPAIGN_FUNNEL_SQL = f"""WITH {MART_CTE}
SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week_start, utm_source, utm_medium,
       utm_campaign,
       {_SUMS}
FROM mart
GROUP BY 1, 2, 3, 4"""

CAMPAIGN_CUMULATIVE_REVENUE_SQL = f"""WITH {MART_CTE}
SELECT visit_date, utm_source, utm_medium, utm_campaign,
       CAST(SUM(revenue) OVER w AS BIGINT) AS cumulative_revenue,
       CAST(SUM(total_cost) OVER w AS BIGINT) AS cumulative_cost,
       CAST(SUM(purchases_count) OVER w AS BIGINT) AS cumulative_purchases
FROM mart
WINDOW w AS (PARTITION BY utm_source, utm_medium, utm_campaign
             ORDER BY visit_date ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Trailing seven days written as a self-join over the mart; labels match null-safely, as the
# mart groups null labels together.
CAMPAIGN_ROLLING_UNIT_ECONOMICS_SQL = f"""WITH {MART_CTE}, rolled AS (
    SELECT a.visit_date, a.utm_source, a.utm_medium, a.utm_campaign,
           CAST(SUM(b.visitors_count) AS BIGINT) AS visitors_count_7d,
           CAST(SUM(b.leads_count) AS BIGINT) AS leads_count_7d,
           CAST(SUM(b.purchases_count) AS BIGINT) AS purchases_count_7d,
           CAST(SUM(b.revenue) AS BIGINT) AS revenue_7d,
           (SELECT CAST(SUM(c.total_cost) AS BIGINT)
            FROM costs AS c
            WHERE c.utm_source = a.utm_source AND c.utm_medium = a.utm_medium
              AND c.utm_campaign = a.utm_campaign
              AND c.visit_date BETWEEN a.visit_date - 6 AND a.visit_date) AS total_cost_7d
    FROM mart AS a
    JOIN mart AS b
        ON b.utm_source IS NOT DISTINCT FROM a.utm_source
       AND b.utm_medium IS NOT DISTINCT FROM a.utm_medium
       AND b.utm_campaign IS NOT DISTINCT FROM a.utm_campaign
       AND b.visit_date BETWEEN a.visit_date - 6 AND a.visit_date
    WHERE a.visit_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *,
       {_ratio('total_cost_7d', 'leads_count_7d')} AS cpl_7d,
       {_ratio('total_cost_7d', 'purchases_count_7d')} AS cppu_7d,
       {_ratio('(CAST(revenue_7d AS HUGEINT) - total_cost_7d) * 100', 'total_cost_7d')} AS roi_7d
FROM rolled"""

CAMPAIGN_DAILY_CONVERSION_SQL = f"""WITH {MART_CTE}
SELECT visit_date, utm_source, utm_medium, utm_campaign,
       {_percent('leads_count', 'visitors_count')} AS visitor_to_lead_cr,
       {_percent('purchases_count', 'leads_count')} AS lead_to_purchase_cr
FROM mart"""

UNATTRIBUTED_SPEND_SQL = f"""WITH {MART_CTE}
SELECT c.visit_date, c.utm_source, c.utm_medium, c.utm_campaign, c.total_cost
FROM costs AS c
WHERE NOT EXISTS (
    SELECT 1 FROM mart AS m
    WHERE m.visit_date = c.visit_date AND m.utm_source = c.utm_source
      AND m.utm_medium = c.utm_medium AND m.utm_campaign = c.utm_campaign
)"""

SPEND_RECONCILIATION_DAILY_SQL = f"""WITH {MART_CTE}, spent AS (
    SELECT campaign_date AS visit_date, COALESCE(SUM(daily_spent), 0) AS total_spent
    FROM ads GROUP BY 1
), attributed_cost AS (
    SELECT visit_date, COALESCE(SUM(total_cost), 0) AS attributed_cost FROM mart GROUP BY 1
)
SELECT s.visit_date, CAST(s.total_spent AS BIGINT) AS total_spent,
       CAST(COALESCE(a.attributed_cost, 0) AS BIGINT) AS attributed_cost,
       CAST(s.total_spent - COALESCE(a.attributed_cost, 0) AS BIGINT) AS unmatched_cost
FROM spent AS s
LEFT JOIN attributed_cost AS a ON a.visit_date = s.visit_date"""

UNMATCHED_PAID_TAGS_SQL = f"""WITH {ATTRIBUTED_CTE}, {ADS_CTE}
SELECT utm_source, utm_medium, utm_campaign, COUNT(*) AS visitors_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE lead_id IS NOT NULL AND {PURCHASE}), 0) AS BIGINT)
           AS revenue
FROM attributed AS t
WHERE NOT EXISTS (
    SELECT 1 FROM ads AS a
    WHERE a.utm_source = t.utm_source AND a.utm_medium = t.utm_medium
      AND a.utm_campaign = t.utm_campaign
)
GROUP BY 1, 2, 3"""

# ---------------------------------------------------------------- daily series

DAILY_VISITS_SQL = """SELECT CAST(visit_date AS DATE) AS visit_date, COUNT(*) AS visits_count
FROM sessions
GROUP BY 1"""

DAILY_LEADS_SQL = """SELECT CAST(created_at AS DATE) AS visit_date, COUNT(*) AS leads_count
FROM leads
GROUP BY 1"""

DAILY_LEAD_OUTCOMES_SQL = f"""SELECT CAST(created_at AS DATE) AS visit_date,
       COUNT(lead_id) AS leads_count,
       COUNT(lead_id) FILTER (WHERE closing_reason = {SUCCESS}) AS purchases_count,
       COUNT(lead_id) FILTER (WHERE {PURCHASE}) AS purchases_any_rule
FROM leads
GROUP BY 1"""

CLICK_TO_LEAD_CONVERSION_SQL = f"""WITH visits AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, COUNT(*) AS visits_count
    FROM sessions GROUP BY 1
), created AS (
    SELECT CAST(created_at AS DATE) AS visit_date, COUNT(*) AS leads_count
    FROM leads GROUP BY 1
)
SELECT v.visit_date, v.visits_count, c.leads_count,
       {_percent('c.leads_count', 'v.visits_count')} AS cr
FROM visits AS v
LEFT JOIN created AS c ON c.visit_date = v.visit_date"""

LEAD_TO_PAYMENT_CONVERSION_SQL = f"""WITH daily AS (
    SELECT CAST(created_at AS DATE) AS visit_date,
           COUNT(lead_id) AS leads_count,
           COUNT(lead_id) FILTER (WHERE closing_reason = {SUCCESS}) AS purchases_count
    FROM leads
    GROUP BY 1
)
SELECT visit_date, leads_count, purchases_count,
       {_percent('purchases_count', 'leads_count')} AS leads_to_payment_cr
FROM daily
ORDER BY visit_date ASC NULLS LAST"""

CHANNEL_SPEND_DAILY_SQL = f"""WITH {ADS_CTE}
SELECT utm_source, campaign_date AS visit_date, CAST(SUM(daily_spent) AS BIGINT) AS cost
FROM ads
GROUP BY 1, 2
ORDER BY visit_date ASC NULLS LAST, utm_source ASC NULLS LAST"""

CHANNEL_SPEND_MONTHLY_SQL = f"""WITH {ADS_CTE}
SELECT utm_source, CAST(date_trunc('month', campaign_date) AS DATE) AS month,
       CAST(SUM(daily_spent) AS BIGINT) AS cost, COUNT(DISTINCT campaign_date) AS active_days
FROM ads
GROUP BY 1, 2"""

DAILY_TOTAL_SPEND_SQL = f"""WITH {ADS_CTE}
SELECT campaign_date AS visit_day, CAST(COALESCE(SUM(daily_spent), 0) AS BIGINT) AS total_spent
FROM ads
GROUP BY 1"""

# ---------------------------------------------------------- organic and spend

DAILY_ORGANIC_USERS_SQL = f"""SELECT CAST(visit_date AS DATE) AS visit_day,
       COUNT(DISTINCT visitor_id) AS organic_users
FROM sessions
WHERE {ORGANIC_WHERE}
GROUP BY 1"""

ORGANIC_SHARE_DAILY_SQL = f"""SELECT CAST(visit_date AS DATE) AS visit_date,
       COUNT(DISTINCT visitor_id) AS all_users,
       COUNT(DISTINCT visitor_id) FILTER (WHERE {ORGANIC_WHERE}) AS organic_users,
       CAST(COUNT(DISTINCT visitor_id) FILTER (WHERE {ORGANIC_WHERE}) AS DOUBLE)
           / COUNT(DISTINCT visitor_id) AS organic_share
FROM sessions
WHERE visit_date IS NOT NULL
GROUP BY 1"""

ORGANIC_SPEND_DAILY_SQL = f"""WITH {ORGANIC_SERIES_CTE}
SELECT * FROM series"""

ORGANIC_USERS_SHIFTED_SQL = f"""WITH {ORGANIC_SERIES_CTE}
SELECT * FROM shifted"""

SPEND_ORGANIC_LAG_CORRELATION_SQL = f"""WITH {ORGANIC_SERIES_CTE}, pairs AS (
{LAG_PAIRS}
), lags AS (
    SELECT CAST(range AS INTEGER) AS lag_day FROM range(1, 8)
)
SELECT g.lag_day, {_pearson('p.x', 'p.y')} AS correlation
FROM lags AS g
LEFT JOIN pairs AS p ON p.lag_day = g.lag_day
GROUP BY g.lag_day
ORDER BY g.lag_day"""

LAG_CORRELATION_BY_PLATFORM_SQL = f"""WITH platform_ads AS (
    SELECT 'vk' AS platform, campaign_date, daily_spent FROM vk_ads
    UNION ALL
    SELECT 'ya' AS platform, campaign_date, daily_spent FROM ya_ads
), organic AS (
    SELECT CAST(visit_date AS DATE) AS visit_day, COUNT(DISTINCT visitor_id) AS organic_users
    FROM sessions
    WHERE {ORGANIC_WHERE}
    GROUP BY 1
), platforms AS (
    SELECT * FROM (VALUES ('vk'), ('ya')) AS t(platform)
), spend AS (
    SELECT platform, campaign_date AS visit_day, COALESCE(SUM(daily_spent), 0) AS total_spent
    FROM platform_ads
    GROUP BY 1, 2
), series AS (
    SELECT p.platform, o.visit_day, o.organic_users, COALESCE(s.total_spent, 0) AS ad_spent
    FROM organic AS o
    JOIN platforms AS p ON TRUE
    LEFT JOIN spend AS s ON s.platform = p.platform AND s.visit_day = o.visit_day
), shifted AS (
    SELECT platform, ad_spent,
""" + ",\n".join(
    f"           lead(organic_users, {k}) OVER (PARTITION BY platform ORDER BY visit_day ASC NULLS LAST) AS ld_{k}"
    for k in range(1, 8)) + """
    FROM series
), pairs AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT platform, {k} AS lag_day, ad_spent AS x, ld_{k} AS y FROM shifted" for k in range(1, 8)) + f"""
), frame AS (
    SELECT p.platform, CAST(r.range AS INTEGER) AS lag_day FROM platforms AS p, range(1, 8) AS r
)
SELECT f.platform, f.lag_day, {_pearson('q.x', 'q.y')} AS correlation
FROM frame AS f
LEFT JOIN pairs AS q ON q.platform = f.platform AND q.lag_day = f.lag_day
GROUP BY f.platform, f.lag_day
ORDER BY f.platform, f.lag_day"""

# ---------------------------------------------------------------- data quality

DEDUP_SESSIONS_SQL = """SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content,
       COUNT(*) AS copies
FROM sessions
GROUP BY ALL"""

DEDUP_LEADS_SQL = """SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id,
       learning_format, COUNT(*) AS copies
FROM leads
GROUP BY ALL"""

LEAD_ID_CONFLICTS_SQL = """WITH distinct_rows AS (
    SELECT lead_id, COUNT(*) AS copies
    FROM leads
    WHERE lead_id IS NOT NULL
    GROUP BY visitor_id, lead_id, created_at, amount, closing_reason, status_id, learning_format
)
SELECT lead_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows
FROM distinct_rows
GROUP BY lead_id
HAVING COUNT(*) >= 2"""

LEAD_PURCHASE_FLAGS_SQL = f"""SELECT lead_id, visitor_id, created_at,
       COALESCE({PURCHASE}, FALSE) AS is_purchase,
       COALESCE(closing_reason = {SUCCESS}, FALSE) AS is_successful_sale
FROM leads"""

LEAD_STATUS_DISTRIBUTION_SQL = f"""SELECT status_id, closing_reason, COUNT(*) AS leads_count,
       COUNT(DISTINCT lead_id) AS distinct_leads, CAST(SUM(amount) AS BIGINT) AS amount_total,
       COALESCE(closing_reason = {SUCCESS}, FALSE) <> COALESCE(status_id = 142, FALSE) AS rules_disagree
FROM leads
GROUP BY 1, 2"""

TOP_VISITORS_BY_VISITS_SQL = """SELECT visitor_id, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE medium IS NOT NULL AND medium <> 'organic') AS paid_visits,
       COUNT(DISTINCT CAST(visit_date AS DATE)) AS active_days
FROM sessions
GROUP BY visitor_id
ORDER BY visits DESC, visitor_id ASC NULLS LAST
LIMIT 20"""

# -------------------------------------------------------------------- ingest

INGEST_SESSIONS_SQL = """SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content,
       CAST(visit_date AS DATE) AS visit_day
FROM sessions"""

INGEST_LEADS_SQL = """SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id,
       learning_format, CAST(created_at AS DATE) AS created_day
FROM leads"""

INGEST_AD_SPEND_SQL = """SELECT 'vk' AS platform, ad_id, campaign_id, campaign_name, utm_source, utm_medium,
       utm_campaign, utm_content, campaign_date, daily_spent
FROM vk_ads
UNION ALL
SELECT 'ya' AS platform, ad_id, campaign_id, campaign_name, utm_source, utm_medium,
       utm_campaign, utm_content, campaign_date, daily_spent
FROM ya_ads"""


# ---------------------------------------------- paths, tags and payments

CONVERSION_PATHS_SQL = f"""WITH {LEADS_CURRENT_STATE_CTE}, purchases AS (
    SELECT lead_id, visitor_id, created_at, amount FROM current_leads
    WHERE visitor_id IS NOT NULL AND {PURCHASE}
), seen AS (
    SELECT p.lead_id, s.source, MIN(s.visit_date) AS first_visit
    FROM purchases AS p
    JOIN sessions AS s ON s.visitor_id = p.visitor_id AND s.visit_date <= p.created_at
    GROUP BY 1, 2
), listed AS (
    SELECT lead_id, list(source ORDER BY first_visit, source ASC NULLS LAST) AS path FROM seen GROUP BY 1
)
SELECT COALESCE(l.path, []) AS path, COUNT(*) AS purchases_count, COUNT(DISTINCT p.visitor_id) AS buyers_count,
       CAST(COALESCE(SUM(p.amount), 0) AS BIGINT) AS revenue
FROM purchases AS p
LEFT JOIN listed AS l ON l.lead_id = p.lead_id
GROUP BY 1"""

UTM_TAG_SPELLINGS_SQL = f"""WITH {ADS_CTE}, tags AS (
    SELECT source AS s, medium AS m, campaign AS c, 1 AS visits, 0 AS cost FROM sessions
    UNION ALL
    SELECT utm_source, utm_medium, utm_campaign, 0, COALESCE(daily_spent, 0) FROM ads
), cleaned AS (
    SELECT *, lower(trim(s, ' ')) AS cs, lower(trim(m, ' ')) AS cm, lower(trim(c, ' ')) AS cc FROM tags
), spelt AS (
    SELECT s, m, c, cs, cm, cc, SUM(visits) AS visits, SUM(cost) AS cost FROM cleaned GROUP BY ALL
), clean AS (
    SELECT cs, cm, cc, SUM(visits) AS visits, SUM(cost) AS cost FROM cleaned GROUP BY ALL
)
SELECT x.s AS utm_source, x.m AS utm_medium, x.c AS utm_campaign, x.cs AS clean_source, x.cm AS clean_medium,
       x.cc AS clean_campaign, CAST(x.visits AS BIGINT) AS visits, CAST(x.cost AS BIGINT) AS total_cost,
       CAST(y.visits AS BIGINT) AS clean_visits, CAST(y.cost AS BIGINT) AS clean_cost
FROM spelt AS x
JOIN clean AS y ON x.cs IS NOT DISTINCT FROM y.cs AND x.cm IS NOT DISTINCT FROM y.cm AND x.cc IS NOT DISTINCT FROM y.cc
WHERE x.s <> x.cs OR x.m <> x.cm OR x.c <> x.cc"""

CAMPAIGN_MART_BY_ID_SQL = f"""WITH {ATTRIBUTED_CTE}, numbered AS (
    SELECT row_number() OVER () AS row_id, * FROM attributed
), owned AS (
    SELECT a.row_id, arg_min(t.campaign_id, (-epoch(t.valid_from), t.campaign_id)) AS campaign_id
    FROM numbered AS a
    JOIN campaign_tags AS t
        ON lower(trim(t.utm_source, ' ')) = lower(trim(a.utm_source, ' '))
       AND lower(trim(t.utm_campaign, ' ')) = lower(trim(a.utm_campaign, ' '))
       AND CAST(a.visit_date AS DATE) >= t.valid_from
       AND (t.valid_to IS NULL OR CAST(a.visit_date AS DATE) < t.valid_to)
    GROUP BY 1
), parts AS (
    SELECT CAST(a.visit_date AS DATE) AS visit_date, o.campaign_id, 1 AS v, CAST(lead_id IS NOT NULL AS INT) AS l,
           CAST(lead_id IS NOT NULL AND COALESCE({PURCHASE}, FALSE) AS INT) AS p, amount, NULL AS cost
    FROM numbered AS a LEFT JOIN owned AS o ON o.row_id = a.row_id
    UNION ALL SELECT campaign_date, campaign_id, 0, 0, 0, 0, daily_spent FROM vk_ads
    UNION ALL SELECT campaign_date, campaign_id, 0, 0, 0, 0, daily_spent FROM ya_ads
)
SELECT visit_date, campaign_id, CAST(SUM(v) AS BIGINT) AS visitors_count, CAST(SUM(l) AS BIGINT) AS leads_count,
       CAST(SUM(p) AS BIGINT) AS purchases_count, CAST(COALESCE(SUM(amount) FILTER (WHERE p = 1), 0) AS BIGINT) AS revenue,
       CAST(SUM(cost) AS BIGINT) AS total_cost
FROM parts
GROUP BY 1, 2"""

CAMPAIGN_CASH_MART_SQL = f"""WITH {ATTRIBUTED_CTE}, {ADS_CTE}, once AS (
    SELECT DISTINCT ON (payment_id) * FROM payments
), credited AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY visitor_id) AS nth FROM attributed WHERE lead_id IS NOT NULL
), moved AS (
    SELECT CAST(p.paid_at AS DATE) AS cash_date, c.utm_source, c.utm_medium, c.utm_campaign, p.amount, NULL AS cost
    FROM once AS p LEFT JOIN credited AS c ON c.lead_id = p.lead_id AND c.nth = 1
    UNION ALL
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, NULL, daily_spent FROM ads
)
SELECT cash_date, utm_source, utm_medium, utm_campaign, COUNT(*) FILTER (WHERE amount > 0) AS payments_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS received,
       CAST(COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS refunded, CAST(SUM(cost) AS BIGINT) AS total_cost
FROM moved
GROUP BY 1, 2, 3, 4"""

LEAD_PAYMENT_RECONCILIATION_SQL = f"""WITH {LEADS_CURRENT_STATE_CTE}, sales AS (
    SELECT lead_id, amount FROM current_leads WHERE {PURCHASE}
), paid AS (
    SELECT lead_id, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount, MAX(paid_at) AS last_paid_at
    FROM (SELECT DISTINCT ON (payment_id) * FROM payments)
    GROUP BY 1
)
SELECT COALESCE(s.lead_id, p.lead_id) AS lead_id, COALESCE(s.lead_id, p.lead_id) IN (SELECT lead_id FROM leads) IS TRUE AS in_crm,
       s.lead_id IS NOT NULL AS is_sale, s.amount AS sale_amount, COALESCE(p.amount, 0) AS paid_amount,
       COALESCE(p.amount, 0) - COALESCE(s.amount, 0) AS difference, p.last_paid_at
FROM sales AS s
FULL JOIN paid AS p ON p.lead_id = s.lead_id"""


CROSS_DEVICE_ATTRIBUTION_SQL = f"""WITH RECURSIVE {PAID_CTE}, links AS (
    SELECT 'a' || visitor_id AS x, 'b' || lead_id AS y FROM leads WHERE visitor_id IS NOT NULL AND lead_id IS NOT NULL
    UNION SELECT 'b' || lead_id, 'c' || payer_id FROM payments WHERE lead_id IS NOT NULL AND payer_id IS NOT NULL
), both_ways AS (
    SELECT x, y FROM links UNION SELECT y, x FROM links
), reached AS (
    SELECT x AS visitor, x AS id FROM links WHERE x LIKE 'a%'
    UNION
    SELECT r.visitor, w.y FROM reached AS r JOIN both_ways AS w ON w.x = r.id
), people AS (
    SELECT id, substr(MIN(visitor), 2) AS person_id, COUNT(*) AS visitors FROM reached GROUP BY 1
), person_leads AS (
    SELECT p.person_id, l.* FROM leads AS l JOIN people AS p ON p.id = 'b' || l.lead_id
), visits AS (
    SELECT COALESCE(p.person_id, v.visitor_id) AS person_id, COALESCE(p.visitors, 1) AS visitor_ids_count, v.*
    FROM paid AS v LEFT JOIN people AS p ON p.id = 'a' || v.visitor_id
)
SELECT DISTINCT ON (v.person_id) v.person_id, v.visitor_ids_count, v.visitor_id, v.visit_date, v.utm_source, v.utm_medium,
       v.utm_campaign, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id, l.learning_format
FROM visits AS v
LEFT JOIN person_leads AS l ON l.person_id = v.person_id AND l.created_at >= v.visit_date
ORDER BY v.person_id, v.visit_date DESC NULLS FIRST, v.utm_source NULLS LAST, v.utm_medium NULLS LAST, v.utm_campaign NULLS LAST,
         v.visitor_id, l.created_at NULLS LAST, l.lead_id NULLS LAST, l.amount NULLS LAST, l.closing_reason NULLS LAST,
         l.status_id NULLS LAST, l.learning_format NULLS LAST"""

# The mart over a visit log from which automated visitors were taken out first.
AUTOMATED_TRAFFIC_FILTER_SQL = """WITH automated AS (
    SELECT visitor_id FROM sessions GROUP BY visitor_id, CAST(visit_date AS DATE)
    HAVING COUNT(visit_date) >= 100
    UNION
    SELECT visitor_id FROM sessions GROUP BY visitor_id, date_trunc('week', visit_date)
    HAVING COUNT(DISTINCT hour(visit_date)) >= 20
), """ + CAMPAIGN_PERFORMANCE_MART_SQL.removeprefix("WITH ").replace(
    "FROM sessions\n", "FROM sessions ANTI JOIN automated USING (visitor_id)\n")

# Attribution is computed anew for every day, over the rows known by then.
CAMPAIGN_MART_HISTORY_SQL = f"""WITH {PAID_CTE}, days AS (
    SELECT CAST(visit_date AS DATE) AS day FROM sessions WHERE visit_date IS NOT NULL
    UNION SELECT CAST(created_at AS DATE) FROM leads WHERE created_at IS NOT NULL
), clicks AS (
    SELECT DISTINCT ON (d.day, p.visitor_id) d.day, p.*
    FROM days AS d JOIN paid AS p ON p.visit_date < d.day + 1
    ORDER BY d.day, p.visitor_id, p.visit_date DESC, p.utm_source NULLS LAST, p.utm_medium NULLS LAST, p.utm_campaign NULLS LAST
), credited AS (
    SELECT DISTINCT ON (c.day, c.visitor_id) c.*, l.* EXCLUDE (visitor_id)
    FROM clicks AS c
    LEFT JOIN leads AS l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date AND l.created_at < c.day + 1
    ORDER BY c.day, c.visitor_id, l.created_at NULLS LAST, l.lead_id NULLS LAST, l.amount NULLS LAST,
             l.closing_reason NULLS LAST, l.status_id NULLS LAST, l.learning_format NULLS LAST
), shown AS (
    SELECT day, struct_pack(d := CAST(visit_date AS DATE), s := utm_source, m := utm_medium, c := utm_campaign) AS campaign,
           COUNT(*) AS visitors, COUNT(lead_id) AS leads,
           COUNT(*) FILTER (WHERE lead_id IS NOT NULL AND {PURCHASE}) AS purchases,
           COALESCE(SUM(amount) FILTER (WHERE lead_id IS NOT NULL AND {PURCHASE}), 0) AS revenue
    FROM credited
    GROUP BY 1, 2
), every_day AS (
    SELECT g.campaign, d.day, struct_pack(v := COALESCE(s.visitors, 0), l := COALESCE(s.leads, 0),
                                          p := COALESCE(s.purchases, 0), r := COALESCE(s.revenue, 0)) AS figures
    FROM (SELECT DISTINCT campaign FROM shown) AS g
    CROSS JOIN days AS d
    LEFT JOIN shown AS s ON s.day = d.day AND s.campaign IS NOT DISTINCT FROM g.campaign
), compared AS (
    SELECT *, lag(figures) OVER (PARTITION BY campaign ORDER BY day) AS earlier FROM every_day
)
SELECT campaign.d AS visit_date, campaign.s AS utm_source, campaign.m AS utm_medium, campaign.c AS utm_campaign, day AS as_of_date,
       figures.v AS visitors_count, figures.l AS leads_count, figures.p AS purchases_count, CAST(figures.r AS BIGINT) AS revenue
FROM compared
WHERE figures <> COALESCE(earlier, struct_pack(v := 0, l := 0, p := 0, r := 0))"""


def _fault_counts(table: str, missing_key: str, missing_amount: str | None) -> str:
    """One row for each fault of a table."""
    own = [("missing_key", missing_key)] + ([("missing_amount", missing_amount)] if missing_amount else [])
    rows = [f"SELECT '{table}' AS table_name, '{fault}' AS fault, COUNT(*) FILTER (WHERE {when}) AS failed_rows, "
            f"COUNT(*) AS total_rows FROM {table}" for fault, when in own]
    rows.append(f"SELECT '{table}', 'repeated_row', (SELECT COUNT(*) FROM {table}) - "
                f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})), (SELECT COUNT(*) FROM {table})")
    return "\nUNION ALL ".join(rows)


INPUT_QUALITY_GATE_SQL = "\nUNION ALL ".join([
    _fault_counts("sessions", "visit_date IS NULL OR medium IS NULL", None),
    _fault_counts("leads", "visitor_id IS NULL", f"amount IS NULL AND {PURCHASE}"),
    *[_fault_counts(ads, "utm_medium IS NULL OR utm_campaign IS NULL", "daily_spent IS NULL") for ads in ("vk_ads", "ya_ads")]])


def oracle_queries() -> dict[str, str]:
    """Reference SQL per report name; continuous and incremental jobs share
    the SQL of the report their final table must equal."""
    return {
        "last_paid_click_attribution": LAST_PAID_CLICK_ATTRIBUTION_SQL,
        "last_paid_click_top10": LAST_PAID_CLICK_TOP10_SQL,
        "first_paid_click_attribution": FIRST_PAID_CLICK_ATTRIBUTION_SQL,
        "leads_current_state": LEADS_CURRENT_STATE_SQL,
        "conversion_paths": CONVERSION_PATHS_SQL,
        "utm_tag_spellings": UTM_TAG_SPELLINGS_SQL,
        "campaign_mart_by_id": CAMPAIGN_MART_BY_ID_SQL,
        "campaign_cash_mart": CAMPAIGN_CASH_MART_SQL,
        "lead_payment_reconciliation": LEAD_PAYMENT_RECONCILIATION_SQL,
        "automated_traffic_filter": AUTOMATED_TRAFFIC_FILTER_SQL,
        "cross_device_attribution": CROSS_DEVICE_ATTRIBUTION_SQL,
        "campaign_mart_history": CAMPAIGN_MART_HISTORY_SQL,
        "input_quality_gate": INPUT_QUALITY_GATE_SQL,
        "leads_by_click_hour": LEADS_BY_CLICK_HOUR_SQL,
        "reactivated_buyers": REACTIVATED_BUYERS_SQL,
        "first_click_cohorts": FIRST_CLICK_COHORTS_SQL,
        "latest_paid_visit_per_visitor": LATEST_PAID_VISIT_PER_VISITOR_SQL,
        "sessions_leads_range_join": SESSIONS_LEADS_RANGE_JOIN_SQL,
        "paid_sessions": PAID_SESSIONS_SQL,
        "organic_sessions": ORGANIC_SESSIONS_SQL,
        "lost_purchases_by_later_click": LOST_PURCHASES_BY_LATER_CLICK_SQL,
        "leads_by_learning_format": LEADS_BY_LEARNING_FORMAT_SQL,
        "learning_format_revenue_by_source": LEARNING_FORMAT_REVENUE_BY_SOURCE_SQL,
        "days_to_lead_distribution": DAYS_TO_LEAD_DISTRIBUTION_SQL,
        "lead_attribution_coverage": LEAD_ATTRIBUTION_COVERAGE_SQL,
        "campaign_assists": CAMPAIGN_ASSISTS_SQL,
        "time_decay_attribution": TIME_DECAY_ATTRIBUTION_SQL,
        "touches_before_lead": TOUCHES_BEFORE_LEAD_SQL,
        "campaign_funnel_counts": CAMPAIGN_FUNNEL_COUNTS_SQL,
        "campaign_daily_costs": CAMPAIGN_DAILY_COSTS_SQL,
        "campaign_performance_mart": CAMPAIGN_PERFORMANCE_MART_SQL,
        "campaign_top15_by_revenue": CAMPAIGN_TOP15_BY_REVENUE_SQL,
        "export_mart_csv": CAMPAIGN_PERFORMANCE_MART_SQL,
        "converting_campaign_days": CONVERTING_CAMPAIGN_DAYS_SQL,
        "unit_economics": UNIT_ECONOMICS_SQL,
        "unit_economics_integer": UNIT_ECONOMICS_INTEGER_SQL,
        "campaign_unit_metrics_all": CAMPAIGN_UNIT_METRICS_ALL_SQL,
        "campaign_totals": CAMPAIGN_TOTALS_SQL,
        "source_unit_economics": SOURCE_UNIT_ECONOMICS_SQL,
        "source_daily_roi": SOURCE_DAILY_ROI_SQL,
        "campaign_payback_days": CAMPAIGN_PAYBACK_DAYS_SQL,
        "weekly_campaign_funnel": WEEKLY_CAMPAIGN_FUNNEL_SQL,
        "campaign_cumulative_revenue": CAMPAIGN_CUMULATIVE_REVENUE_SQL,
        "campaign_rolling_unit_economics": CAMPAIGN_ROLLING_UNIT_ECONOMICS_SQL,
        "campaign_daily_conversion": CAMPAIGN_DAILY_CONVERSION_SQL,
        "unattributed_spend": UNATTRIBUTED_SPEND_SQL,
        "spend_reconciliation_daily": SPEND_RECONCILIATION_DAILY_SQL,
        "unmatched_paid_tags": UNMATCHED_PAID_TAGS_SQL,
        "daily_visits": DAILY_VISITS_SQL,
        "daily_leads": DAILY_LEADS_SQL,
        "daily_lead_outcomes": DAILY_LEAD_OUTCOMES_SQL,
        "click_to_lead_conversion": CLICK_TO_LEAD_CONVERSION_SQL,
        "lead_to_payment_conversion": LEAD_TO_PAYMENT_CONVERSION_SQL,
        "channel_spend_daily": CHANNEL_SPEND_DAILY_SQL,
        "channel_spend_monthly": CHANNEL_SPEND_MONTHLY_SQL,
        "daily_total_spend": DAILY_TOTAL_SPEND_SQL,
        "daily_organic_users": DAILY_ORGANIC_USERS_SQL,
        "organic_share_daily": ORGANIC_SHARE_DAILY_SQL,
        "organic_spend_daily": ORGANIC_SPEND_DAILY_SQL,
        "organic_users_shifted": ORGANIC_USERS_SHIFTED_SQL,
        "spend_organic_lag_correlation": SPEND_ORGANIC_LAG_CORRELATION_SQL,
        "lag_correlation_by_platform": LAG_CORRELATION_BY_PLATFORM_SQL,
        "dedup_sessions": DEDUP_SESSIONS_SQL,
        "dedup_leads": DEDUP_LEADS_SQL,
        "lead_id_conflicts": LEAD_ID_CONFLICTS_SQL,
        "lead_purchase_flags": LEAD_PURCHASE_FLAGS_SQL,
        "lead_status_distribution": LEAD_STATUS_DISTRIBUTION_SQL,
        "top_visitors_by_visits": TOP_VISITORS_BY_VISITS_SQL,
        "ingest_sessions": INGEST_SESSIONS_SQL,
        "ingest_leads": INGEST_LEADS_SQL,
        "ingest_ad_spend": INGEST_AD_SPEND_SQL,
        "stream_daily_visits": DAILY_VISITS_SQL,
        "stream_channel_spend_daily": CHANNEL_SPEND_DAILY_SQL,
        "stream_daily_organic_users": DAILY_ORGANIC_USERS_SQL,
        "stream_lead_to_payment_conversion": LEAD_TO_PAYMENT_CONVERSION_SQL,
        "stream_last_paid_click_attribution": LAST_PAID_CLICK_ATTRIBUTION_SQL,
        "attribution_incremental_merge": LAST_PAID_CLICK_ATTRIBUTION_SQL,
        "campaign_mart_incremental_upsert": CAMPAIGN_PERFORMANCE_MART_SQL,
    }
