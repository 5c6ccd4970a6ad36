"""Reference SQL for the jobs in clickyield.plans.jobs, written for DuckDB.

Each constant states in plain SQL, over tables named partners, campaigns,
traffic, conversions, click_log and click_files, what the job of the same
name returns.  The tests run them and compare with the Spark jobs.  They are
deliberately written the straightforward way (row-level fact, window
numbering), independent of the Spark plans they check.
"""

from __future__ import annotations

# Text values read as missing (case-sensitive, untrimmed).
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')"
_TWO_POW_52 = "4503599627370496.0"


def _nz(col: str) -> str:
    return f"CASE WHEN {col} IN {_MISSING} THEN NULL ELSE {col} END"


def _valid_ts(t: str) -> str:
    return (
        f"(regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?')"
        f" AND TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
    )


def _u(salt: str, *keys: str) -> str:
    parts = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in keys)
    return f"(CAST('0x' || substr(md5('42|{salt}|' || {parts}), 1, 13) AS BIGINT) / {_TWO_POW_52})"


_TS_PARSED = "TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP)"

# Clean clicks: one row per click_id, missing tokens as NULL, malformed
# timestamps removed, with the parsed event time and date.
_CLEAN = f"""
dedup AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id) = 1),
norm AS (
  SELECT click_id, {_nz('user_id')} AS user_id, {_nz('session_id')} AS session_id,
         {_nz('"timestamp"')} AS ts, received_at, {_nz('product_asin')} AS product_asin, product_price,
         {_nz('device_type')} AS device_type, {_nz('utm_source')} AS utm_source,
         {_nz('utm_medium')} AS utm_medium, {_nz('utm_campaign')} AS utm_campaign
  FROM dedup),
clean AS (
  SELECT *, {_TS_PARSED} AS event_time, CAST({_TS_PARSED} AS DATE) AS date
  FROM norm WHERE ts IS NULL OR {_valid_ts('ts')})
"""

_PARTNERS = """
partners_d AS (
  SELECT row_number() OVER (ORDER BY min(click_id)) AS partner_id, utm_source AS partner_name
  FROM clean GROUP BY utm_source)
"""

_CAMPAIGNS = """
camps AS (
  SELECT row_number() OVER (ORDER BY min(click_id)) AS campaign_id, utm_source, utm_campaign AS campaign_name
  FROM clean GROUP BY utm_source, utm_campaign)
"""

_COUNTS = """
counts AS (
  SELECT date, utm_source, utm_campaign, device_type, utm_medium, count(*) AS clicks
  FROM clean
  WHERE date IS NOT NULL AND utm_source IS NOT NULL AND utm_campaign IS NOT NULL
    AND device_type IS NOT NULL AND utm_medium IS NOT NULL
  GROUP BY ALL)
"""

_CTR_U = _u("ctr", "strftime(t.date, '%Y-%m-%d')", "t.utm_source", "t.utm_campaign", "t.device_type", "t.utm_medium")

_TRAFFIC = f"""
traffic_d AS (
  SELECT c.campaign_id, t.date, t.device_type, t.utm_medium AS channel, t.clicks,
         greatest(CAST(floor(t.clicks / (0.005 + 0.03 * {_CTR_U})) AS BIGINT), t.clicks) AS impressions
  FROM counts t JOIN camps c ON t.utm_source = c.utm_source AND t.utm_campaign = c.campaign_name)
"""

_PROB = """CASE WHEN product_price IS NULL THEN NULL
            WHEN product_price + 10.0 = 0 THEN 0.15
            ELSE least(greatest(CAST(2.5 AS DOUBLE) / (product_price + 10.0), 0.01), 0.15) END"""

_SIM = f"""
prob AS (SELECT *, {_PROB} AS cvr_prob FROM clean),
flag AS (SELECT *, coalesce({_u('convert', 'click_id')} < cvr_prob, false) AS is_converted FROM prob),
sim AS (
  SELECT *,
    CAST(round(CASE WHEN is_converted THEN product_price ELSE 0.0 END, 6) AS DECIMAL(18,6)) AS revenue,
    CAST(round((CASE WHEN is_converted THEN product_price ELSE 0.0 END) * (0.2 + 0.1 * {_u('commission', 'click_id')}), 6)
         AS DECIMAL(18,6)) AS commission
  FROM flag)
"""

_CONV_TOTALS = """
conv_totals AS (
  SELECT date, utm_source, utm_campaign, count(*) FILTER (WHERE is_converted) AS orders,
         CAST(sum(revenue) AS DECIMAL(18,6)) AS revenue, CAST(sum(commission) AS DECIMAL(18,6)) AS commission_paid
  FROM sim WHERE date IS NOT NULL AND utm_source IS NOT NULL AND utm_campaign IS NOT NULL
  GROUP BY ALL)
"""

_CONVERSIONS = """
conversions_d AS (
  SELECT c.campaign_id, t.date, t.orders, t.revenue, t.commission_paid
  FROM conv_totals t JOIN camps c ON t.utm_source = c.utm_source AND t.utm_campaign = c.campaign_name)
"""

_VERTICAL = f"['Tech', 'Fashion', 'Home', 'Beauty', 'Finance'][CAST(floor({_u('vertical', 'partner_name')} * 5) AS INTEGER) + 1]"
_VARIANT = f"CASE WHEN {_u('variant', 'utm_source', 'campaign_name')} < 0.5 THEN 'A' ELSE 'B' END"

# The warehouse built from clean clicks, as tables p, cp, tr, cv.
_INGESTED_WAREHOUSE = f"""
{_PARTNERS}, {_CAMPAIGNS}, {_COUNTS}, {_TRAFFIC}, {_SIM}, {_CONV_TOTALS}, {_CONVERSIONS},
p AS (SELECT partner_id, partner_name, {_VERTICAL} AS vertical FROM partners_d),
cp AS (SELECT c.campaign_id, pd.partner_id, c.campaign_name, {_VARIANT} AS landing_page_variant
       FROM camps c LEFT JOIN partners_d pd ON c.utm_source IS NOT DISTINCT FROM pd.partner_name),
tr AS (SELECT * FROM traffic_d),
cv AS (SELECT * FROM conversions_d)
"""


def _fact(p: str, cp: str, tr: str, cv: str) -> str:
    """The 13-column fact over the named partner/campaign/traffic/conversion relations."""
    return f"""
fact AS (
  SELECT t.date, t.campaign_id, t.device_type, t.channel, t.clicks, t.impressions,
         coalesce(c.orders, 0) AS orders,
         coalesce(CAST(round(c.revenue, 6) AS DECIMAL(18,6)), 0) AS revenue,
         coalesce(CAST(round(c.commission_paid, 6) AS DECIMAL(18,6)), 0) AS commission_paid,
         pp.partner_name, pp.vertical, cc.campaign_name, cc.landing_page_variant
  FROM {tr} t LEFT JOIN {cv} c ON t.campaign_id = c.campaign_id AND t.date = c.date
  JOIN {cp} cc ON t.campaign_id = cc.campaign_id
  JOIN {p} pp ON cc.partner_id = pp.partner_id)
"""


_WAREHOUSE_FACT = _fact("partners", "campaigns", "traffic", "conversions")
_PERIOD_FACT = _WAREHOUSE_FACT + """,
pfact AS (SELECT * FROM fact WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-03-31' AND vertical IN ('Tech', 'Home'))
"""


def _filled(a: str, b: str) -> str:
    return (f"CASE WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
            f"WHEN ({a}) > 0 THEN CAST('inf' AS DOUBLE) WHEN ({a}) < 0 THEN CAST('-inf' AS DOUBLE) ELSE 0.0 END")


def _raw(a: str, b: str) -> str:
    return (f"CASE WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
            f"WHEN ({a}) > 0 THEN CAST('inf' AS DOUBLE) WHEN ({a}) < 0 THEN CAST('-inf' AS DOUBLE) END")


def _guarded(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) ELSE 0.0 END"


_SUMS = """coalesce(sum(impressions), 0) AS impressions, coalesce(sum(clicks), 0) AS clicks,
  coalesce(sum(orders), 0) AS orders, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(commission_paid), 0) AS DOUBLE) AS commission_paid"""


def _kpis(div, names=("ctr", "conversion_rate", "epc", "aov", "roi")) -> str:
    formulas = {
        "ctr": div("clicks", "impressions"),
        "conversion_rate": div("orders", "clicks"),
        "epc": div("revenue", "clicks"),
        "aov": div("revenue", "orders"),
        "roi": div("revenue - commission_paid", "commission_paid"),
    }
    return ", ".join(f"{formulas[n]} AS {n}" for n in names)


def _partner_perf(fact: str) -> str:
    return f"""
sums AS (SELECT partner_name, vertical, {_SUMS} FROM {fact}
         WHERE partner_name IS NOT NULL AND vertical IS NOT NULL GROUP BY partner_name, vertical),
perf AS (SELECT *, {_kpis(_filled)} FROM sums)
"""


def _overall_kpis_select(fact: str) -> str:
    return f"SELECT *, {_kpis(_guarded)} FROM (SELECT {_SUMS} FROM {fact})"


def _overall(fact: str) -> str:
    """A final CTE plus SELECT: the one-row totals and guarded KPIs of `fact`."""
    return f"tot AS (SELECT {_SUMS} FROM {fact}) SELECT *, {_kpis(_guarded)} FROM tot"


def _variant(fact: str) -> str:
    return f"""
v AS (SELECT landing_page_variant, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(orders), 0) AS orders,
             CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
      FROM {fact} WHERE landing_page_variant IS NOT NULL GROUP BY landing_page_variant)
SELECT *, {_raw('orders', 'clicks')} AS conversion_rate FROM v
"""


def _trend(fact: str) -> str:
    return f"""SELECT date, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(commission_paid) AS DOUBLE) AS commission_paid
FROM {fact} GROUP BY date"""


def _quality(fact: str) -> str:
    msg = {
        "clicks_exceed_impressions": "more clicks than impressions",
        "negative_money": "revenue or commission below zero",
        "missing_values": "empty cells",
        "revenue_outliers": "revenue over three deviations from the mean",
    }
    nulls = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL)" for c in (
            "date", "campaign_id", "device_type", "channel", "clicks", "impressions", "orders", "revenue",
            "commission_paid", "partner_name", "vertical", "campaign_name", "landing_page_variant"))
    rows = []
    for i, (name, sev) in enumerate([("clicks_exceed_impressions", "CRITICAL"), ("negative_money", "CRITICAL"),
                                     ("missing_values", "WARNING"), ("revenue_outliers", "INFO")], start=1):
        rows.append(f"SELECT {i} AS check_order, '{name}' AS \"check\", '{sev}' AS severity, {name} AS n, "
                    f"'[{sev}] {msg[name]}: ' || CAST({name} AS VARCHAR) AS message FROM q WHERE {name} > 0")
    rows.append("SELECT 0, 'passed', 'PASSED', 0, '[PASSED] no check fired' FROM q "
                "WHERE clicks_exceed_impressions + negative_money + missing_values + revenue_outliers = 0")
    return f"""
pos AS (SELECT CAST(revenue AS DOUBLE) AS r FROM {fact} WHERE revenue > 0),
st AS (SELECT avg(r) AS m, stddev_samp(r) AS s FROM pos),
q AS (SELECT
   (SELECT count(*) FROM {fact} WHERE clicks > impressions) AS clicks_exceed_impressions,
   (SELECT count(*) FROM {fact} WHERE revenue < 0 OR commission_paid < 0) AS negative_money,
   (SELECT {nulls} FROM {fact}) AS missing_values,
   (SELECT count(*) FROM pos, st WHERE st.s > 0 AND abs(pos.r - st.m) / st.s > 3) AS revenue_outliers)
{' UNION ALL '.join(rows)}
"""


def _one_check(name: str, severity: str, condition: str) -> str:
    return (f"WITH {_WAREHOUSE_FACT} SELECT '{name}' AS \"check\", '{severity}' AS severity, "
            f"count(*) FILTER (WHERE {condition}) AS n FROM fact")


def _top(order: str, k: int, cols: str) -> str:
    return (f"WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')} SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
            f"{cols} FROM perf ORDER BY {order} LIMIT {k}")


_REVENUE_ORDER = "revenue DESC, partner_name, vertical"
_ROI_ORDER = "roi DESC, partner_name, vertical"


def _money_text(x: str, separators: bool = True) -> str:
    spec = "{:,.2f}" if separators else "{:.2f}"
    return (f"CASE WHEN {x} = CAST('inf' AS DOUBLE) THEN '$inf' WHEN {x} = CAST('-inf' AS DOUBLE) THEN '$-inf' "
            f"ELSE '$' || format('{spec}', CAST({x} AS DOUBLE)) END")


def _fixed_text(x: str, spec: str = "{:.2f}") -> str:
    return (f"CASE WHEN {x} = CAST('inf' AS DOUBLE) THEN 'inf' WHEN {x} = CAST('-inf' AS DOUBLE) THEN '-inf' "
            f"ELSE format('{spec}', CAST({x} AS DOUBLE)) END")


def _pct_text(x: str, spec: str = "{:.2f}") -> str:
    return _fixed_text(f"({x}) * 100.0", spec) + " || '%'"


# ------------------------------------------------------------ warehouse jobs

JOIN_CONVERSIONS = """
SELECT t.traffic_id, t.campaign_id, t.date, t.device_type, t.channel, t.impressions, t.clicks,
       c.conversion_id, c.orders, c.revenue, c.commission_paid
FROM traffic t LEFT JOIN conversions c ON t.campaign_id = c.campaign_id AND t.date = c.date
"""

BUILD_FACT = f"WITH {_WAREHOUSE_FACT} SELECT * FROM fact"

BUILD_FACT_CLICK_SHARE = """
WITH day AS (SELECT campaign_id, date, sum(clicks) AS dc, count(*) AS dr FROM traffic GROUP BY ALL),
t AS (SELECT t.*, CASE WHEN d.dc <> 0 THEN CAST(t.clicks AS DOUBLE) / d.dc ELSE 1.0 / d.dr END AS share
      FROM traffic t JOIN day d USING (campaign_id, date))
SELECT t.date, t.campaign_id, t.device_type, t.channel, t.clicks, t.impressions,
       coalesce(c.orders * t.share, 0.0) AS orders,
       coalesce(CAST(CAST(round(c.revenue, 6) AS DECIMAL(18,6)) AS DOUBLE) * t.share, 0.0) AS revenue,
       coalesce(CAST(CAST(round(c.commission_paid, 6) AS DECIMAL(18,6)) AS DOUBLE) * t.share, 0.0) AS commission_paid,
       pp.partner_name, pp.vertical, cc.campaign_name, cc.landing_page_variant
FROM t LEFT JOIN conversions c ON t.campaign_id = c.campaign_id AND t.date = c.date
JOIN campaigns cc ON t.campaign_id = cc.campaign_id JOIN partners pp ON cc.partner_id = pp.partner_id
"""

OVERALL_KPIS = f"WITH {_WAREHOUSE_FACT}, {_overall('fact')}"
PARTNER_PERFORMANCE = f"WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')} SELECT * FROM perf"
CAMPAIGN_PERFORMANCE = f"""
WITH {_WAREHOUSE_FACT},
sums AS (SELECT campaign_name, landing_page_variant, {_SUMS} FROM fact
         WHERE campaign_name IS NOT NULL AND landing_page_variant IS NOT NULL GROUP BY ALL)
SELECT *, {_kpis(_filled, ('ctr', 'conversion_rate', 'epc', 'roi'))} FROM sums
"""
VARIANT_PERFORMANCE = f"WITH {_WAREHOUSE_FACT}, {_variant('fact')}"
DAILY_TREND = f"WITH {_WAREHOUSE_FACT} {_trend('fact')}"
DAILY_TREND_LONG = f"""
WITH {_WAREHOUSE_FACT}, d AS ({_trend('fact')})
SELECT date, 'revenue' AS metric, revenue AS amount FROM d
UNION ALL SELECT date, 'commission_paid', commission_paid FROM d
"""
DATE_BOUNDS = f"WITH {_WAREHOUSE_FACT} SELECT min(date) AS min_date, max(date) AS max_date FROM fact"
DISTINCT_VERTICALS = f"WITH {_WAREHOUSE_FACT} SELECT DISTINCT vertical FROM fact"
ROW_COUNTS = f"""
WITH {_WAREHOUSE_FACT}
SELECT 'traffic' AS "table", (SELECT count(*) FROM traffic) AS n_rows
UNION ALL SELECT 'conversions', (SELECT count(*) FROM conversions)
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)
"""
ATTRIBUTION_GAP = f"""
WITH {_WAREHOUSE_FACT},
unmatched AS (SELECT * FROM conversions c
              WHERE NOT EXISTS (SELECT 1 FROM traffic t WHERE t.campaign_id = c.campaign_id AND t.date = c.date))
SELECT (SELECT coalesce(sum(orders), 0) FROM conversions) AS source_orders,
       (SELECT CAST(coalesce(sum(CAST(round(revenue, 6) AS DECIMAL(18,6))), 0) AS DOUBLE) FROM conversions) AS source_revenue,
       (SELECT coalesce(sum(orders), 0) FROM unmatched) AS unmatched_orders,
       (SELECT CAST(coalesce(sum(CAST(round(revenue, 6) AS DECIMAL(18,6))), 0) AS DOUBLE) FROM unmatched) AS unmatched_revenue,
       (SELECT coalesce(sum(orders), 0) FROM fact) AS fact_orders,
       (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) FROM fact) AS fact_revenue
"""
FILTER_FACT_DATES = f"WITH {_WAREHOUSE_FACT} SELECT * FROM fact WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-03-31'"
FILTER_FACT_VERTICALS = f"WITH {_WAREHOUSE_FACT} SELECT * FROM fact WHERE vertical IN ('Tech', 'Home')"
UNDERPERFORMERS = f"WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')} SELECT partner_name, vertical, roi, revenue FROM perf WHERE roi < 1.0"
HIGH_POTENTIAL = f"WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')} SELECT partner_name, vertical, roi, revenue FROM perf WHERE roi > 4.0"
EFFICIENCY_MATRIX = f"WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')} SELECT partner_name, vertical, clicks, roi, revenue FROM perf"
TOP_PARTNERS_BY_REVENUE = _top(_REVENUE_ORDER, 10, "partner_name, vertical, revenue, roi")
TOP_PARTNERS_BY_ROI = _top(_ROI_ORDER, 3, "partner_name, vertical, roi, revenue")
PARTNER_LEADERBOARD = _top(_REVENUE_ORDER, 5, "partner_name, vertical, revenue, roi, epc")
SCALE_UP_RECOMMENDATIONS = _top(_REVENUE_ORDER, 2, "partner_name, vertical, revenue, roi")
SEGMENT_SUMMARY = f"""
WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')},
seg AS (SELECT 'underperformers' AS segment, * FROM perf WHERE roi < 1.0
        UNION ALL SELECT 'high_potential', * FROM perf WHERE roi > 4.0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY partner_name, vertical) AS rn FROM seg),
names AS (SELECT segment, count(*) AS n_partners,
                 coalesce(string_agg(partner_name, ', ' ORDER BY partner_name, vertical) FILTER (WHERE rn <= 3), '') AS names
          FROM ranked GROUP BY segment)
SELECT s.segment, coalesce(n.n_partners, 0) AS n_partners, coalesce(n.names, '') AS names
FROM (VALUES ('underperformers'), ('high_potential')) s(segment) LEFT JOIN names n USING (segment)
"""
ZERO_CONVERSION_CAMPAIGNS = f"""
WITH {_WAREHOUSE_FACT}
SELECT campaign_id, campaign_name, partner_name, vertical, landing_page_variant,
       coalesce(sum(clicks), 0) AS clicks, coalesce(sum(impressions), 0) AS impressions
FROM fact GROUP BY ALL HAVING coalesce(sum(clicks), 0) > 0 AND coalesce(sum(orders), 0) = 0
"""
LOW_CONVERSION_PARTNERS = f"""
WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')},
t AS (SELECT avg(clicks) AS avg_clicks, CAST(sum(orders) AS DOUBLE) / sum(clicks) AS overall_rate FROM perf)
SELECT partner_name, vertical, clicks, orders, conversion_rate, t.overall_rate AS overall_conversion_rate
FROM perf, t WHERE clicks > t.avg_clicks AND conversion_rate < t.overall_rate
"""
PARTNER_DAILY_YIELD = f"""
WITH {_WAREHOUSE_FACT},
d AS (SELECT partner_name, vertical, date, coalesce(sum(clicks), 0) AS clicks,
             coalesce(sum(revenue), 0) AS rev, coalesce(sum(commission_paid), 0) AS com
      FROM fact WHERE partner_name IS NOT NULL AND vertical IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
t AS (SELECT partner_name, vertical, date, clicks, CAST(rev AS DOUBLE) AS revenue, CAST(com AS DOUBLE) AS commission_paid,
             sum(clicks) OVER w AS clicks_7d, CAST(sum(rev) OVER w AS DOUBLE) AS revenue_7d,
             CAST(sum(com) OVER w AS DOUBLE) AS commission_7d
      FROM d WINDOW w AS (PARTITION BY partner_name, vertical ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT *, {_filled('revenue_7d', 'clicks_7d')} AS epc_7d, {_filled('revenue_7d - commission_7d', 'commission_7d')} AS roi_7d FROM t
"""
CHECK_CLICKS_EXCEED_IMPRESSIONS = _one_check("clicks_exceed_impressions", "CRITICAL", "clicks > impressions")
CHECK_NEGATIVE_MONEY = _one_check("negative_money", "CRITICAL", "revenue < 0 OR commission_paid < 0")
CHECK_MISSING_VALUES = f"""
WITH {_WAREHOUSE_FACT}
SELECT 'missing_values' AS "check", 'WARNING' AS severity,
  {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in ("date", "campaign_id", "device_type", "channel", "clicks", "impressions", "orders", "revenue", "commission_paid", "partner_name", "vertical", "campaign_name", "landing_page_variant"))} AS n
FROM fact
"""
CHECK_REVENUE_OUTLIERS = f"""
WITH {_WAREHOUSE_FACT},
pos AS (SELECT CAST(revenue AS DOUBLE) AS r FROM fact WHERE revenue > 0),
st AS (SELECT avg(r) AS m, stddev_samp(r) AS s FROM pos)
SELECT 'revenue_outliers' AS "check", 'INFO' AS severity,
       (SELECT count(*) FROM pos, st WHERE st.s > 0 AND abs(pos.r - st.m) / st.s > 3) AS n
"""
QUALITY_REPORT = f"WITH {_WAREHOUSE_FACT}, {_quality('fact')}"
CHECK_KEYS = """
SELECT 'duplicate_partner_ids' AS "check",
       (SELECT count(*) FROM (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n
UNION ALL SELECT 'duplicate_partner_names',
       (SELECT count(*) FROM (SELECT partner_name FROM partners WHERE partner_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_campaign_ids',
       (SELECT count(*) FROM (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'orphan_campaigns',
       (SELECT count(*) FROM campaigns c WHERE c.partner_id IS NULL OR c.partner_id NOT IN (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL))
UNION ALL SELECT 'orphan_traffic',
       (SELECT count(*) FROM traffic t WHERE t.campaign_id IS NULL OR t.campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL))
UNION ALL SELECT 'orphan_conversions',
       (SELECT count(*) FROM conversions c WHERE c.campaign_id IS NULL OR c.campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL))
"""
DEDUPE_TRAFFIC_LOADS = """
SELECT traffic_id, campaign_id, date, impressions, clicks, device_type, channel FROM traffic
QUALIFY row_number() OVER (PARTITION BY campaign_id, date, impressions, clicks, device_type, channel ORDER BY traffic_id) = 1
"""
DEDUPE_CONVERSION_LOADS = """
SELECT conversion_id, campaign_id, date, orders, revenue, commission_paid, new_customer_flag FROM conversions
QUALIFY row_number() OVER (PARTITION BY campaign_id, date, orders, revenue, commission_paid, new_customer_flag
                           ORDER BY conversion_id) = 1
"""
PERIOD_PARTNER_PERFORMANCE = f"WITH {_PERIOD_FACT}, {_partner_perf('pfact')} SELECT * FROM perf"
PERIOD_OVERALL_KPIS = f"WITH {_PERIOD_FACT}, {_overall('pfact')}"
PERIOD_VARIANT_PERFORMANCE = f"WITH {_PERIOD_FACT}, {_variant('pfact')}"
PERIOD_DAILY_TREND = f"WITH {_PERIOD_FACT} {_trend('pfact')}"
PERIOD_QUALITY_REPORT = f"WITH {_PERIOD_FACT}, {_quality('pfact')}"
CLICK_SHARE_PARTNER_PERFORMANCE = f"WITH csf AS ({BUILD_FACT_CLICK_SHARE}), {_partner_perf('csf')} SELECT * FROM perf"
EXECUTIVE_SUMMARY = f"""
WITH {_WAREHOUSE_FACT}, k AS ({_overall_kpis_select('fact')})
SELECT 'total_revenue' AS metric, {_money_text('revenue')} AS value FROM k
UNION ALL SELECT 'total_commission_paid', {_money_text('commission_paid')} FROM k
UNION ALL SELECT 'total_orders', CAST(orders AS VARCHAR) FROM k
UNION ALL SELECT 'aov', {_money_text('aov')} FROM k
UNION ALL SELECT 'roi', {_pct_text('roi', '{:.1f}')} FROM k
"""
PARTNER_SCORECARD = f"""
WITH {_WAREHOUSE_FACT}, {_partner_perf('fact')}
SELECT partner_name, vertical, impressions, clicks, orders, {_money_text('revenue')} AS revenue,
       {_money_text('commission_paid')} AS commission_paid, {_pct_text('ctr')} AS ctr,
       {_pct_text('conversion_rate')} AS conversion_rate, {_money_text('epc', False)} AS epc,
       {_money_text('aov', False)} AS aov, {_fixed_text('roi')} AS roi
FROM perf
"""
LOAD_WAREHOUSE = """
SELECT 'partners' AS "table", (SELECT count(*) FROM partners) AS n_rows
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns)
UNION ALL SELECT 'traffic', (SELECT count(*) FROM traffic)
UNION ALL SELECT 'conversions', (SELECT count(*) FROM conversions)
"""

_SPAN_DAYS = "SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)"
CAMPAIGN_CALENDAR = f"""
SELECT c.campaign_id, d.date, dayofweek(d.date) IN (0, 6) AS is_weekend,
       CASE WHEN dayofweek(d.date) IN (0, 6) THEN 1.2 ELSE 1.0 END AS weight
FROM campaigns c, ({_SPAN_DAYS}) d
"""
CAMPAIGN_FLIGHT_CALENDAR = f"""
SELECT c.campaign_id, d.date, dayofweek(d.date) IN (0, 6) AS is_weekend,
       CASE WHEN dayofweek(d.date) IN (0, 6) THEN 1.2 ELSE 1.0 END AS weight
FROM campaigns c JOIN ({_SPAN_DAYS}) d
  ON d.date >= c.start_date AND (c.end_date IS NULL OR d.date <= c.end_date)
WHERE c.end_date IS NULL OR c.end_date >= c.start_date
"""
SAMPLE_CAMPAIGN_DAYS = f"""
SELECT campaign_id, date FROM (SELECT c.campaign_id, d.date FROM campaigns c, ({_SPAN_DAYS}) d)
WHERE {_u('sample', 'campaign_id', "strftime(date, '%Y-%m-%d')")} >= 0.1
"""

# ------------------------------------------------------------ click-log jobs

DEDUPE_CLICK_LOG = "SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id) = 1"
CLICK_DATES = f"WITH {_CLEAN} SELECT click_id, CAST(event_time AS TIMESTAMP) AS event_time, date FROM clean"
VALIDATE_CLICK_LOG = f"""
WITH d AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id) = 1),
m AS (SELECT {_nz('"timestamp"')} AS ts, * FROM d)
SELECT 'repeated_click' AS rule, (SELECT count(*) FROM click_log) - (SELECT count(*) FROM d) AS n_rows
UNION ALL SELECT 'missing_timestamp', count(*) FILTER (WHERE ts IS NULL) FROM m
UNION ALL SELECT 'malformed_timestamp', count(*) FILTER (WHERE ts IS NOT NULL AND NOT {_valid_ts('ts')}) FROM m
UNION ALL SELECT 'missing_source', count(*) FILTER (WHERE utm_source IS NULL OR utm_source IN {_MISSING}) FROM m
UNION ALL SELECT 'missing_campaign', count(*) FILTER (WHERE utm_campaign IS NULL OR utm_campaign IN {_MISSING}) FROM m
UNION ALL SELECT 'missing_device', count(*) FILTER (WHERE device_type IS NULL OR device_type IN {_MISSING}) FROM m
UNION ALL SELECT 'missing_medium', count(*) FILTER (WHERE utm_medium IS NULL OR utm_medium IN {_MISSING}) FROM m
UNION ALL SELECT 'missing_price', count(*) FILTER (WHERE product_price IS NULL) FROM m
"""
QUARANTINE_CLICK_LOG = f"""
WITH d AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id) = 1)
SELECT *, 'malformed_timestamp' AS reason FROM d
WHERE {_nz('"timestamp"')} IS NOT NULL AND NOT {_valid_ts('"timestamp"')}
"""
BUILD_PARTNERS = f"WITH {_CLEAN}, {_PARTNERS} SELECT * FROM partners_d"
ASSIGN_VERTICALS = f"WITH {_CLEAN}, {_PARTNERS} SELECT partner_id, partner_name, {_VERTICAL} AS vertical FROM partners_d"
BUILD_CAMPAIGNS = f"""
WITH {_CLEAN}, {_PARTNERS}, {_CAMPAIGNS}
SELECT c.campaign_id, p.partner_id, c.campaign_name
FROM camps c LEFT JOIN partners_d p ON c.utm_source IS NOT DISTINCT FROM p.partner_name
"""
ASSIGN_VARIANTS = f"WITH {_CLEAN}, {_CAMPAIGNS} SELECT campaign_id, utm_source, campaign_name, {_VARIANT} AS landing_page_variant FROM camps"
ATTACH_CAMPAIGN_ID = f"""
WITH {_CLEAN}, {_CAMPAIGNS}
SELECT k.click_id, k.utm_source, k.utm_campaign, c.campaign_id
FROM clean k LEFT JOIN camps c ON k.utm_source = c.utm_source AND k.utm_campaign = c.campaign_name
"""
DAILY_TRAFFIC = f"WITH {_CLEAN}, {_CAMPAIGNS}, {_COUNTS}, {_TRAFFIC} SELECT campaign_id, date, device_type, channel, clicks FROM traffic_d"
ESTIMATE_IMPRESSIONS = f"WITH {_CLEAN}, {_CAMPAIGNS}, {_COUNTS}, {_TRAFFIC} SELECT * FROM traffic_d"
CONVERSION_PROPENSITY = f"WITH {_CLEAN}, {_SIM} SELECT click_id, product_price, cvr_prob FROM sim"
FLAG_CONVERSIONS = f"WITH {_CLEAN}, {_SIM} SELECT click_id, cvr_prob, is_converted FROM sim"
ATTRIBUTE_REVENUE = f"WITH {_CLEAN}, {_SIM} SELECT click_id, is_converted, revenue, commission FROM sim"
DAILY_CONVERSIONS = f"WITH {_CLEAN}, {_CAMPAIGNS}, {_SIM}, {_CONV_TOTALS}, {_CONVERSIONS} SELECT * FROM conversions_d"
APPROX_TOP_SOURCES = f"""
WITH {_CLEAN}, c AS (SELECT utm_source, count(*) AS clicks FROM clean WHERE utm_source IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, utm_source) AS INTEGER) AS rank, utm_source, clicks
FROM c ORDER BY clicks DESC, utm_source LIMIT 10
"""
INGEST_CLICK_LOG = f"""
WITH {_CLEAN}, {_INGESTED_WAREHOUSE},
quarantine AS ({QUARANTINE_CLICK_LOG})
SELECT 'partners' AS "table", (SELECT count(*) FROM p) AS n_rows
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM cp)
UNION ALL SELECT 'traffic', (SELECT count(*) FROM tr)
UNION ALL SELECT 'conversions', (SELECT count(*) FROM cv)
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM quarantine)
"""
CLICK_LOG_PARTNER_PERFORMANCE = f"WITH {_CLEAN}, {_INGESTED_WAREHOUSE}, {_fact('p', 'cp', 'tr', 'cv')}, {_partner_perf('fact')} SELECT * FROM perf"
CLICK_LOG_OVERALL_KPIS = f"WITH {_CLEAN}, {_INGESTED_WAREHOUSE}, {_fact('p', 'cp', 'tr', 'cv')}, {_overall('fact')}"
UPSERT_PARTNERS_FROM_CLICKS = f"""
WITH {_CLEAN},
fresh AS (SELECT utm_source AS partner_name, min(click_id) AS first_seen FROM clean
          WHERE utm_source IS NOT NULL AND utm_source NOT IN (SELECT partner_name FROM partners WHERE partner_name IS NOT NULL)
          GROUP BY 1)
SELECT partner_id, partner_name, vertical, tier FROM partners
UNION ALL
SELECT (SELECT coalesce(max(partner_id), 0) FROM partners) + row_number() OVER (ORDER BY first_seen),
       partner_name, {_VERTICAL}, CAST(NULL AS VARCHAR)
FROM fresh
"""
UPSERT_CAMPAIGNS_FROM_CLICKS = f"""
WITH {_CLEAN},
owner AS (SELECT partner_name AS utm_source, min(partner_id) AS partner_id FROM partners WHERE partner_name IS NOT NULL GROUP BY 1),
pairs AS (SELECT utm_source, utm_campaign AS campaign_name, min(click_id) AS first_seen FROM clean
          WHERE utm_source IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY ALL),
fresh AS (SELECT p.*, o.partner_id FROM pairs p JOIN owner o USING (utm_source)
          WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.partner_id = o.partner_id AND c.campaign_name = p.campaign_name))
SELECT campaign_id, partner_id, campaign_name, vertical, start_date, end_date, landing_page_variant FROM campaigns
UNION ALL
SELECT (SELECT coalesce(max(campaign_id), 0) FROM campaigns) + row_number() OVER (ORDER BY first_seen),
       partner_id, campaign_name, CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS DATE), {_VARIANT}
FROM fresh
"""

# Streaming jobs end in the same tables as their batch counterparts.
STREAM_CLICK_COUNTS = f"WITH {_CLEAN}, {_COUNTS} SELECT * FROM counts"
STREAM_DAILY_CONVERSIONS = f"WITH {_CLEAN}, {_SIM}, {_CONV_TOTALS} SELECT * FROM conv_totals"
STREAM_HOURLY_SOURCE_CLICKS = f"""
WITH {_CLEAN}
SELECT date_trunc('hour', event_time) AS window_start, utm_source, count(*) AS clicks
FROM clean WHERE event_time IS NOT NULL AND utm_source IS NOT NULL GROUP BY ALL
"""
STREAM_CLICK_QUARANTINE = f"""
WITH d AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id) = 1)
SELECT click_id, "timestamp", received_at, 'malformed_timestamp' AS reason FROM d
WHERE {_nz('"timestamp"')} IS NOT NULL AND NOT {_valid_ts('"timestamp"')}
"""

# ------------------------------------------------------------ CSV exports

# Read with a comma put in front of the line, so that every field follows one.
_FIELD_RE = r''',("(?:[^"]|"")*"|[^,"]*)'''
_LINE_RE = r'''(?:[^,"]*|"(?:[^"]|"")*")(?:,(?:[^,"]*|"(?:[^"]|"")*"))*'''


def _split(col: str) -> str:
    return (f"list_transform(regexp_extract_all(',' || {col}, '{_FIELD_RE}', 1), "
            "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")


def _bind(name: str, cast: str | None = None) -> str:
    pos = f"list_position(header, '{name}')"
    text = f"CASE WHEN {pos} IS NOT NULL AND {pos} > 0 THEN fields[{pos}] END"
    text = f"CASE WHEN ({text}) IN {_MISSING} THEN NULL ELSE ({text}) END"
    return f"TRY_CAST({text} AS {cast}) AS {name}" if cast else f"{text} AS {name}"


_EXPORT_LINES = f"""
hdr AS (SELECT file_name, {_split('line')} AS header FROM click_files WHERE line_no = 1),
body AS (SELECT l.file_name, l.line_no, l.line, h.header,
                CASE WHEN regexp_full_match(l.line, '{_LINE_RE}') THEN {_split('l.line')} END AS fields
         FROM click_files l LEFT JOIN hdr h USING (file_name)
         WHERE l.line_no > 1 AND l.line <> ''),
tagged AS (SELECT *, (fields IS NOT NULL AND header IS NOT NULL AND len(fields) = len(header)) AS ok FROM body),
rows AS (
  SELECT file_name, line_no, {_bind('click_id', 'BIGINT')}, {_bind('user_id')}, {_bind('session_id')},
         {_bind('timestamp')}, {_bind('product_asin')}, {_bind('product_price', 'DOUBLE')},
         {_bind('device_type')}, {_bind('utm_source')}, {_bind('utm_medium')}, {_bind('utm_campaign')}
  FROM tagged WHERE ok)
"""

READ_CLICK_FILES = f"WITH {_EXPORT_LINES} SELECT * FROM rows"

_EXPORT_CLEAN = f"""
{_EXPORT_LINES},
firsts AS (SELECT * FROM rows WHERE click_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY file_name, line_no) = 1
           UNION ALL SELECT * FROM rows WHERE click_id IS NULL),
norm AS (SELECT *, "timestamp" AS ts FROM firsts),
clean AS (SELECT *, {_TS_PARSED} AS event_time, CAST({_TS_PARSED} AS DATE) AS date
          FROM norm WHERE ts IS NULL OR {_valid_ts('ts')}),
bad AS (SELECT * FROM norm WHERE ts IS NOT NULL AND NOT {_valid_ts('ts')})
"""

INGEST_CLICK_FILES = f"""
WITH {_EXPORT_CLEAN}, {_INGESTED_WAREHOUSE}
SELECT 'partners' AS "table", (SELECT count(*) FROM p) AS n_rows
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM cp)
UNION ALL SELECT 'traffic', (SELECT count(*) FROM tr)
UNION ALL SELECT 'conversions', (SELECT count(*) FROM cv)
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM tagged WHERE NOT ok) + (SELECT count(*) FROM bad)
"""
INGEST_CLICK_FILES_PARTNER_PERFORMANCE = (
    f"WITH {_EXPORT_CLEAN}, {_INGESTED_WAREHOUSE}, {_fact('p', 'cp', 'tr', 'cv')}, {_partner_perf('fact')} SELECT * FROM perf"
)


_JOURNEYS = f"""
timed AS (SELECT *, coalesce(user_id, 'click ' || click_id) AS shopper FROM clean WHERE event_time IS NOT NULL),
prob AS (SELECT *, least(greatest(CASE WHEN product_price + 10 = 0 THEN 'inf'::DOUBLE ELSE 0.05 * 50 / (product_price + 10) END, 0.01), 0.15) AS p
         FROM timed),
sold AS (SELECT *, coalesce(product_price IS NOT NULL AND {_u('convert', 'click_id')} < p, false) AS sale FROM prob),
run AS (SELECT *, CASE WHEN sale THEN round(product_price, 6) ELSE 0 END AS revenue,
               coalesce(sum(sale::INT) OVER (PARTITION BY shopper ORDER BY event_time, click_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM sold),
whole AS (SELECT *, sum(revenue) OVER j AS paid, count(*) OVER j AS n, sum(sale::INT) OVER j AS ended,
                 row_number() OVER (PARTITION BY shopper, journey ORDER BY event_time, click_id) AS nth
          FROM run WINDOW j AS (PARTITION BY shopper, journey))
"""
JOURNEY_ATTRIBUTION = f"""
WITH {_CLEAN}, {_JOURNEYS}
SELECT utm_source, count(*) AS touches, sum(sale::INT)::BIGINT AS sales, sum(CASE WHEN nth = 1 THEN paid ELSE 0 END) AS first_touch_revenue,
       sum(revenue) AS last_touch_revenue, sum(paid / n) AS linear_revenue
FROM whole WHERE ended > 0 GROUP BY utm_source
"""

_ONCE = """
t AS (SELECT min(traffic_id) AS traffic_id, campaign_id, date, impressions, clicks, device_type, channel FROM traffic
      GROUP BY campaign_id, date, impressions, clicks, device_type, channel),
v AS (SELECT min(conversion_id) AS conversion_id, campaign_id, date, orders, revenue, commission_paid, new_customer_flag FROM conversions
      GROUP BY campaign_id, date, orders, revenue, commission_paid, new_customer_flag)
"""
VARIANT_SIGNIFICANCE = f"""
WITH {_ONCE},
units AS (
  SELECT p.vertical, k.landing_page_variant AS x, (SELECT sum(clicks) FROM t WHERE t.campaign_id = k.campaign_id) AS c,
         (SELECT coalesce(sum(orders), 0) FROM v WHERE v.campaign_id = k.campaign_id
          AND v.date IN (SELECT date FROM t WHERE t.campaign_id = k.campaign_id)) AS o
  FROM campaigns k JOIN partners p USING (partner_id) WHERE k.landing_page_variant IN ('A', 'B')),
placed AS (SELECT vertical AS g, false AS every, x, c, o FROM units WHERE c > 0 AND vertical IS NOT NULL
           UNION ALL SELECT NULL, true, x, c, o FROM units WHERE c > 0),
rates AS (SELECT every, g, x, count(*) AS n, sum(o) / sum(c) AS rate, sum(c) AS clicks FROM placed GROUP BY ALL),
spread AS (SELECT r.every, r.g, r.x, r.n, r.rate, r.clicks, sum((p.o - r.rate * p.c) ** 2) AS squares
           FROM rates r JOIN placed p ON p.x = r.x AND p.every = r.every AND p.g IS NOT DISTINCT FROM r.g GROUP BY ALL),
arms AS (SELECT *, CASE WHEN n > 1 THEN n / (n - 1) * squares / clicks ** 2 END AS var FROM spread),
named AS (SELECT DISTINCT g, every FROM placed UNION SELECT NULL, true),
both_arms AS (SELECT n.g, a.n AS na, b.n AS nb, a.rate AS ra, b.rate AS rb, sqrt(a.var + b.var) AS e
              FROM named n LEFT JOIN arms a ON a.x = 'A' AND a.every = n.every AND a.g IS NOT DISTINCT FROM n.g
              LEFT JOIN arms b ON b.x = 'B' AND b.every = n.every AND b.g IS NOT DISTINCT FROM n.g)
SELECT g AS vertical, coalesce(na, 0) AS campaigns_a, coalesce(nb, 0) AS campaigns_b, ra AS rate_a, rb AS rate_b, rb - ra AS difference,
       e AS std_error, rb - ra - 1.96 * e AS ci_low, rb - ra + 1.96 * e AS ci_high
FROM both_arms
"""

PARTNER_DAILY_ANOMALIES = f"""
WITH {_ONCE},
owned AS (SELECT campaign_id, partner_id FROM campaigns WHERE partner_id IN (SELECT partner_id FROM partners)),
clicked AS (SELECT partner_id, date, sum(clicks)::DOUBLE AS value FROM t JOIN owned USING (campaign_id) GROUP BY ALL),
earned AS (SELECT partner_id, date, sum(revenue) AS value FROM v JOIN owned USING (campaign_id) GROUP BY ALL),
calendar AS (SELECT partner_id, unnest(generate_series(min(date), (SELECT max(date) FROM traffic), INTERVAL 1 DAY))::DATE AS date
             FROM clicked GROUP BY partner_id),
days AS (SELECT partner_id, date, 'clicks' AS metric, coalesce(value, 0) AS value FROM calendar LEFT JOIN clicked USING (partner_id, date)
         UNION ALL SELECT partner_id, date, 'revenue', coalesce(value, 0) FROM calendar LEFT JOIN earned USING (partner_id, date)),
based AS (SELECT d.partner_id, d.date, d.metric, any_value(d.value) AS value, avg(b.value) AS mean, stddev_samp(b.value) AS sd
          FROM days d JOIN days b ON b.partner_id = d.partner_id AND b.metric = d.metric AND b.date < d.date AND b.date >= d.date - 28
          GROUP BY ALL HAVING count(*) = 28)
SELECT partner_id, date, metric, value, mean AS baseline_mean, (value - mean) / sd AS z
FROM based WHERE sd >= 0.000001 AND abs(value - mean) / sd > 3
"""

PARTNER_PAYOUT_STATEMENT = f"""
WITH {_ONCE}
SELECT date_trunc('month', v.date)::DATE AS month, p.partner_id, p.partner_name, sum(orders)::BIGINT AS orders,
       coalesce(sum(revenue) FILTER (revenue > 0), 0) AS sales, coalesce(sum(revenue) FILTER (revenue < 0), 0) AS refunds,
       coalesce(sum(commission_paid), 0) AS commission_paid, count(*) FILTER (commission_paid IS NULL) AS missing_commissions
FROM v LEFT JOIN campaigns k USING (campaign_id) LEFT JOIN partners p ON p.partner_id = k.partner_id
GROUP BY ALL
"""


RESOLVE_SOURCE_NAMES = f"""
WITH {_CLEAN},
s AS (SELECT utm_source, count(*) AS clicks FROM clean WHERE utm_source IS NOT NULL GROUP BY 1),
m AS (SELECT s.*, (SELECT min(partner_id) FROM partners WHERE partner_name = utm_source) AS same,
             (SELECT min(partner_id) FROM partners
              WHERE lower(trim(partner_name, E' \\t\\n\\r')) = lower(trim(utm_source, E' \\t\\n\\r'))) AS alike FROM s)
SELECT utm_source, CASE WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'spelling' ELSE 'unknown' END AS match,
       coalesce(same, alike) AS partner_id, clicks
FROM m
"""

SHOPPER_RETENTION = f"""
WITH {_CLEAN},
known AS (SELECT *, date_trunc('month', event_time)::DATE AS month FROM clean WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, utm_source, month AS cohort_month FROM known
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, click_id) = 1),
cohorts AS (SELECT cohort_month, utm_source, count(*) AS cohort_size,
                   unnest(range(0, 1 + datediff('month', cohort_month, (SELECT max(month) FROM known))))::INT AS month_number
            FROM firsts GROUP BY 1, 2)
SELECT c.cohort_month, c.utm_source, c.month_number, c.cohort_size,
       (SELECT count(DISTINCT k.user_id) FROM firsts f JOIN known k USING (user_id)
        WHERE f.cohort_month = c.cohort_month AND f.utm_source IS NOT DISTINCT FROM c.utm_source
          AND datediff('month', c.cohort_month, k.month) = c.month_number) AS active_shoppers
FROM cohorts c
"""

REVENUE_CHANGE_DRIVERS = f"""
WITH {_ONCE},
owned AS (SELECT campaign_id, partner_id FROM campaigns WHERE partner_id IN (SELECT partner_id FROM partners)),
m AS (SELECT partner_id, date_trunc('month', date)::DATE AS month, sum(k)::DOUBLE AS k, sum(o)::DOUBLE AS o, sum(r)::DOUBLE AS r
      FROM (SELECT campaign_id, date, clicks AS k, 0 AS o, 0 AS r FROM t UNION ALL SELECT campaign_id, date, 0, orders, revenue FROM v)
      JOIN owned USING (campaign_id) GROUP BY ALL),
p AS (SELECT coalesce(a.partner_id, b.partner_id) AS partner_id, coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month,
             coalesce(b.k, 0) AS k0, coalesce(b.o, 0) AS o0, coalesce(b.r, 0) AS r0, coalesce(a.k, 0) AS k1, coalesce(a.o, 0) AS o1, coalesce(a.r, 0) AS r1
      FROM m a FULL JOIN m b ON a.partner_id = b.partner_id AND a.month = (b.month + INTERVAL 1 MONTH)::DATE),
e AS (SELECT *, k0 <> 0 AND k1 <> 0 AND o0 <> 0 AND o1 <> 0 AS ok FROM p
      WHERE month > (SELECT date_trunc('month', min(date)) FROM traffic) AND month <= (SELECT max(date) FROM traffic))
SELECT month, partner_id, r0 AS previous_revenue, r1 AS revenue, CASE WHEN ok THEN (k1 - k0) * r0 / k0 END AS traffic_effect,
       CASE WHEN ok THEN (o1 / k1 - o0 / k0) * k1 * r0 / o0 END AS conversion_effect,
       CASE WHEN ok THEN (r1 / o1 - r0 / o0) * o1 END AS order_value_effect
FROM e
"""

FILTER_REPEAT_CLICKS = f"""
WITH RECURSIVE {_CLEAN},
known AS (SELECT utm_source, user_id, event_time, count(*) AS n FROM clean
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT utm_source, user_id, min(event_time) AS event_time FROM known GROUP BY ALL
  UNION ALL
  SELECT c.utm_source, c.user_id, min(k.event_time) FROM counted c
  JOIN known k ON k.user_id = c.user_id AND k.utm_source IS NOT DISTINCT FROM c.utm_source
              AND k.event_time >= c.event_time + INTERVAL 30 MINUTE
  GROUP BY ALL),
shoppers AS (
  SELECT utm_source, user_id, sum(n) AS clicks, sum(k) AS counted
  FROM (SELECT utm_source, user_id, n, 0 AS k FROM known UNION ALL SELECT utm_source, user_id, 0, 1 FROM counted) GROUP BY ALL
  UNION ALL
  SELECT utm_source, NULL, count(*), count(*) FROM clean WHERE user_id IS NULL OR event_time IS NULL GROUP BY ALL)
SELECT utm_source, sum(clicks)::BIGINT AS clicks, sum(counted)::BIGINT AS counted_clicks, sum(clicks - counted)::BIGINT AS repeat_clicks,
       count(*) FILTER (clicks > counted) AS repeat_shoppers
FROM shoppers GROUP BY 1
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL can state."""
    return {name.lower(): sql for name, sql in globals().items() if name.isupper() and not name.startswith("_")}
