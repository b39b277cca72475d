"""DuckDB SQL stating what the member KPI jobs return, over the same tables by name.

The SQL is a second, independent statement of each job's result: the tests run both and compare
the rows. Every constant is one complete query. The shared pieces are written once below: the
member sale lines of a date window and the ten segment measures.
"""

from __future__ import annotations

# marketing category of a product group, matched exactly; anything else (NULL too) is 'Others'
_CATEGORY = """CASE
    WHEN p.product_group IN ('Rainwear', 'Insulation', 'Fleece') THEN 'Jackets & Vests'
    WHEN p.product_group IN ('Footwear') THEN 'Footwear'
    WHEN p.product_group IN ('Active', 'Knits', 'Wovens', 'Baselayer', 'Socks', 'Clothing Accessories', 'Merino') THEN 'Outdoor Clothing'
    WHEN p.product_group IN ('Active Accessories', 'Camp & Picnic Accessories', 'Sleeping Bags & Mats', 'Travel Accessories', 'Tents', 'Lighting & Solar Power') THEN 'Activity Specific Gear'
    WHEN p.product_group IN ('Packs & Bags', 'Pack Accessories') THEN 'Bags'
    ELSE 'Others' END"""

# age bracket at sign-up; '' for an unknown age
_BRACKET = """CASE WHEN member_age IS NULL THEN ''
    WHEN member_age < 17 THEN '0-17' WHEN member_age < 25 THEN '18-24'
    WHEN member_age < 35 THEN '25-34' WHEN member_age < 40 THEN '35-39'
    WHEN member_age < 55 THEN '40-54' WHEN member_age < 65 THEN '55-64'
    ELSE '65+' END"""


_EXACT_MEMBER = "c.customer_type = 'Club Member'"
# the label compared ignoring case and trailing spaces
_COLLATED_MEMBER = "lower(rtrim(c.customer_type, ' ')) = 'club member'"


def _member_lines(
    start: str,
    end: str,
    anchor: str,
    period: str = "cal_month_start",
    member: str = _EXACT_MEMBER,
) -> str:
    """Non-voucher lines dated start..end passing the member test, with status against anchor
    (an SQL expression over the line's columns) and period_start = period."""
    return f"""raw AS (
    SELECT d.full_date, d.cal_month_start, d.fin_year, d.acc_week_of_year, d.week_start,
           co.sales_country, m.sales_channel, m.sales_location,
           f.dim_customer_key, c.customer_number, c.customer_type, f.sale_transaction,
           f.sale_amount_incl_gst, f.sale_amount_excl_gst, f.sale_qty, f.dim_product_key,
           f.dim_gift_voucher_key, c.date_of_birth, c.date_joined, p.product_group, p.item_group,
           f.etl_loaded_at,
           CAST(date_part('year', age(CAST(c.date_joined AS TIMESTAMP),
                                      CAST(c.date_of_birth AS TIMESTAMP))) AS INTEGER) AS member_age,
           {_CATEGORY} AS mkt_prod_category
    FROM fact_sales_trans f
    JOIN dim_date d ON f.dim_date_key = d.dim_date_key
    LEFT JOIN dim_customer c ON f.dim_customer_key = c.dim_customer_key
    LEFT JOIN dim_location l ON f.dim_location_key = l.dim_location_key
    LEFT JOIN location_channel_map m ON l.location_code = m.location_code
    LEFT JOIN dim_product p ON f.dim_product_key = p.dim_product_key
    LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
    WHERE f.dim_gift_voucher_key = -1
      AND d.full_date BETWEEN DATE '{start}' AND DATE '{end}'
      AND {member}
),
lines AS (
    SELECT *,
           CASE WHEN date_joined < {anchor} THEN 'Existing Members' ELSE 'New Members' END AS member_status,
           {period} AS period_start,
           {_BRACKET} AS age_bracket
    FROM raw
)"""


def _kpis(keys: list[str], source: str = "lines", corrected: bool = False) -> str:
    """The ten measures per keys over the CTE named source (no WITH keyword)."""
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in keys)
    if corrected:
        pen = "count(*) FILTER (WHERE ncat > 1)"
    else:
        pen = ("count(DISTINCT CASE WHEN ncat > 1 THEN customer_number END)"
               " + max(CASE WHEN ncat > 1 AND customer_number IS NOT NULL THEN 0 ELSE 1 END)")
    return f"""spend AS (
    SELECT {k},
           CAST(coalesce(sum(sale_amount_incl_gst), 0) AS DECIMAL(28, 4)) AS sum_sales_incl_gst,
           CAST(count(DISTINCT sale_transaction)
                + max(CASE WHEN sale_transaction IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sum_txns,
           CAST(count(DISTINCT customer_number)
                + max(CASE WHEN customer_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sum_shoppers,
           CAST(coalesce(sum(sale_qty), 0) AS BIGINT) AS sum_units_sold
    FROM {source} GROUP BY {k}
),
shoppers AS (
    SELECT {k}, customer_number, count(DISTINCT mkt_prod_category) AS ncat
    FROM {source} GROUP BY {k}, customer_number
),
cat AS (
    SELECT {k}, CAST({pen} AS BIGINT) AS category_shopped_1plus
    FROM shoppers GROUP BY {k}
),
kpis AS (
    SELECT {", ".join(f"s.{c}" for c in keys)},
           s.sum_sales_incl_gst, s.sum_txns, s.sum_shoppers, s.sum_units_sold,
           CAST(s.sum_sales_incl_gst AS DOUBLE) / s.sum_txns AS mean_txn_sale_amount,
           CAST(s.sum_sales_incl_gst AS DOUBLE) / s.sum_shoppers AS mean_member_rev,
           CAST(s.sum_txns AS DOUBLE) / s.sum_shoppers AS mean_visit_freq,
           CAST(s.sum_units_sold AS DOUBLE) / s.sum_txns AS mean_basket_size,
           c.category_shopped_1plus,
           CAST(c.category_shopped_1plus AS DOUBLE) / s.sum_shoppers AS pct_category_shopped_1plus
    FROM spend s JOIN cat c ON {on}
)"""


_SEGMENT = ["period_start", "sales_country", "member_status", "age_bracket"]
_SPEND = ("sum_sales_incl_gst, sum_txns, sum_shoppers, sum_units_sold, mean_txn_sale_amount, "
          "mean_member_rev, mean_visit_freq, mean_basket_size")
_JAN = _member_lines("2022-01-01", "2022-01-31", "DATE '2022-01-01'")

MEMBER_SPEND_LINES_SQL = f"""WITH {_JAN}
SELECT full_date, cal_month_start, fin_year, acc_week_of_year, week_start, sales_country,
       sales_channel, sales_location, dim_customer_key, customer_number, customer_type,
       sale_transaction, sale_amount_incl_gst, sale_amount_excl_gst, sale_qty, dim_product_key,
       dim_gift_voucher_key, date_of_birth, date_joined, product_group, item_group,
       member_status, member_age, period_start, age_bracket, mkt_prod_category
FROM lines"""

SPEND_PROFILE_SQL = f"""WITH {_JAN}, {_kpis(_SEGMENT)}
SELECT {", ".join(_SEGMENT)}, {_SPEND} FROM kpis"""

SHOPPER_CATEGORY_COUNTS_SQL = f"""WITH {_JAN}
SELECT {", ".join(_SEGMENT)}, customer_number,
       CAST(count(DISTINCT mkt_prod_category) AS BIGINT) AS sum_category_shopped
FROM lines GROUP BY ALL"""

CATEGORY_PROFILE_SQL = f"""WITH {_JAN}, {_kpis(_SEGMENT)}
SELECT {", ".join(_SEGMENT)}, category_shopped_1plus, pct_category_shopped_1plus FROM kpis"""

MONTHLY_KPI_CORRECTED_PENETRATION_SQL = f"""WITH {_JAN}, {_kpis(_SEGMENT, corrected=True)}
SELECT * FROM kpis"""

MONTH_TO_DATE_KPI_SQL = f"""WITH {_member_lines("2022-01-01", "2022-01-15", "DATE '2022-01-01'")},
{_kpis(_SEGMENT)}
SELECT * FROM kpis"""

KPI_BY_CHANNEL_SQL = f"""WITH {_JAN},
{_kpis(["period_start", "sales_country", "sales_channel", "member_status"])}
SELECT period_start, sales_country, sales_channel, member_status, sum_sales_incl_gst, sum_txns,
       sum_shoppers, sum_units_sold, mean_txn_sale_amount, mean_visit_freq, mean_basket_size
FROM kpis"""

KPI_BY_LOCATION_SQL = f"""WITH {_JAN}, {_kpis(["period_start", "sales_location", "sales_channel"])}
SELECT period_start, sales_location, sales_channel, sum_sales_incl_gst, sum_txns, sum_shoppers,
       mean_txn_sale_amount
FROM kpis"""

CATEGORY_SPEND_MIX_SQL = f"""WITH {_JAN}, {_kpis(_SEGMENT + ["mkt_prod_category"])}
SELECT {", ".join(_SEGMENT)}, mkt_prod_category, sum_sales_incl_gst, sum_units_sold, sum_txns,
       sum_shoppers,
       CASE WHEN sum(sum_sales_incl_gst) OVER seg = 0 THEN NULL
            ELSE CAST(sum_sales_incl_gst AS DOUBLE) / CAST(sum(sum_sales_incl_gst) OVER seg AS DOUBLE)
       END AS share_of_segment_sales
FROM kpis
WINDOW seg AS (PARTITION BY {", ".join(_SEGMENT)})"""

SHOPPER_CATEGORY_DISTRIBUTION_SQL = f"""WITH {_JAN},
counts AS (
    SELECT {", ".join(_SEGMENT)}, customer_number, count(DISTINCT mkt_prod_category) AS ncat
    FROM lines GROUP BY ALL
)
SELECT {", ".join(_SEGMENT)}, CAST(ncat AS BIGINT) AS categories_shopped,
       CAST(count(*) AS BIGINT) AS shoppers
FROM counts GROUP BY ALL"""

KPI_COUNTRY_TOTALS_SQL = f"""WITH {_JAN}, {_kpis(["period_start", "sales_country"])}
SELECT * FROM kpis"""

# a line of the multi-month runs belongs to the month its full_date falls in
_LINE_MONTH = "CAST(date_trunc('month', full_date) AS DATE)"
_MONTHS = _member_lines("2020-07-01", "2022-03-31", _LINE_MONTH, _LINE_MONTH)

KPI_HISTORY_BACKFILL_SQL = f"""WITH {_MONTHS},
{_kpis(_SEGMENT)}
SELECT * FROM kpis"""

MEMBER_MONTHLY_ACTIVITY_SQL = f"""WITH {_MONTHS}
SELECT period_start, customer_number,
       CAST(count(DISTINCT sale_transaction)
            + max(CASE WHEN sale_transaction IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS txns,
       CAST(coalesce(sum(sale_amount_incl_gst), 0) AS DECIMAL(28, 4)) AS sum_sales_incl_gst,
       CAST(coalesce(sum(sale_qty), 0) AS BIGINT) AS sum_units_sold,
       CAST(count(DISTINCT mkt_prod_category) AS BIGINT) AS categories,
       CAST(count(*) AS BIGINT) AS lines
FROM lines GROUP BY period_start, customer_number"""

_POOLED_KEYS = ["window_start", "sales_country", "member_status", "age_bracket"]
POOLED_WINDOW_KPI_SQL = f"""WITH {_member_lines("2021-05-01", "2021-07-31", "DATE '2021-05-01'")},
pooled AS (SELECT *, DATE '2021-05-01' AS window_start FROM lines),
{_kpis(_POOLED_KEYS, "pooled")}
SELECT * FROM kpis"""

CORE_SEGMENT_BASELINE_SQL = f"""WITH {_member_lines("2021-02-01", "2021-04-30", "DATE '2021-02-01'")},
core AS (SELECT * FROM lines WHERE age_bracket = '25-34'),
{_kpis(["sales_country"], "core")}
SELECT sales_country, sum_sales_incl_gst, sum_txns, sum_shoppers, mean_txn_sale_amount,
       mean_visit_freq, category_shopped_1plus, pct_category_shopped_1plus
FROM kpis"""

_WEEK_KEYS = ["week_start", "acc_week_of_year", "sales_country", "member_status", "age_bracket"]
WEEKLY_KPI_SQL = f"""WITH {_member_lines("2022-01-03", "2022-04-03", "DATE '1900-01-01'")},
calendar_weeks AS (
    SELECT week_start, max(acc_week_of_year) AS acc_week_of_year FROM dim_date
    WHERE week_start BETWEEN DATE '2022-01-03' AND DATE '2022-03-28' GROUP BY week_start
),
weeks AS (
    SELECT l.* REPLACE (w.week_start AS week_start, w.acc_week_of_year AS acc_week_of_year,
                        CASE WHEN l.date_joined < w.week_start THEN 'Existing Members'
                             ELSE 'New Members' END AS member_status)
    FROM lines l JOIN calendar_weeks w
      ON l.full_date BETWEEN w.week_start AND w.week_start + INTERVAL 6 DAY
),
{_kpis(_WEEK_KEYS, "weeks")}
SELECT * FROM kpis"""

_FY_KEYS = ["fin_year", "sales_country", "member_status", "age_bracket"]
FISCAL_YEAR_KPI_SQL = f"""WITH {_member_lines(
    "2020-08-01", "2022-07-31",
    "make_date(year(full_date) - CASE WHEN month(full_date) >= 8 THEN 0 ELSE 1 END, 8, 1)")},
years AS (
    SELECT * REPLACE (CAST(year(full_date) + CASE WHEN month(full_date) >= 8 THEN 1 ELSE 0 END
                           AS INTEGER) AS fin_year)
    FROM lines
),
{_kpis(_FY_KEYS, "years")}
SELECT * FROM kpis"""

ROLLING_QUARTER_KPI_SQL = f"""WITH {_member_lines("2020-07-01", "2022-03-31", "DATE '1900-01-01'")},
months AS (
    SELECT CAST(m AS DATE) AS month_start,
           CAST(m - INTERVAL 2 MONTH AS DATE) AS window_start,
           CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS window_end
    FROM generate_series(TIMESTAMP '2020-09-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH) t(m)
),
windowed AS (
    SELECT l.* REPLACE (
               CASE WHEN l.date_joined < w.window_start THEN 'Existing Members'
                    ELSE 'New Members' END AS member_status,
               w.month_start AS period_start)
    FROM lines l JOIN months w ON l.full_date BETWEEN w.window_start AND w.window_end
),
{_kpis(_SEGMENT, "windowed")}
SELECT * FROM kpis"""

MONTHLY_KPI_COLLATED_MATCH_SQL = f"""WITH {_member_lines(
    "2022-01-01", "2022-01-31", "DATE '2022-01-01'", member=_COLLATED_MEMBER)},
{_kpis(_SEGMENT)}
SELECT * FROM kpis"""

_FLOWS = _member_lines("2022-01-01", "2022-01-31", "DATE '2022-01-01'", member="TRUE")
KPI_LINE_RECONCILIATION_SQL = f"""WITH {_FLOWS}
SELECT 'fact' AS stage, CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(sale_amount_incl_gst), 0) AS DECIMAL(28, 4)) AS sales_incl_gst
FROM fact_sales_trans
UNION ALL
SELECT 'non_voucher', count(*), coalesce(sum(sale_amount_incl_gst), 0)
FROM fact_sales_trans WHERE dim_gift_voucher_key = -1
UNION ALL
SELECT 'in_window', count(*), coalesce(sum(sale_amount_incl_gst), 0) FROM raw
UNION ALL
SELECT 'member', count(*), coalesce(sum(sale_amount_incl_gst), 0)
FROM raw WHERE customer_type = 'Club Member'"""

KPI_MONTH_OVER_MONTH_SQL = f"""WITH {_MONTHS}, {_kpis(_SEGMENT)}
SELECT k.period_start, k.sales_country, k.member_status, k.age_bracket,
       k.sum_sales_incl_gst, p.sum_sales_incl_gst AS prev_sum_sales_incl_gst,
       CASE WHEN p.sum_sales_incl_gst = 0 THEN NULL
            ELSE CAST(k.sum_sales_incl_gst AS DOUBLE) / CAST(p.sum_sales_incl_gst AS DOUBLE) - 1
       END AS sales_change,
       k.sum_shoppers, p.sum_shoppers AS prev_sum_shoppers,
       k.mean_txn_sale_amount, p.mean_txn_sale_amount AS prev_mean_txn_sale_amount,
       k.pct_category_shopped_1plus, p.pct_category_shopped_1plus AS prev_pct_category_shopped_1plus
FROM kpis k
LEFT JOIN kpis p
  ON p.period_start = CAST(k.period_start - INTERVAL 1 MONTH AS DATE)
 AND p.sales_country IS NOT DISTINCT FROM k.sales_country
 AND p.member_status = k.member_status
 AND p.age_bracket = k.age_bracket"""


def _two_windows(first: tuple[str, str, str], second: tuple[str, str, str]) -> str:
    """Lines of two named windows (name, start, end), tagged with their window's name, and the
    measures per (window_name, sales_country, age_bracket)."""
    (a, a0, a1), (b, b0, b1) = first, second
    lo, hi = min(a0, b0), max(a1, b1)
    return f"""{_member_lines(lo, hi, "DATE '1900-01-01'")},
tagged AS (
    SELECT *, CASE WHEN full_date BETWEEN DATE '{a0}' AND DATE '{a1}' THEN '{a}'
                   WHEN full_date BETWEEN DATE '{b0}' AND DATE '{b1}' THEN '{b}' END AS window_name
    FROM lines
),
windowed AS (SELECT * FROM tagged WHERE window_name IS NOT NULL),
{_kpis(["window_name", "sales_country", "age_bracket"], "windowed")},
groups AS (SELECT DISTINCT sales_country, age_bracket FROM kpis),
{a} AS (SELECT * FROM kpis WHERE window_name = '{a}'),
{b} AS (SELECT * FROM kpis WHERE window_name = '{b}'),
sides AS (
    SELECT g.sales_country, g.age_bracket,
           {a}.sum_sales_incl_gst AS {a}_sum_sales_incl_gst,
           {b}.sum_sales_incl_gst AS {b}_sum_sales_incl_gst,
           {a}.mean_txn_sale_amount AS {a}_mean_txn_sale_amount,
           {b}.mean_txn_sale_amount AS {b}_mean_txn_sale_amount,
           {a}.mean_visit_freq AS {a}_mean_visit_freq,
           {b}.mean_visit_freq AS {b}_mean_visit_freq,
           {a}.pct_category_shopped_1plus AS {a}_pct_category_shopped_1plus,
           {b}.pct_category_shopped_1plus AS {b}_pct_category_shopped_1plus
    FROM groups g
    LEFT JOIN {a} ON {a}.sales_country IS NOT DISTINCT FROM g.sales_country
                 AND {a}.age_bracket = g.age_bracket
    LEFT JOIN {b} ON {b}.sales_country IS NOT DISTINCT FROM g.sales_country
                 AND {b}.age_bracket = g.age_bracket
)"""


PRE_POST_LAUNCH_COMPARISON_SQL = f"""WITH {_two_windows(
    ("pre", "2021-02-01", "2021-04-30"), ("post", "2021-05-01", "2021-07-31"))}
SELECT sales_country, age_bracket,
       pre_mean_txn_sale_amount, post_mean_txn_sale_amount,
       post_mean_txn_sale_amount - pre_mean_txn_sale_amount AS mean_txn_sale_amount_change,
       pre_mean_visit_freq, post_mean_visit_freq,
       post_mean_visit_freq - pre_mean_visit_freq AS mean_visit_freq_change,
       pre_pct_category_shopped_1plus, post_pct_category_shopped_1plus,
       post_pct_category_shopped_1plus - pre_pct_category_shopped_1plus
           AS pct_category_shopped_1plus_change
FROM sides"""

YEAR_ON_YEAR_KPI_SQL = f"""WITH {_two_windows(
    ("prior", "2020-05-01", "2020-07-31"), ("current", "2021-05-01", "2021-07-31"))}
SELECT sales_country, age_bracket, prior_sum_sales_incl_gst, current_sum_sales_incl_gst,
       CASE WHEN prior_sum_sales_incl_gst = 0 THEN NULL
            ELSE CAST(current_sum_sales_incl_gst AS DOUBLE)
                 / CAST(prior_sum_sales_incl_gst AS DOUBLE) - 1 END AS sales_growth,
       prior_mean_txn_sale_amount, current_mean_txn_sale_amount,
       prior_pct_category_shopped_1plus, current_pct_category_shopped_1plus
FROM sides"""

_HISTORY = ("period_start, sales_country, member_status, age_bracket, sum_sales_incl_gst, sum_txns, "
            "sum_shoppers, sum_units_sold, mean_txn_sale_amount, mean_member_rev, mean_visit_freq, "
            "mean_basket_size, category_shopped_1plus, pct_category_shopped_1plus")

KPI_HISTORY_REFRESH_SQL = f"""WITH {_JAN}, {_kpis(_SEGMENT)}
SELECT {_HISTORY} FROM kpi_history_store WHERE period_start < DATE '2022-01-01'
UNION ALL
SELECT {_HISTORY} FROM kpis"""

# lines loaded at or after the close of 2022-02-01 that are member lines of a month before
# January 2022 restate every month from the earliest such month through January 2022
LATE_SALES_RESTATEMENT_SQL = f"""WITH {_member_lines("1900-01-01", "2022-01-31", _LINE_MONTH, _LINE_MONTH)},
first_month AS (
    SELECT coalesce(min(period_start), DATE '2022-01-01') AS m0 FROM lines
    WHERE etl_loaded_at >= TIMESTAMP '2022-02-01 00:00:00' AND full_date < DATE '2022-01-01'
),
restated AS (SELECT l.* FROM lines l, first_month WHERE l.period_start >= first_month.m0),
{_kpis(_SEGMENT, "restated")}
SELECT {_HISTORY} FROM kpi_history_store, first_month WHERE period_start < first_month.m0
UNION ALL
SELECT {_HISTORY} FROM kpis"""

CATEGORY_CROSS_SHOPPING_SQL = f"""WITH {_MONTHS},
visits AS (
    SELECT DISTINCT period_start, coalesce('n' || customer_number, 'none') AS shopper, product_group
    FROM lines
),
singles AS (
    SELECT product_group, count(*) AS visitors FROM visits WHERE product_group IS NOT NULL GROUP BY 1
),
pairs AS (
    SELECT a.product_group AS group_a, b.product_group AS group_b, count(*) AS visitors
    FROM visits a JOIN visits b
      ON a.period_start = b.period_start AND a.shopper = b.shopper AND a.product_group < b.product_group
    GROUP BY 1, 2
),
everyone AS (SELECT count(*) AS n FROM (SELECT DISTINCT period_start, shopper FROM visits))
SELECT p.group_a, p.group_b, a.visitors AS visitors_a, b.visitors AS visitors_b,
       p.visitors AS visitors_both,
       CAST(p.visitors AS DOUBLE) * e.n / (CAST(a.visitors AS DOUBLE) * b.visitors) AS lift
FROM pairs p
JOIN singles a ON a.product_group = p.group_a
JOIN singles b ON b.product_group = p.group_b
CROSS JOIN everyone e"""

MEMBER_MOVEMENT_MONTHLY_SQL = f"""WITH {_MONTHS},
active AS (
    SELECT DISTINCT coalesce('n' || sales_country, '') AS place, sales_country,
           coalesce('n' || customer_number, '') AS shopper, period_start
    FROM lines
),
first_months AS (SELECT place, shopper, min(period_start) AS first_month FROM active GROUP BY 1, 2),
stays AS (
    SELECT a.period_start, a.sales_country, 1 AS active,
           CAST(a.period_start = f.first_month AS INTEGER) AS first_time,
           CAST(b.shopper IS NOT NULL AS INTEGER) AS retained, 0 AS lapsed
    FROM active a
    JOIN first_months f USING (place, shopper)
    LEFT JOIN active b ON b.place = a.place AND b.shopper = a.shopper
                      AND b.period_start = a.period_start - INTERVAL 1 MONTH
    UNION ALL
    SELECT CAST(a.period_start + INTERVAL 1 MONTH AS DATE), a.sales_country, 0, 0, 0, 1
    FROM active a
    LEFT JOIN active b ON b.place = a.place AND b.shopper = a.shopper
                      AND b.period_start = a.period_start + INTERVAL 1 MONTH
    WHERE b.shopper IS NULL AND a.period_start < DATE '2022-03-01'
)
SELECT period_start, sales_country, CAST(sum(active) AS BIGINT) AS active,
       CAST(sum(first_time) AS BIGINT) AS first_time, CAST(sum(retained) AS BIGINT) AS retained,
       CAST(sum(active) - sum(first_time) - sum(retained) AS BIGINT) AS returning,
       CAST(sum(lapsed) AS BIGINT) AS lapsed
FROM stays GROUP BY period_start, sales_country"""

MEMBER_COHORT_RETENTION_SQL = f"""WITH aged AS (
    SELECT *, CAST(date_part('year', age(CAST(date_joined AS TIMESTAMP),
                                         CAST(date_of_birth AS TIMESTAMP))) AS INTEGER) AS member_age
    FROM dim_customer
    WHERE customer_type = 'Club Member' AND date_joined BETWEEN DATE '2020-07-01' AND DATE '2022-03-31'
),
members AS (
    SELECT DISTINCT dim_customer_key, CAST(date_trunc('month', date_joined) AS DATE) AS join_month,
           {_BRACKET} AS age_bracket
    FROM aged
),
bought AS (
    SELECT DISTINCT f.dim_customer_key, CAST(date_trunc('month', d.full_date) AS DATE) AS month
    FROM fact_sales_trans f JOIN dim_date d USING (dim_date_key)
    WHERE f.dim_gift_voucher_key = -1
),
followed AS (
    SELECT m.*, CAST(n AS INTEGER) AS months_since_join
    FROM members m, generate_series(0, 20) s(n)
    WHERE join_month + to_months(CAST(n AS INTEGER)) <= DATE '2022-03-01'
)
SELECT f.join_month, f.age_bracket, f.months_since_join, count(*) AS members,
       count(b.month) AS active_members, CAST(count(b.month) AS DOUBLE) / count(*) AS retention
FROM followed f
LEFT JOIN bought b ON b.dim_customer_key = f.dim_customer_key
                  AND b.month = f.join_month + to_months(f.months_since_join)
GROUP BY f.join_month, f.age_bracket, f.months_since_join"""

LAUNCH_CHANGE_SIGNIFICANCE_SQL = f"""WITH {_member_lines("2021-02-01", "2021-07-31", "DATE '1900-01-01'")},
shoppers AS (
    SELECT sales_country, age_bracket, customer_number, full_date >= DATE '2021-05-01' AS after_launch,
           CAST(coalesce(sum(sale_amount_incl_gst), 0) AS DOUBLE) AS s,
           count(DISTINCT sale_transaction) + max(CAST(sale_transaction IS NULL AS INTEGER)) AS t
    FROM lines GROUP BY ALL
),
sides AS (
    SELECT sales_country, age_bracket, after_launch, sum(s) / sum(t) AS ratio, sum(t) AS txns,
           count(*) AS shoppers
    FROM shoppers GROUP BY ALL
),
pulls AS (
    SELECT p.sales_country, p.age_bracket, p.customer_number,
           sum((CASE WHEN p.after_launch THEN 1 ELSE -1 END) * (p.s - w.ratio * p.t) / w.txns) AS d
    FROM shoppers p
    JOIN sides w ON w.sales_country IS NOT DISTINCT FROM p.sales_country
                AND w.age_bracket = p.age_bracket AND w.after_launch = p.after_launch
    GROUP BY ALL
),
spread AS (
    SELECT sales_country, age_bracket, count(*) AS shoppers, sum(d * d) AS squares
    FROM pulls GROUP BY ALL
),
errors AS (
    SELECT a.sales_country, a.age_bracket, x.shoppers, a.ratio AS pre_value, b.ratio AS post_value,
           b.ratio - a.ratio AS change,
           CASE WHEN a.shoppers > 1 AND b.shoppers > 1
                THEN sqrt(CAST(x.shoppers AS DOUBLE) / (x.shoppers - 1) * x.squares) END AS standard_error
    FROM sides a
    JOIN sides b ON b.sales_country IS NOT DISTINCT FROM a.sales_country AND b.age_bracket = a.age_bracket
    JOIN spread x ON x.sales_country IS NOT DISTINCT FROM a.sales_country AND x.age_bracket = a.age_bracket
    WHERE NOT a.after_launch AND b.after_launch
)
SELECT *, abs(change) > 1.96 * standard_error AS significant FROM errors"""


# three refreshes in a row: each keeps the months before its own, so months without a calendar
# month (NULL) stay only from the last run
MONTH_END_RUNS_SQL = f"""WITH {_member_lines("2022-01-01", "2022-03-31", _LINE_MONTH)},
kept AS (SELECT * FROM lines WHERE cal_month_start IS NOT NULL OR full_date >= DATE '2022-03-01'),
{_kpis(_SEGMENT, "kept")}
SELECT {_HISTORY} FROM kpi_history_store WHERE period_start < DATE '2022-01-01'
UNION ALL
SELECT {_HISTORY} FROM kpis"""
