"""Reference SQL (DuckDB dialect) for the offer jobs, used as test oracles.

Each statement reads the raw ``offers`` (and ``cohort_domains``) views and
rebuilds the clean offer table on its own, with ``SELECT DISTINCT`` instead of
a keyed de-duplication, so that the Spark plan and the SQL share no code.
"""

CLEAN_OFFERS_CTE = """
WITH dedup AS (SELECT DISTINCT * FROM offers),
o AS (
  SELECT offer_id, start_date, start_ts, stock, remaining, amount, quantity, origin, shipping,
         category, vertical, domain_id,
         (epoch_us(finish_ts) - epoch_us(start_ts)) / 3600000000.0 AS duration_h,
         hour(start_ts) AS start_hour,
         isodow(start_ts) - 1 AS weekday,
         stock - remaining AS units,
         CASE WHEN stock <> 0 THEN (stock - remaining)::DOUBLE / stock END AS sell_through,
         coalesce(quantity > 0, false) AS has_sales,
         remaining <= 0 AS is_sold_out,
         remaining < 0 AS has_oversell,
         CASE WHEN quantity > 0 THEN amount / quantity END AS avg_ticket,
         CASE WHEN finish_ts > start_ts
              THEN amount / ((epoch_us(finish_ts) - epoch_us(start_ts)) / 3600000000.0) END AS gmv_per_hour,
         coalesce(shipping = 'free_shipping', false) AS free_shipping
  FROM dedup
  WHERE start_ts IS NOT NULL AND finish_ts IS NOT NULL AND finish_ts >= start_ts AND stock >= 0
)
"""

OFFERS_INGEST_SQL = CLEAN_OFFERS_CTE + "SELECT * FROM o"

OFFER_BUCKETS_SQL = CLEAN_OFFERS_CTE + """
SELECT offer_id,
  CASE WHEN stock > 0 AND stock <= 5 THEN '1-5' WHEN stock > 5 AND stock <= 10 THEN '6-10'
       WHEN stock > 10 AND stock <= 15 THEN '11-15' WHEN stock > 15 AND stock <= 20 THEN '16-20'
       WHEN stock > 20 AND stock <= 30 THEN '21-30' WHEN stock > 30 AND stock <= 50 THEN '31-50'
       WHEN stock > 50 AND stock <= 100 THEN '51-100' WHEN stock > 100 THEN '100+' END AS stock_bucket,
  CASE WHEN stock > 0 AND stock <= 5 THEN 1 WHEN stock > 5 AND stock <= 10 THEN 2
       WHEN stock > 10 AND stock <= 15 THEN 3 WHEN stock > 15 AND stock <= 20 THEN 4
       WHEN stock > 20 AND stock <= 30 THEN 5 WHEN stock > 30 AND stock <= 50 THEN 6
       WHEN stock > 50 AND stock <= 100 THEN 7 WHEN stock > 100 THEN 8 END AS stock_ord,
  CASE WHEN duration_h > 0 AND duration_h <= 2 THEN '0-2h' WHEN duration_h > 2 AND duration_h <= 4 THEN '2-4h'
       WHEN duration_h > 4 AND duration_h <= 6 THEN '4-6h' WHEN duration_h > 6 AND duration_h <= 8 THEN '6-8h'
       WHEN duration_h > 8 AND duration_h <= 12 THEN '8-12h' WHEN duration_h > 12 AND duration_h <= 24 THEN '12-24h'
       WHEN duration_h > 24 THEN '24h+' END AS duration_bucket,
  CASE WHEN duration_h > 0 AND duration_h <= 2 THEN 1 WHEN duration_h > 2 AND duration_h <= 4 THEN 2
       WHEN duration_h > 4 AND duration_h <= 6 THEN 3 WHEN duration_h > 6 AND duration_h <= 8 THEN 4
       WHEN duration_h > 8 AND duration_h <= 12 THEN 5 WHEN duration_h > 12 AND duration_h <= 24 THEN 6
       WHEN duration_h > 24 THEN 7 END AS duration_ord,
  CASE WHEN sell_through >= 0 AND sell_through <= 0.01 THEN '0-1%' WHEN sell_through > 0.01 AND sell_through <= 0.25 THEN '1-25%'
       WHEN sell_through > 0.25 AND sell_through <= 0.5 THEN '25-50%' WHEN sell_through > 0.5 AND sell_through <= 0.75 THEN '50-75%'
       WHEN sell_through > 0.75 AND sell_through <= 0.99 THEN '75-99%' WHEN sell_through > 0.99 AND sell_through <= 1 THEN '99-100%'
       WHEN sell_through > 1 THEN '100%+' END AS str_bucket,
  CASE WHEN sell_through >= 0 AND sell_through <= 0.01 THEN 1 WHEN sell_through > 0.01 AND sell_through <= 0.25 THEN 2
       WHEN sell_through > 0.25 AND sell_through <= 0.5 THEN 3 WHEN sell_through > 0.5 AND sell_through <= 0.75 THEN 4
       WHEN sell_through > 0.75 AND sell_through <= 0.99 THEN 5 WHEN sell_through > 0.99 AND sell_through <= 1 THEN 6
       WHEN sell_through > 1 THEN 7 END AS str_ord
FROM o
"""

SUCCESS_RATES_SQL = CLEAN_OFFERS_CTE + """
SELECT total, sold, total - sold AS zombies, sold_out, oversold,
       100.0 * sold / NULLIF(total, 0) AS sold_pct, 100.0 * (total - sold) / NULLIF(total, 0) AS zombie_pct,
       100.0 * sold_out / NULLIF(total, 0) AS sold_out_pct, 100.0 * oversold / NULLIF(total, 0) AS oversold_pct
FROM (SELECT count(*) AS total, count_if(has_sales) AS sold, count_if(is_sold_out) AS sold_out,
             count_if(has_oversell) AS oversold FROM o)
"""

OUTCOME_MIX_SQL = CLEAN_OFFERS_CTE + """
SELECT sold, sold - sold_out AS partial, sold_out - oversold AS exact, oversold,
       100.0 * (sold - sold_out) / NULLIF(sold, 0) AS partial_pct,
       100.0 * (sold_out - oversold) / NULLIF(sold, 0) AS exact_pct,
       100.0 * oversold / NULLIF(sold, 0) AS oversold_pct
FROM (SELECT count_if(has_sales) AS sold, count_if(is_sold_out) AS sold_out, count_if(has_oversell) AS oversold FROM o)
"""

HOURLY_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
SELECT start_hour, count(*) AS n, count_if(has_sales) AS n_sold, avg(has_sales::INT) AS conv,
       avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv, avg(sell_through) AS str,
       coalesce(sum(amount), 0) / NULLIF(count_if(has_sales), 0) AS gmv_per_sold
FROM o WHERE start_hour IS NOT NULL GROUP BY start_hour
"""

WEEKDAY_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
, d AS (SELECT range::INT AS weekday,
               ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][range + 1] AS day_name
        FROM range(7)),
a AS (SELECT weekday, count(*) AS n, count_if(has_sales) AS n_sold, avg(has_sales::INT) AS conv,
             avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv, avg(sell_through) AS str
      FROM o GROUP BY weekday)
SELECT d.weekday, d.day_name, coalesce(a.n, 0) AS n, a.n_sold, a.conv, a.sellout, a.gmv, a.str
FROM d LEFT JOIN a ON a.weekday = d.weekday
"""

DURATION_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
, b AS (SELECT *,
  CASE WHEN duration_h > 0 AND duration_h <= 2 THEN 1 WHEN duration_h > 2 AND duration_h <= 4 THEN 2
       WHEN duration_h > 4 AND duration_h <= 6 THEN 3 WHEN duration_h > 6 AND duration_h <= 8 THEN 4
       WHEN duration_h > 8 AND duration_h <= 12 THEN 5 WHEN duration_h > 12 AND duration_h <= 24 THEN 6
       WHEN duration_h > 24 THEN 7 END AS duration_ord FROM o)
SELECT ['0-2h','2-4h','4-6h','6-8h','8-12h','12-24h','24h+'][duration_ord] AS duration_bucket, duration_ord,
       count(*) AS n, avg(has_sales::INT) AS conv, avg(is_sold_out::INT) AS sellout, avg(sell_through) AS str,
       avg(gmv_per_hour) AS gph
FROM b WHERE duration_ord IS NOT NULL GROUP BY duration_ord
"""

DATE_TRENDS_SQL = CLEAN_OFFERS_CTE + """
SELECT start_date, count(start_ts) AS n, avg(has_sales::INT) AS conv, coalesce(sum(amount), 0) AS gmv,
       avg(is_sold_out::INT) AS sellout
FROM o WHERE start_date IS NOT NULL GROUP BY start_date
"""

DAY_HOUR_CONVERSION_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT weekday, start_hour, count(*) AS n, avg(has_sales::INT) AS conv FROM o GROUP BY weekday, start_hour)
SELECT c.weekday, c.start_hour, c.n, c.conv, dm.day_mean, hm.hour_mean
FROM c JOIN (SELECT weekday, avg(conv) AS day_mean FROM c GROUP BY weekday) dm USING (weekday)
       JOIN (SELECT start_hour, avg(conv) AS hour_mean FROM c GROUP BY start_hour) hm USING (start_hour)
"""

OPPORTUNITY_SCORE_SQL = CLEAN_OFFERS_CTE + """
, h AS (SELECT start_hour, count(*) AS n, avg(has_sales::INT) AS conv FROM o GROUP BY start_hour),
m AS (SELECT min(conv) AS cmin, max(conv) AS cmax, min(n) AS nmin, max(n) AS nmax FROM h),
s AS (SELECT h.*, CASE WHEN cmax > cmin THEN (conv - cmin) / (cmax - cmin) ELSE 0.0 END AS conv_norm,
             CASE WHEN nmax > nmin THEN (n - nmin)::DOUBLE / (nmax - nmin) ELSE 0.0 END AS n_norm
      FROM h, m)
SELECT start_hour, n, conv, conv_norm, n_norm, 0.5 * conv_norm + 0.5 * n_norm AS score,
       row_number() OVER (ORDER BY 0.5 * conv_norm + 0.5 * n_norm DESC, start_hour) AS rank
FROM s
"""

_GROUP_MEASURES = """count(*) AS n, count_if(has_sales) AS n_sold, avg(has_sales::INT) AS conv,
       avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv, avg(sell_through) AS str,
       avg(avg_ticket) AS ticket, coalesce(sum(amount), 0) / NULLIF(count_if(has_sales), 0) AS gmv_per_sold"""

VERTICAL_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + f"""
SELECT vertical, {_GROUP_MEASURES} FROM o WHERE vertical IS NOT NULL GROUP BY vertical
"""

CATEGORY_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + f"""
SELECT category, {_GROUP_MEASURES} FROM o WHERE category IS NOT NULL GROUP BY category
"""

TOP_CATEGORIES_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT category, count(*) AS n, avg(has_sales::INT) AS conv, avg(is_sold_out::INT) AS sellout,
               coalesce(sum(amount), 0) AS gmv, avg(sell_through) AS str, coalesce(sum(quantity), 0) AS units_sold
        FROM o WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT sum(amount) AS total FROM o)
SELECT category, n, conv, sellout, gmv, str, units_sold, gmv / NULLIF(total, 0) AS gmv_share,
       coalesce(conv >= 0.5, false) AS high_conv
FROM c, t ORDER BY gmv DESC, category LIMIT 10
"""

GMV_PARETO_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT category, coalesce(sum(amount), 0) AS gmv FROM o WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT row_number() OVER (ORDER BY gmv DESC, category) AS pos,
             sum(gmv) OVER (ORDER BY gmv DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / NULLIF(sum(gmv) OVER (), 0) AS cum_share FROM c),
a AS (SELECT count(*) AS categories, count_if(cum_share < 0.8) AS b80, count_if(cum_share < 0.9) AS b90,
             max(pos) AS maxpos FROM r)
SELECT categories, least(b80 + 1, categories) AS n80, least(b90 + 1, categories) AS n90,
       100.0 * least(b80 + 1, categories) / NULLIF(categories, 0) AS n80_pct,
       100.0 * least(b90 + 1, categories) / NULLIF(categories, 0) AS n90_pct,
       (SELECT cum_share FROM r WHERE pos = least(10, a.maxpos)) AS top10_share
FROM a
"""

PROBLEM_CATEGORIES_SQL = CLEAN_OFFERS_CTE + """
SELECT * FROM (
  SELECT category, count(*) AS n, count_if(has_sales) AS n_sold, avg(has_sales::INT) AS conv,
         coalesce(sum(stock), 0) AS total_stock
  FROM o WHERE category IS NOT NULL GROUP BY category)
WHERE n >= 50 AND conv < 0.3
"""

CATEGORY_QUADRANTS_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT category, avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv,
               avg(amount) AS gmv_avg, avg(has_sales::INT) AS conv
        FROM o WHERE category IS NOT NULL GROUP BY category),
m AS (SELECT quantile_cont(sellout, 0.5) AS ms, quantile_cont(gmv, 0.5) AS mg FROM c)
SELECT category, sellout, gmv, gmv_avg, conv,
       CASE WHEN sellout >= ms AND gmv >= mg THEN 'star' WHEN gmv >= mg THEN 'cash_cow'
            WHEN sellout >= ms THEN 'question' ELSE 'dog' END AS quadrant
FROM c, m
"""

TICKET_BY_VERTICAL_SQL = CLEAN_OFFERS_CTE + """
SELECT vertical,
       avg(avg_ticket) FILTER (WHERE has_sales) AS ticket_mean,
       quantile_cont(avg_ticket, 0.5) FILTER (WHERE has_sales AND avg_ticket IS NOT NULL) AS ticket_median,
       stddev_samp(avg_ticket) FILTER (WHERE has_sales) AS ticket_std,
       count(avg_ticket) FILTER (WHERE has_sales) AS ticket_count,
       count_if(NOT has_sales) AS zombies
FROM o WHERE vertical IS NOT NULL GROUP BY vertical
"""

TICKET_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
, b AS (SELECT *, CASE WHEN avg_ticket > 0 AND avg_ticket <= 2 THEN '0-2' WHEN avg_ticket > 2 AND avg_ticket <= 5 THEN '2-5'
                       WHEN avg_ticket > 5 AND avg_ticket <= 10 THEN '5-10' WHEN avg_ticket > 10 AND avg_ticket <= 20 THEN '10-20'
                       WHEN avg_ticket > 20 AND avg_ticket <= 50 THEN '20-50' WHEN avg_ticket > 50 AND avg_ticket <= 100 THEN '50-100'
                       WHEN avg_ticket > 100 THEN '100+' END AS ticket_bucket
        FROM o WHERE has_sales AND avg_ticket IS NOT NULL)
SELECT ticket_bucket, count(*) AS n, avg(is_sold_out::INT) AS sellout, avg(sell_through) AS str,
       avg(gmv_per_hour) AS gph, coalesce(sum(amount), 0) AS gmv
FROM b WHERE ticket_bucket IS NOT NULL GROUP BY ticket_bucket
"""

SHIPPING_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
, s AS (SELECT * FROM (VALUES (true), (false)) t(free_shipping)),
a AS (SELECT free_shipping, count(*) AS n, avg(has_sales::INT) AS conv, avg(is_sold_out::INT) AS sellout,
             coalesce(sum(amount), 0) AS gmv, avg(amount) AS gmv_avg, avg(sell_through) AS str,
             avg(avg_ticket) AS ticket FROM o GROUP BY free_shipping),
r AS (SELECT s.free_shipping, coalesce(a.n, 0) AS n, a.conv, a.sellout, a.gmv, a.gmv_avg, a.str, a.ticket
      FROM s LEFT JOIN a USING (free_shipping))
SELECT r.*,
       100.0 * ((SELECT conv FROM r WHERE free_shipping) - (SELECT conv FROM r WHERE NOT free_shipping)) AS conv_gap_pp,
       100.0 * ((SELECT sellout FROM r WHERE free_shipping) - (SELECT sellout FROM r WHERE NOT free_shipping)) AS sellout_gap_pp
FROM r
"""

SHIPPING_GAP_BY_VERTICAL_SQL = CLEAN_OFFERS_CTE + """
SELECT vertical, conv_free, conv_paid, 100.0 * (conv_free - conv_paid) AS gap_pp, 100.0 * (conv_free - conv_paid) > 0 AS better
FROM (SELECT vertical, avg(has_sales::INT) FILTER (WHERE free_shipping) AS conv_free,
             avg(has_sales::INT) FILTER (WHERE NOT free_shipping) AS conv_paid
      FROM o WHERE vertical IS NOT NULL GROUP BY vertical)
WHERE conv_free IS NOT NULL AND conv_paid IS NOT NULL
"""

SHIPPING_GAP_BY_CATEGORY_SQL = CLEAN_OFFERS_CTE + """
SELECT category, n_free, conv_free, n_paid, conv_paid, conv_free - conv_paid AS gap
FROM (SELECT category, count_if(free_shipping) AS n_free, avg(has_sales::INT) FILTER (WHERE free_shipping) AS conv_free,
             count_if(NOT free_shipping) AS n_paid, avg(has_sales::INT) FILTER (WHERE NOT free_shipping) AS conv_paid
      FROM o WHERE category IS NOT NULL GROUP BY category)
WHERE n_free >= 20 AND n_paid >= 20
"""

LOW_TICKET_SUBSIDY_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT quantile_cont(avg_ticket, 0.25) AS cutoff FROM o WHERE has_sales AND avg_ticket IS NOT NULL)
SELECT cutoff, count_if(has_sales AND free_shipping AND avg_ticket <= cutoff) AS n,
       coalesce(sum(amount) FILTER (WHERE has_sales AND free_shipping AND avg_ticket <= cutoff), 0) AS gmv,
       100.0 * count_if(has_sales AND free_shipping AND avg_ticket <= cutoff) / NULLIF(count_if(has_sales), 0) AS pct_of_sold
FROM o, c GROUP BY cutoff
"""

_STOCK_ORD = """CASE WHEN stock > 0 AND stock <= 5 THEN 1 WHEN stock > 5 AND stock <= 10 THEN 2
       WHEN stock > 10 AND stock <= 15 THEN 3 WHEN stock > 15 AND stock <= 20 THEN 4
       WHEN stock > 20 AND stock <= 30 THEN 5 WHEN stock > 30 AND stock <= 50 THEN 6
       WHEN stock > 50 AND stock <= 100 THEN 7 WHEN stock > 100 THEN 8 END"""
_STOCK_LABELS = "['1-5','6-10','11-15','16-20','21-30','31-50','51-100','100+']"

STOCK_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + f"""
, b AS (SELECT *, {_STOCK_ORD} AS stock_ord FROM o)
SELECT {_STOCK_LABELS}[stock_ord] AS stock_bucket, stock_ord, count(*) AS n, avg(has_sales::INT) AS conv,
       avg(is_sold_out::INT) AS sellout, avg(sell_through) AS str, avg(has_oversell::INT) AS oversell,
       coalesce(sum(amount), 0) AS gmv, avg(amount / stock) AS gmv_per_unit
FROM b WHERE stock_ord IS NOT NULL GROUP BY stock_ord
"""

OVERSELL_RISK_SQL = CLEAN_OFFERS_CTE + """
, t AS (SELECT count(*) AS total FROM o),
ov AS (SELECT *, -remaining AS excess FROM o WHERE has_oversell),
allrow AS (SELECT 'all' AS scope, NULL::VARCHAR AS category, count(*) AS n, coalesce(sum(excess), 0) AS excess_units,
                  coalesce(sum(amount), 0) AS gmv, avg(avg_ticket) AS ticket FROM ov),
cat AS (SELECT 'category' AS scope, category, count(*) AS n, coalesce(sum(excess), 0) AS excess_units,
               coalesce(sum(amount), 0) AS gmv, avg(avg_ticket) AS ticket
        FROM ov WHERE category IS NOT NULL GROUP BY category ORDER BY excess_units DESC, category LIMIT 10),
u AS (SELECT * FROM allrow UNION ALL SELECT * FROM cat)
SELECT scope, category, n, 100.0 * n / NULLIF(total, 0) AS pct, excess_units::BIGINT AS excess_units, gmv, ticket
FROM u, t
"""

STOCK_EFFICIENCY_SQL = CLEAN_OFFERS_CTE + f"""
, b AS (SELECT *, {_STOCK_ORD} AS stock_ord FROM o WHERE has_sales)
SELECT {_STOCK_LABELS}[stock_ord] AS stock_bucket, count(*) AS n,
       sum(amount) / NULLIF(sum(stock), 0) AS gmv_per_stock,
       sum(amount) / NULLIF(sum(quantity), 0) AS gmv_per_unit_sold,
       sum(quantity) / NULLIF(sum(stock), 0) AS units_per_stock
FROM b WHERE stock_ord IS NOT NULL GROUP BY stock_ord
"""

ORIGIN_PERFORMANCE_SQL = CLEAN_OFFERS_CTE + """
SELECT coalesce(origin, 'NULL') AS origin, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM o) AS share_pct,
       avg(has_sales::INT) AS conv, avg(is_sold_out::INT) AS sellout, avg(has_oversell::INT) AS oversell,
       coalesce(sum(amount), 0) AS gmv, avg(amount) AS gmv_avg, avg(sell_through) AS str
FROM o GROUP BY coalesce(origin, 'NULL')
"""

ZOMBIES_BY_CATEGORY_SQL = CLEAN_OFFERS_CTE + """
SELECT category, count_if(NOT has_sales) AS zombies, count(*) AS n,
       coalesce(sum(stock) FILTER (WHERE NOT has_sales), 0) AS zombie_stock,
       count_if(NOT has_sales)::DOUBLE / count(*) AS zombie_rate
FROM o WHERE category IS NOT NULL GROUP BY category
"""

ZOMBIES_BY_HOUR_SQL = CLEAN_OFFERS_CTE + """
SELECT start_hour, count_if(NOT has_sales) AS zombies, count(*) AS n,
       count_if(NOT has_sales)::DOUBLE / count(*) AS zombie_rate
FROM o WHERE start_hour IS NOT NULL GROUP BY start_hour
"""

LOST_GMV_SQL = CLEAN_OFFERS_CTE + """
, t AS (SELECT category, avg(avg_ticket) AS mean_ticket FROM o WHERE has_sales GROUP BY category),
z AS (SELECT o.category, o.stock, t.mean_ticket FROM o LEFT JOIN t ON o.category = t.category WHERE NOT o.has_sales),
c AS (SELECT category, count(*) AS zombies, any_value(mean_ticket) AS mean_ticket,
             coalesce(sum(stock * mean_ticket), 0) AS lost
      FROM z WHERE category IS NOT NULL GROUP BY category)
SELECT category, zombies, mean_ticket, lost, NULL::DOUBLE AS alt_lost FROM c
UNION ALL
SELECT NULL, coalesce((SELECT sum(zombies) FROM c), 0)::BIGINT, NULL, coalesce((SELECT sum(lost) FROM c), 0),
       (SELECT count(*) FROM o WHERE NOT has_sales) * (SELECT avg(amount) FROM o WHERE has_sales)
"""

VELOCITY_STATS_SQL = CLEAN_OFFERS_CTE + """
, b AS (SELECT amount / duration_h AS gph, units / duration_h AS uph FROM o WHERE has_sales AND duration_h > 0)
SELECT count(*) AS n, avg(gph) AS gph_mean, quantile_cont(gph, 0.5) AS gph_median,
       quantile_cont(gph, 0.1) AS gph_p10, quantile_cont(gph, 0.9) AS gph_p90,
       avg(uph) AS uph_mean, quantile_cont(uph, 0.5) AS uph_median
FROM b
"""

VELOCITY_TAILS_SQL = CLEAN_OFFERS_CTE + """
, b AS (SELECT * FROM o WHERE has_sales AND duration_h > 0 AND gmv_per_hour IS NOT NULL)
SELECT offer_id, category, gmv_per_hour, amount, duration_h FROM b
WHERE gmv_per_hour >= (SELECT quantile_cont(gmv_per_hour, 0.9) FROM b)
"""

SLOT_EFFICIENCY_SQL = CLEAN_OFFERS_CTE + """
, h AS (SELECT *, CASE WHEN duration_h > 0 THEN duration_h ELSE 0.0 END AS hrs FROM o),
g AS (SELECT CASE WHEN has_sales THEN 'sold' ELSE 'zombie' END AS outcome, count(*) AS n, sum(hrs) AS hours,
             avg(duration_h) AS mean_hours, coalesce(sum(amount), 0) AS gmv FROM h GROUP BY 1),
s AS (SELECT * FROM (VALUES ('sold'), ('zombie')) v(outcome)),
r AS (SELECT s.outcome, coalesce(g.n, 0) AS n, coalesce(g.hours, 0) AS hours, g.mean_hours, coalesce(g.gmv, 0) AS gmv
      FROM s LEFT JOIN g USING (outcome)),
x AS (SELECT sum(n) AS n, sum(hours) AS hours, sum(gmv) AS gmv,
             max(hours) FILTER (WHERE outcome = 'zombie') AS zh, max(gmv) FILTER (WHERE outcome = 'sold') AS sg,
             max(n) FILTER (WHERE outcome = 'sold') AS sn FROM r)
SELECT outcome, n, hours, mean_hours, gmv, NULL::DOUBLE AS zombie_share, NULL::DOUBLE AS gmv_per_slot_hour,
       NULL::DOUBLE AS gmv_per_sold, NULL::DOUBLE AS recoverable FROM r
UNION ALL
SELECT 'all', n, hours, NULL, gmv, zh / NULLIF(hours, 0), sg / NULLIF(hours, 0), sg / NULLIF(sn, 0),
       zh / NULLIF(hours, 0) * sg FROM x
"""

_CELLS = """
, cells AS (SELECT start_date, category, count(*) AS k, avg(has_sales::INT) AS conv, avg(sell_through) AS str,
                   coalesce(sum(amount), 0) AS gmv
            FROM o WHERE category IS NOT NULL AND start_date IS NOT NULL GROUP BY start_date, category)
"""

CONCURRENT_OFFERS_SQL = CLEAN_OFFERS_CTE + _CELLS + "SELECT * FROM cells"

SOLO_VS_COMPETITION_SQL = CLEAN_OFFERS_CTE + _CELLS + """
, a AS (SELECT count_if(k = 1) AS sc, count_if(k > 1) AS cc,
               coalesce(avg(conv) FILTER (WHERE k = 1), 0) AS sm, coalesce(avg(conv) FILTER (WHERE k > 1), 0) AS cm,
               max(k) AS max_k,
               CASE WHEN min(k) < max(k) AND min(conv) < max(conv) THEN corr(k, conv) END AS corr FROM cells)
SELECT arm, cells, mean_conv, 100.0 * (sm - cm) AS diff_pp,
       CASE WHEN 100.0 * (sm - cm) > 2 THEN 'solo_better' WHEN 100.0 * (sm - cm) < -2 THEN 'competing_better'
            ELSE 'neutral' END AS verdict, max_k, corr
FROM (SELECT 'solo' AS arm, sc AS cells, sm AS mean_conv, * FROM a
      UNION ALL SELECT 'competing', cc, cm, * FROM a)
"""

COMPETITION_BANDS_SQL = CLEAN_OFFERS_CTE + _CELLS + """
SELECT CASE WHEN k < 2 THEN '1' WHEN k < 5 THEN '2-4' WHEN k < 10 THEN '5-9' WHEN k < 20 THEN '10-19'
            WHEN k < 50 THEN '20-49' ELSE '50+' END AS band,
       count(*) AS cells, avg(conv) AS conv_mean, stddev_samp(conv) AS conv_std, avg(str) AS str_mean,
       avg(gmv) AS gmv_mean, sum(gmv) AS gmv_sum
FROM cells GROUP BY 1
"""

COMPETITION_SENSITIVITY_SQL = CLEAN_OFFERS_CTE + _CELLS + """
SELECT category, count(*) AS days, avg(k) AS k_mean, avg(conv) AS conv_mean,
       CASE WHEN count(*) >= 2 AND min(k) < max(k) AND min(conv) < max(conv) THEN corr(k, conv) END AS corr
FROM cells GROUP BY category
"""

COMPETITION_CURVE_SQL = CLEAN_OFFERS_CTE + _CELLS + """
SELECT k, count(*) AS cells, avg(conv) AS conv_mean, avg(str) AS str_mean, avg(gmv) AS gmv_mean
FROM cells GROUP BY k
"""

COHORT_COMPARISON_SQL = CLEAN_OFFERS_CTE + """
, m AS (SELECT DISTINCT domain_id FROM cohort_domains WHERE cohort = 'health_emergency'),
l AS (SELECT o.*, CASE WHEN o.domain_id IN (SELECT domain_id FROM m) THEN 'cohort' ELSE 'rest' END AS grp FROM o),
g AS (SELECT grp, count(*) AS n, coalesce(sum(amount), 0) AS gmv, avg(has_sales::INT) AS conv FROM l GROUP BY grp),
s AS (SELECT * FROM (VALUES ('cohort'), ('rest')) v(grp))
SELECT s.grp AS "group", coalesce(g.n, 0) AS n, coalesce(g.gmv, 0) AS gmv,
       coalesce(g.gmv, 0) / NULLIF((SELECT sum(gmv) FROM g), 0) AS gmv_share, g.conv
FROM s LEFT JOIN g USING (grp)
"""

KEYWORD_COHORT_SQL = CLEAN_OFFERS_CTE + """
, m AS (SELECT * FROM o WHERE contains(category, 'BABY'))
SELECT category, count(*) AS n, avg((NOT has_sales)::INT) AS zombie_rate, avg(has_sales::INT) AS conv,
       coalesce(sum(amount), 0) AS gmv, avg(avg_ticket) AS ticket FROM m GROUP BY category
UNION ALL
SELECT NULL, count(*), avg((NOT has_sales)::INT), avg(has_sales::INT), coalesce(sum(amount), 0), avg(avg_ticket) FROM m
"""

PRODUCTIVITY_SQL = CLEAN_OFFERS_CTE + """
, a AS (SELECT coalesce(sum(amount) FILTER (WHERE has_sales), 0) AS sold_gmv, avg(amount) FILTER (WHERE has_sales) AS mean_gmv,
               quantile_cont(amount, 0.5) FILTER (WHERE has_sales AND amount IS NOT NULL) AS median_gmv,
               count_if(NOT has_sales) AS zombies FROM o)
SELECT sold_gmv, mean_gmv, median_gmv, zombies * mean_gmv AS potential,
       100.0 * zombies * mean_gmv / NULLIF(sold_gmv, 0) AS uplift_pct,
       CASE WHEN 100.0 * zombies * mean_gmv / NULLIF(sold_gmv, 0) > 50 THEN 'high'
            WHEN 100.0 * zombies * mean_gmv / NULLIF(sold_gmv, 0) > 20 THEN 'moderate' ELSE 'low' END AS level
FROM a
"""

ZOMBIE_SUMMARY_SQL = CLEAN_OFFERS_CTE + """
SELECT count_if(NOT has_sales) AS zombies, 100.0 * count_if(NOT has_sales) / NULLIF(count(*), 0) AS zombie_pct,
       coalesce(sum(stock) FILTER (WHERE NOT has_sales), 0) AS zombie_stock,
       coalesce(sum(CASE WHEN duration_h > 0 THEN duration_h ELSE 0 END) FILTER (WHERE NOT has_sales), 0) AS zombie_hours
FROM o
"""

ORIGIN_DISTRIBUTION_SQL = CLEAN_OFFERS_CTE + """
SELECT origin, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM o) AS pct,
       (SELECT count(DISTINCT origin) FROM o) AS distinct_values
FROM o GROUP BY origin
"""

SELLOUT_VS_GMV_SQL = CLEAN_OFFERS_CTE + """
SELECT category, avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv, avg(amount) AS gmv_avg,
       avg(has_sales::INT) AS conv
FROM o WHERE category IS NOT NULL GROUP BY category
"""

TICKET_SPLIT_SQL = CLEAN_OFFERS_CTE + """
SELECT vertical, avg(avg_ticket) FILTER (WHERE has_sales) AS ticket_mean,
       quantile_cont(avg_ticket, 0.5) FILTER (WHERE has_sales AND avg_ticket IS NOT NULL) AS ticket_median,
       stddev_samp(avg_ticket) FILTER (WHERE has_sales) AS ticket_std,
       count(avg_ticket) FILTER (WHERE has_sales) AS ticket_count, count_if(NOT has_sales) AS zombies
FROM o WHERE vertical IS NOT NULL GROUP BY ROLLUP (vertical)
"""

COMPETITION_TREND_SQL = CLEAN_OFFERS_CTE + _CELLS + """
SELECT regr_slope(conv, k) AS slope, regr_intercept(conv, k) AS intercept, regr_r2(conv, k) AS r2,
       regr_count(conv, k) AS cells FROM cells
"""

SEGMENT_EXTREMES_SQL = CLEAN_OFFERS_CTE + """
, h AS (SELECT start_hour, count(*) AS n, avg(has_sales::INT) AS conv FROM o GROUP BY start_hour),
m AS (SELECT avg(conv) AS mean FROM h)
SELECT (SELECT start_hour FROM h ORDER BY conv DESC, start_hour LIMIT 1) AS best,
       (SELECT max(conv) FROM h) AS best_value,
       (SELECT start_hour FROM h ORDER BY conv, start_hour LIMIT 1) AS worst,
       (SELECT min(conv) FROM h) AS worst_value,
       (SELECT start_hour FROM h ORDER BY n DESC, start_hour LIMIT 1) AS busiest,
       (SELECT start_hour FROM h ORDER BY n, start_hour LIMIT 1) AS quietest,
       m.mean, (SELECT list(start_hour ORDER BY start_hour) FROM h WHERE conv > m.mean) AS above_mean
FROM m
"""

SCARCITY_EFFECT_SQL = CLEAN_OFFERS_CTE + f"""
, b AS (SELECT *, {_STOCK_ORD} AS stock_ord FROM o)
SELECT {_STOCK_LABELS}[stock_ord] AS stock_bucket, stock_ord, avg(has_sales::INT) AS conv,
       avg(is_sold_out::INT) AS sellout, coalesce(sum(amount), 0) AS gmv, count(*) AS n,
       avg(CASE WHEN is_sold_out AND duration_h > 0 THEN duration_h END) AS sellout_hours_mean
FROM b WHERE stock_ord IS NOT NULL GROUP BY stock_ord
"""

TIME_TO_SELLOUT_SQL = CLEAN_OFFERS_CTE + """
, s AS (SELECT duration_h, amount, quantity, gmv_per_hour FROM o WHERE is_sold_out),
l AS (SELECT 'duration_h' AS column_name, duration_h AS v FROM s
      UNION ALL SELECT 'amount', amount FROM s
      UNION ALL SELECT 'quantity', quantity FROM s
      UNION ALL SELECT 'gmv_per_hour', gmv_per_hour FROM s),
c AS (SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM l),
d AS (SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
             max(v) AS max, 100.0 * count_if(v = 0) / NULLIF(count(v), 0) AS zero_pct
      FROM c GROUP BY column_name)
SELECT *, coalesce(zero_pct > 50, false) AS sparse FROM d
"""

OFFER_TARGET_CORRELATION_SQL = CLEAN_OFFERS_CTE + """
, d AS (SELECT has_sales::DOUBLE AS y, stock::DOUBLE AS stock, start_hour::DOUBLE AS start_hour,
               weekday::DOUBLE AS weekday, free_shipping::DOUBLE AS free_shipping, duration_h FROM o),
l AS (SELECT 'stock' AS feature, stock AS x, y FROM d
      UNION ALL SELECT 'start_hour', start_hour, y FROM d
      UNION ALL SELECT 'weekday', weekday, y FROM d
      UNION ALL SELECT 'free_shipping', free_shipping, y FROM d
      UNION ALL SELECT 'duration_h', duration_h, y FROM d),
b AS (SELECT feature, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
             CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y FROM l)
SELECT feature, CASE WHEN min(x) < max(x) AND min(y) < max(y)
                     THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
FROM b GROUP BY feature
"""

TICKET_BOX_STATS_SQL = CLEAN_OFFERS_CTE + """
, c AS (SELECT vertical, avg_ticket AS x FROM o WHERE has_sales AND avg_ticket IS NOT NULL),
t AS (SELECT * FROM c WHERE x <= (SELECT quantile_cont(x, 0.99) FROM c) AND vertical IS NOT NULL),
q AS (SELECT vertical, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM t GROUP BY vertical),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.vertical, n, q1, median, q3, iqr,
       min(CASE WHEN t.x >= lo_f THEN t.x END) AS whisker_lo, max(CASE WHEN t.x <= hi_f THEN t.x END) AS whisker_hi,
       count_if(t.x < lo_f OR t.x > hi_f) AS outliers
FROM f JOIN t USING (vertical)
GROUP BY f.vertical, n, q1, median, q3, iqr
"""

SHIPPING_EFFECT_SUMMARY_SQL = CLEAN_OFFERS_CTE + """
, gp AS (SELECT vertical, 100.0 * (conv_free - conv_paid) AS gap_pp
         FROM (SELECT vertical, avg(has_sales::INT) FILTER (WHERE free_shipping) AS conv_free,
                      avg(has_sales::INT) FILTER (WHERE NOT free_shipping) AS conv_paid
               FROM o WHERE vertical IS NOT NULL GROUP BY vertical)
         WHERE conv_free IS NOT NULL AND conv_paid IS NOT NULL)
SELECT count_if(gap_pp > 0) AS helped, count_if(gap_pp < 0) AS hurt,
       100.0 * count_if(gap_pp < 0) / NULLIF(count(gap_pp), 0) AS hurt_pct, avg(gap_pp) AS mean_gap,
       (SELECT list(vertical ORDER BY gap_pp DESC, vertical)
        FROM (SELECT * FROM gp ORDER BY gap_pp DESC, vertical LIMIT 10)) AS top,
       (SELECT list(vertical ORDER BY gap_pp, vertical)
        FROM (SELECT * FROM gp ORDER BY gap_pp, vertical LIMIT 10)) AS bottom
FROM gp
"""

OVERLAPPING_OFFERS_SQL = """
WITH o AS (SELECT DISTINCT offer_id, category, start_ts, finish_ts, coalesce(quantity > 0, false) AS has_sales FROM offers
           WHERE finish_ts >= start_ts AND stock >= 0 AND category IS NOT NULL)
SELECT a.offer_id, a.category, a.start_ts, count(b.offer_id) AS rivals, a.has_sales
FROM o a LEFT JOIN o b ON b.category = a.category AND b.offer_id <> a.offer_id
                      AND b.start_ts < a.finish_ts AND b.finish_ts > a.start_ts
GROUP BY ALL
"""
