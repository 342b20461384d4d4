"""Reference SQL (DuckDB dialect) for the telemetry and evaluation jobs, used as test oracles.

The readings CTE keeps, per (device, date), the reading that sorts highest by
(failure, attribute1, ..., attribute9) with nulls lowest, the same whole-row
choice the Spark merge makes, here written as a ``row_number`` filter.
"""

ATTRS = [f"attribute{i}" for i in range(1, 10)]
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["failure"] + ATTRS)

READINGS_CTE = f"""
WITH r AS (
  SELECT device, date, substr(device, 1, 3) AS prefix, failure, {", ".join(ATTRS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY device, date ORDER BY {_ORDER}) AS rn_ FROM telemetry)
  WHERE rn_ = 1
)
"""

CURRENT_SCORES_CTE = """
cur AS (
  SELECT device, date, score, model_version, scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY device, date ORDER BY scored_at DESC) AS rn_ FROM risk_scores)
  WHERE rn_ = 1
)
"""

SCORED_CTE = READINGS_CTE + ", " + CURRENT_SCORES_CTE + """
, s AS (SELECT r.device, r.date, r.failure, cur.score FROM r JOIN cur USING (device, date) WHERE cur.score IS NOT NULL)
"""

ALL_SCORED_CTE = READINGS_CTE + ", " + CURRENT_SCORES_CTE + """
, a AS (SELECT r.device, r.date, r.failure, cur.score FROM r LEFT JOIN cur USING (device, date))
"""

TELEMETRY_INGEST_SQL = READINGS_CTE + "SELECT * FROM r"

RISK_SCORES_CURRENT_SQL = "WITH " + CURRENT_SCORES_CTE + "SELECT * FROM cur"

_W = "PARTITION BY device ORDER BY date"

DEVICE_LAG_FEATURES_SQL = READINGS_CTE + f"""
, l AS (SELECT device, date, attribute7 AS x,
               avg(attribute7) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS lag_mean_w,
               stddev_samp(attribute7) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS lag_std_w,
               max(attribute7) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS lag_max_w,
               attribute7 - lag(attribute7) OVER ({_W}) AS diff
        FROM r)
SELECT device, date, x, lag_mean_w, lag_std_w, lag_max_w, diff, diff - lag(diff) OVER ({_W}) AS accel,
       x / (lag_mean_w + 1) AS spike_w
FROM l
"""

DEVICE_ROLLING_FEATURES_SQL = READINGS_CTE + "SELECT device, date, " + ", ".join(
    f"avg({a}) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {a}_mean, "
    f"max({a}) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {a}_max" for a in ATTRS) + " FROM r"

DEVICE_HISTORY_FEATURES_SQL = READINGS_CTE + f"""
SELECT device, date,
       date_diff('day', min(date) OVER (PARTITION BY device), date)::INT AS age_days,
       row_number() OVER ({_W}) - 1 AS prior_rows,
       coalesce(sum(failure) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_failures,
       coalesce(sum(failure) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         / (row_number() OVER ({_W})) AS failure_rate,
       coalesce(sum(failure) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS failed_before,
       (attribute7 - avg(attribute7) OVER (PARTITION BY device))
         / (coalesce(stddev_samp(attribute7) OVER (PARTITION BY device), 0) + 1e-8) AS z7,
       (attribute7 - avg(attribute7) OVER (PARTITION BY date))
         / (coalesce(stddev_samp(attribute7) OVER (PARTITION BY date), 0) + 1e-8) AS fleet_z7
FROM r
"""


def _spike(a: str) -> str:
    return (f"coalesce(coalesce({a}, 0) / (avg(coalesce({a}, 0)) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND "
            f"1 PRECEDING) + 1), 0)")


def _z(a: str) -> str:
    return (f"(coalesce({a}, 0) - avg(coalesce({a}, 0)) OVER (PARTITION BY device)) / "
            f"(coalesce(stddev_samp(coalesce({a}, 0)) OVER (PARTITION BY device), 0) + 1e-8)")


ALERT_RULE_FLAGS_SQL = READINGS_CTE + f"""
, z AS (SELECT device, date, {_spike('attribute7')} AS s7, {_spike('attribute4')} AS s4, {_spike('attribute2')} AS s2,
               {_z('attribute7')} AS z7, {_z('attribute4')} AS z4, {_z('attribute2')} AS z2 FROM r),
f AS (SELECT device, date, s7 + s4 + s2 AS spike_sum, greatest(z7, z4, z2) AS z_max,
             s7 >= 5 AND s4 >= 3 AND s2 >= 2 AS high, s7 >= 3 AND s4 >= 2 AS medium,
             s7 + s4 + s2 >= 8 AS spike, greatest(z7, z4, z2) >= 3 AS zscore,
             s7 + s4 + s2 >= 6 AND greatest(z7, z4, z2) >= 2 AS combined FROM z)
SELECT *, (high::INT + medium::INT + spike::INT + zscore::INT + combined::INT) AS n_rules,
       (high::INT + medium::INT + spike::INT + zscore::INT + combined::INT) > 0 AS any_rule
FROM f
"""

FORWARD_FAILURE_LABEL_SQL = READINGS_CTE + f"""
, n AS (SELECT device, date, failure, row_number() OVER ({_W}) AS rn FROM r),
m AS (SELECT *, min(CASE WHEN failure = 1 THEN rn END) OVER ({_W} ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS nxt FROM n)
SELECT device, date, failure, CASE WHEN nxt IS NULL THEN 0 ELSE 1 END AS label, (nxt - rn)::INT AS rows_to_failure
FROM m
"""

DEVICE_TIMELINE_SQL = READINGS_CTE + """
SELECT device, substr(device, 1, 3) AS prefix, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       count_if(failure = 1) AS failures,
       coalesce(list(date ORDER BY date) FILTER (WHERE failure = 1), []) AS failure_dates,
       (date_diff('day', min(date), max(date)) + 1)::INT AS span_days, count_if(failure = 1) > 0 AS has_failure
FROM r GROUP BY device
"""

LABEL_SUMMARY_SQL = READINGS_CTE + f"""
, lb AS (SELECT device, failure,
                max(failure) OVER ({_W} ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS label FROM r),
t AS (SELECT 'failure' AS target, device, failure AS y FROM lb UNION ALL SELECT 'label', device, label FROM lb)
SELECT target, count(*) AS rows, sum(y)::BIGINT AS positives, sum(y) / count(*) AS rate,
       CASE WHEN sum(y) > 0 THEN floor((count(*) - sum(y)) / sum(y))::BIGINT END AS imbalance,
       count(DISTINCT device) FILTER (WHERE y = 1) AS devices_pos
FROM t GROUP BY target
"""

PRE_FAILURE_PROFILE_SQL = READINGS_CTE + f"""
, f AS (SELECT device, date AS fdate FROM r WHERE failure = 1),
w AS (SELECT date_diff('day', r.date, f.fdate)::INT AS days_to_failure, {", ".join(f"r.{a}::DOUBLE AS {a}" for a in ATTRS)}
      FROM f JOIN r ON r.device = f.device AND r.date BETWEEN f.fdate - INTERVAL 30 DAY AND f.fdate),
u AS (UNPIVOT w ON {", ".join(ATTRS)} INTO NAME attribute VALUE value)
SELECT attribute, days_to_failure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std
FROM u GROUP BY attribute, days_to_failure
"""

PRE_FAILURE_CONTRAST_SQL = READINGS_CTE + f"""
, lb AS (SELECT max(failure) OVER ({_W} ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS label,
                {", ".join(f"{a}::DOUBLE AS {a}" for a in ATTRS)} FROM r),
u AS (UNPIVOT lb ON {", ".join(ATTRS)} INTO NAME attribute VALUE value),
g AS (SELECT attribute, avg(value) FILTER (WHERE label = 1) AS pre_mean, avg(value) FILTER (WHERE label = 0) AS normal_mean,
             stddev_samp(value) FILTER (WHERE label = 1) AS pre_std, stddev_samp(value) FILTER (WHERE label = 0) AS normal_std
      FROM u GROUP BY attribute)
SELECT *, 100.0 * (pre_mean - normal_mean) / (normal_mean + 1e-10) AS diff_pct,
       coalesce(abs(100.0 * (pre_mean - normal_mean) / (normal_mean + 1e-10)) > 5, false) AS flagged
FROM g
"""

_SPLIT_CTE = """
, o AS (SELECT device, date, row_number() OVER (ORDER BY date, device) AS pos, count(*) OVER () AS n FROM r),
c AS (SELECT min(date) AS cut_date FROM o WHERE pos = floor(n * 0.8) + 1),
sp AS (SELECT r.*, CASE WHEN c.cut_date IS NULL OR r.date < c.cut_date THEN 'train' ELSE 'test' END AS split FROM r, c)
"""

TEMPORAL_SPLIT_SQL = READINGS_CTE + _SPLIT_CTE + "SELECT device, date, split FROM sp"

TRAIN_SCALING_STATS_SQL = READINGS_CTE + _SPLIT_CTE + f"""
, t AS (SELECT {", ".join(f"{a}::DOUBLE AS {a}" for a in ATTRS)} FROM sp WHERE split = 'train'),
u AS (UNPIVOT t ON {", ".join(ATTRS)} INTO NAME attribute VALUE value),
q AS (SELECT attribute, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
             quantile_cont(value, 0.75) AS q75 FROM u GROUP BY attribute)
SELECT attribute, coalesce(median, 0) AS median, q25, q75, q75 - q25 AS iqr,
       CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q
"""

DEVICE_FAILURE_RANKING_SQL = READINGS_CTE + """
SELECT device, count(*) AS rows, count_if(failure = 1) AS failures, 100.0 * count_if(failure = 1) / count(*) AS rate_pct
FROM r GROUP BY device
"""

HISTORY_BEFORE_FAILURE_SQL = READINGS_CTE + """
, d AS (SELECT date_diff('day', min(date), min(date) FILTER (WHERE failure = 1))::INT AS days
        FROM r GROUP BY device HAVING count_if(failure = 1) > 0)
SELECT count(*) AS devices, min(days) AS min, quantile_cont(days, 0.5) AS median, avg(days) AS mean,
       max(days) AS max, avg((days >= 30)::INT) AS share_ge_n FROM d
"""

_TEL_COLS = ["date", "device", "failure"] + ATTRS
_OFF_COLS = ["offer_id", "start_date", "start_ts", "finish_ts", "offer_type", "stock", "remaining", "amount",
             "quantity", "origin", "shipping", "category", "vertical", "domain_id"]
_OFF_DOUBLES = {"amount", "quantity"}


def _null_rows(table: str, cols: list[str], doubles: set[str]) -> str:
    def miss(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in doubles else f"{c} IS NULL"
    per = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({miss(c)}) AS nulls, "
        f"100.0 * count_if({miss(c)}) / count(*) AS pct FROM {table}" for c in cols)
    total = " + ".join(f"count_if({miss(c)})" for c in cols)
    return per + (f" UNION ALL SELECT '{table}', '*', {total}, 100.0 * ({total}) / (count(*) * {len(cols)}) "
                  f"FROM {table}")


NULL_PROFILE_SQL = _null_rows("telemetry", _TEL_COLS, set()) + " UNION ALL " + _null_rows("offers", _OFF_COLS, _OFF_DOUBLES)


def _describe(table: str, cols: list[str], doubles: set[str]) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN NOT isnan({c}) THEN {c}::DOUBLE END" if c in doubles else f"{c}::DOUBLE"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
            f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, "
            f"quantile_cont(v, 0.75) AS q75, max(v) AS max, 100.0 * count_if(v = 0) / NULLIF(count(v), 0) AS zero_pct, "
            f"coalesce(100.0 * count_if(v = 0) / NULLIF(count(v), 0) > 50, false) AS sparse "
            f"FROM (SELECT {v} AS v FROM {table})")
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = (_describe("telemetry", ["failure"] + ATTRS, set()) + " UNION ALL "
                        + _describe("offers", ["offer_id", "stock", "remaining", "amount", "quantity"], _OFF_DOUBLES))

_INT_COLS = ATTRS
DUPLICATE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b FROM telemetry HAVING count_if({a} IS DISTINCT FROM {b}) = 0"
    for i, a in enumerate(_INT_COLS) for b in _INT_COLS[i + 1:])

_CORR_COLS = ["failure"] + ATTRS
CORRELATION_MATRIX_SQL = READINGS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN count({a} + {b}) >= 2 AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
    f"AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({a}, {b}) END AS corr FROM r"
    for a in _CORR_COLS for b in _CORR_COLS)

VALUE_HISTOGRAM_SQL = READINGS_CTE + """
, st AS (SELECT min(attribute1)::DOUBLE AS lo, max(attribute1)::DOUBLE AS hi FROM r),
nb AS (SELECT lo, hi, CASE WHEN hi > lo THEN 30 ELSE 1 END AS bins, (hi - lo) / CASE WHEN hi > lo THEN 30 ELSE 1 END AS w FROM st),
g AS (SELECT DISTINCT failure FROM r),
sp AS (SELECT g.failure, b.range::INT AS bin, nb.lo + (b.range - 1) * nb.w AS lo,
              CASE WHEN nb.hi > nb.lo THEN nb.lo + b.range * nb.w ELSE nb.hi END AS hi
       FROM g, nb, range(1, 31) b WHERE b.range <= nb.bins),
c AS (SELECT failure, CASE WHEN nb.hi > nb.lo THEN least(floor((attribute1 - nb.lo) / nb.w) + 1, 30) ELSE 1 END::INT AS bin,
             count(*) AS cnt
      FROM r, nb WHERE attribute1 IS NOT NULL GROUP BY 1, 2)
SELECT sp.failure, sp.bin, sp.lo, sp.hi, coalesce(c.cnt, 0) AS count FROM sp LEFT JOIN c USING (failure, bin)
"""

CLASS_MEANS_SQL = READINGS_CTE + f"""
, t AS (SELECT failure, {", ".join(f"{a}::DOUBLE AS {a}" for a in ATTRS)} FROM r),
u AS (UNPIVOT t ON {", ".join(ATTRS)} INTO NAME attribute VALUE value),
g AS (SELECT attribute, avg(value) FILTER (WHERE failure = 1) AS mean_fail, avg(value) FILTER (WHERE failure = 0) AS mean_ok
      FROM u GROUP BY attribute)
SELECT attribute, mean_fail, mean_ok, mean_fail - mean_ok AS diff,
       100.0 * (mean_fail - mean_ok) / NULLIF(mean_ok, 0) AS diff_pct, mean_fail / NULLIF(mean_ok, 0) AS ratio FROM g
"""

# --- evaluation --------------------------------------------------------------

THRESHOLD_SWEEP_SQL = SCORED_CTE + """
, t AS (SELECT range / 100.0 AS threshold FROM range(5, 95)),
c AS (SELECT threshold, count_if(score >= threshold AND failure = 1) AS tp, count_if(score >= threshold AND failure <> 1) AS fp,
             count_if(score < threshold AND failure = 1) AS fn, count_if(score < threshold AND failure <> 1) AS tn
      FROM t, s GROUP BY threshold),
m AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS precision, coalesce(tp / NULLIF(tp + fn, 0), 0) AS recall,
             coalesce((tp + tn) / NULLIF(tp + fp + fn + tn, 0), 0) AS accuracy,
             coalesce(tn / NULLIF(tn + fp, 0), 0) AS specificity FROM c)
SELECT threshold, tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, accuracy, specificity,
       (recall + specificity) / 2 AS balanced_accuracy, ((tp + fp) * 1 + fn * 5)::DOUBLE AS cost,
       ((tp + fn) * 5 - ((tp + fp) * 1 + fn * 5))::DOUBLE AS savings
FROM m
"""

BEST_THRESHOLD_SQL = ("WITH sweep AS (" + THRESHOLD_SWEEP_SQL + ") "
                      "SELECT 'cost' AS metric, threshold, cost AS value FROM sweep ORDER BY cost, threshold LIMIT 1")

_CURVE = SCORED_CTE + """
, d AS (SELECT score, count_if(failure = 1) AS pos, count_if(failure <> 1) AS neg FROM s GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM d),
cu AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM d)
"""

ROC_CURVE_SQL = _CURVE + """
, pts AS (SELECT score AS threshold, cp / NULLIF(P, 0) AS tpr, cn / NULLIF(N, 0) AS fpr FROM cu, tot
          UNION ALL SELECT NULL, 0.0, 0.0),
ar AS (SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0 THEN
              sum((fpr - pf) * (tpr + pt) / 2) END AS auc
       FROM (SELECT tpr, fpr, lag(tpr, 1, 0) OVER (ORDER BY fpr, tpr) AS pt, lag(fpr, 1, 0) OVER (ORDER BY fpr, tpr) AS pf
             FROM pts)),
b AS (SELECT threshold AS bt FROM pts ORDER BY tpr - fpr DESC, coalesce(threshold, 'inf'::DOUBLE) DESC LIMIT 1)
SELECT threshold, tpr, fpr, tpr - fpr AS youden,
       coalesce(threshold, 'inf'::DOUBLE) = (SELECT coalesce(bt, 'inf'::DOUBLE) FROM b) AS best, ar.auc
FROM pts, ar
"""

PR_CURVE_SQL = _CURVE + """
, pts AS (SELECT cu.score AS threshold, cp / (cp + cn) AS precision, cp / NULLIF(P, 0) AS recall, d.pos, P, N
          FROM cu JOIN d USING (score), tot)
SELECT threshold, precision, recall,
       CASE WHEN P > 0 THEN (SELECT sum(pos / P * precision) FROM pts) END AS average_precision,
       CASE WHEN P > 0 THEN P / (P + N) END AS prevalence
FROM pts
"""

SCORE_CALIBRATION_SQL = SCORED_CTE + """
, b AS (SELECT range::INT AS bin, range / 10.0 AS lo, (range + 1) / 10.0 AS hi FROM range(10)),
j AS (SELECT b.bin, s.score, s.failure FROM s JOIN b ON (s.score > b.lo OR (b.bin = 0 AND s.score >= 0)) AND s.score <= b.hi)
SELECT bin, count(*) AS n, avg(score) AS mean_score, avg(failure::DOUBLE) AS failure_rate,
       (SELECT avg(pow(score - failure, 2)) FROM s) AS brier
FROM j GROUP BY bin
"""

DAILY_SCORES_SQL = SCORED_CTE + """
SELECT date, count(*) AS rows, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min, max(score) AS max,
       count_if(failure = 1) AS failures, 100.0 * count_if(failure = 1) / count(*) AS failure_pct
FROM s GROUP BY date
"""

_DAILY = """
, dd AS (SELECT date, count_if(score >= 0.85) AS alerts, count_if(failure = 1) AS failures,
                count_if(score >= 0.85 AND failure = 1) AS tp, count_if(failure = 1 AND score < 0.85) AS fn,
                count_if(score >= 0.85 AND failure <> 1) AS fp FROM s GROUP BY date)
"""

DAILY_ALERT_STATUS_SQL = SCORED_CTE + _DAILY + """
SELECT *, CASE WHEN fn > 0 THEN 'missed' WHEN tp > 0 THEN 'caught' WHEN fp > 0 THEN 'false_alarm' ELSE 'normal' END AS status
FROM dd
"""

CUMULATIVE_COST_SQL = SCORED_CTE + _DAILY + """
, c AS (SELECT date, sum(failures * 5) OVER (ORDER BY date)::DOUBLE AS do_nothing,
               sum(failures * 1) OVER (ORDER BY date)::DOUBLE AS perfect,
               sum((tp + fp) * 1 + fn * 5) OVER (ORDER BY date)::DOUBLE AS model FROM dd)
SELECT date, do_nothing, perfect, model, do_nothing - model AS savings,
       (do_nothing - model) / NULLIF(do_nothing - perfect, 0) AS efficiency FROM c
"""


def _window_eval(h_expr: str) -> str:
    """TP/FP/FN/TN of window evaluation, written with EXISTS against each failure's window."""
    return f"""
, al AS (SELECT a.*, coalesce(a.score >= {h_expr}, false) AS alert FROM a),
fl AS (SELECT f.device, f.date,
              EXISTS (SELECT 1 FROM al x WHERE x.device = f.device AND x.alert
                      AND x.date BETWEEN f.date - INTERVAL 30 DAY AND f.date) AS detected
       FROM al f WHERE f.failure = 1),
fpx AS (SELECT count(*) AS fp FROM al x WHERE x.alert AND NOT EXISTS (
          SELECT 1 FROM al f WHERE f.failure = 1 AND f.device = x.device
          AND x.date BETWEEN f.date - INTERVAL 30 DAY AND f.date)),
cnt AS (SELECT (SELECT count_if(detected) FROM fl) AS tp, (SELECT fp FROM fpx) AS fp,
               (SELECT count_if(NOT detected) FROM fl) AS fn, (SELECT count(*) FROM al) AS n)
SELECT tp, fp, fn, n - tp - fp - fn AS tn, coalesce(tp / NULLIF(tp + fp, 0), 0) AS precision,
       coalesce(tp / NULLIF(tp + fn, 0), 0) AS recall,
       coalesce(2 * (tp / NULLIF(tp + fp, 0)) * (tp / NULLIF(tp + fn, 0))
                / NULLIF(tp / NULLIF(tp + fp, 0) + tp / NULLIF(tp + fn, 0), 0), 0) AS f1,
       ((tp + fp) * 1 + fn * 5)::DOUBLE AS cost, ((tp + fn) * 5 - ((tp + fp) * 1 + fn * 5))::DOUBLE AS savings
FROM cnt
"""


FAILURE_WINDOW_EVALUATION_SQL = ALL_SCORED_CTE + _window_eval("0.85")

WINDOW_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT {k / 100!r} AS threshold, * FROM ({ALL_SCORED_CTE + _window_eval(repr(k / 100))})"
    for k in range(5, 100, 5))

ALERT_LEAD_TIME_SQL = ALL_SCORED_CTE + """
, al AS (SELECT a.*, coalesce(a.score >= 0.85, false) AS alert FROM a),
j AS (SELECT f.device, f.date AS failure_date, x.date AS adate, x.score AS ascore
      FROM al f LEFT JOIN al x ON x.device = f.device AND x.alert AND x.date BETWEEN f.date - INTERVAL 30 DAY AND f.date
      WHERE f.failure = 1)
SELECT device, failure_date, count(adate) AS alerts, count(adate) > 0 AS detected, min(adate) AS first_alert,
       date_diff('day', min(adate), failure_date)::INT AS lead_days, arg_min(ascore, adate) AS first_score
FROM j GROUP BY device, failure_date
"""

SPLIT_BY_DATE_SQL = READINGS_CTE + """
, c AS (SELECT (DATE '1970-01-01' + ceil(quantile_cont(date_diff('day', DATE '1970-01-01', date), 0.8))::INT) AS cut FROM r)
SELECT device, date, CASE WHEN date < cut THEN 'train' ELSE 'test' END AS split FROM r, c
"""

CLASS_BALANCE_SQL = READINGS_CTE + _SPLIT_CTE + """
, g AS (SELECT split, failure, count(*) AS n FROM sp GROUP BY split, failure)
SELECT split, failure, n, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct,
       CASE WHEN sum(n) FILTER (WHERE failure = 1) OVER (PARTITION BY split) > 0 THEN
         floor(sum(n) FILTER (WHERE failure = 0) OVER (PARTITION BY split)
               / sum(n) FILTER (WHERE failure = 1) OVER (PARTITION BY split))::BIGINT END AS imbalance
FROM g
"""

PRE_FAILURE_EVOLUTION_SQL = PRE_FAILURE_PROFILE_SQL.replace("INTERVAL 30 DAY", "INTERVAL 7 DAY")

FIRST_FAILURE_TREND_SQL = READINGS_CTE + f"""
, n AS (SELECT *, row_number() OVER ({_W}) AS rn FROM r),
f AS (SELECT *, rn - min(CASE WHEN failure = 1 THEN rn END) OVER (PARTITION BY device) AS "offset" FROM n),
w AS (SELECT "offset", {", ".join(f"{a}::DOUBLE AS {a}" for a in ATTRS)} FROM f WHERE "offset" BETWEEN -7 AND 0),
u AS (UNPIVOT w ON {", ".join(ATTRS)} INTO NAME attribute VALUE value)
SELECT attribute, "offset"::INT AS "offset", avg(value) AS mean, count(value) AS n FROM u GROUP BY attribute, "offset"
"""

WARNING_COVERAGE_SQL = READINGS_CTE + f"""
, lb AS (SELECT device, max(failure) OVER ({_W} ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS label FROM r),
fd AS (SELECT device, sum(label) AS w FROM lb WHERE device IN (SELECT device FROM r WHERE failure = 1) GROUP BY device),
i AS (SELECT range::INT AS at_least FROM range(1, 31))
SELECT at_least, count_if(w >= at_least) AS devices, count(*) AS failed_devices FROM i, fd GROUP BY at_least
"""

CLASSIFICATION_REPORT_SQL = SCORED_CTE + """
, c AS (SELECT count_if(failure = 1 AND score >= 0.85)::DOUBLE AS tp, count_if(failure <> 1 AND score >= 0.85)::DOUBLE AS fp,
               count_if(failure = 1 AND score < 0.85)::DOUBLE AS fn, count_if(failure <> 1 AND score < 0.85)::DOUBLE AS tn FROM s),
m AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0) AS r1,
             coalesce(tn / NULLIF(tn + fn, 0), 0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f1_0,
             tp + fn AS s1, tn + fp AS s0, (tp + tn) / NULLIF(tp + fp + fn + tn, 0) AS accuracy,
             (tp + fn) * 5 - ((tp + fp) * 1 + fn * 5) AS savings FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support, accuracy, savings,
       coalesce(savings / NULLIF((tp + fn) * 5, 0), 0) AS savings_pct FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1, accuracy, savings, coalesce(savings / NULLIF((tp + fn) * 5, 0), 0) FROM f
UNION ALL SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1, accuracy, savings,
       coalesce(savings / NULLIF((tp + fn) * 5, 0), 0) FROM f
UNION ALL SELECT 'weighted', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
       (f1_0 * s0 + f1_1 * s1) / (s0 + s1), s0 + s1, accuracy, savings,
       coalesce(savings / NULLIF((tp + fn) * 5, 0), 0) FROM f
"""

COST_BY_THRESHOLD_SQL = SCORED_CTE + """
, t AS (SELECT * FROM (VALUES (0.85), (0.90)) v(h)),
dd AS (SELECT t.h, s.date, count_if(s.failure = 1) AS failures, count_if(s.score >= t.h AND s.failure = 1) AS tp,
              count_if(s.score >= t.h AND s.failure <> 1) AS fp, count_if(s.score < t.h AND s.failure = 1) AS fn
       FROM s, t GROUP BY t.h, s.date)
SELECT date, h::DOUBLE AS threshold,
       sum((tp + fp) * 1 + fn * 5) OVER (PARTITION BY h ORDER BY date)::DOUBLE AS model,
       sum(failures * 5) OVER (PARTITION BY h ORDER BY date)::DOUBLE AS do_nothing
FROM dd
"""

DATASET_OVERVIEW_SQL = READINGS_CTE + """
SELECT count(*) AS rows, 13 AS columns, min(date) AS first_date, max(date) AS last_date,
       date_diff('day', min(date), max(date)) + 1 AS span_days, count(DISTINCT device) AS distinct_keys
FROM r
"""

COST_SCENARIOS_SQL = READINGS_CTE + """
SELECT count(*) AS rows, count_if(failure = 1) AS failures, count_if(failure = 1) * 5.0 AS do_nothing,
       count_if(failure = 1) * 1.0 AS perfect, count(*) * 1.0 AS maintain_all
FROM r
"""

CALENDAR_FEATURES_SQL = READINGS_CTE + """
SELECT device, date, isodow(date) - 1 AS day_of_week, day(date) AS day_of_month, weekofyear(date) AS week,
       (isodow(date) >= 6)::INT AS is_weekend, sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos
FROM r
"""

CONFUSION_COST_SQL = SCORED_CTE + """
, c AS (SELECT count_if(failure = 1 AND score >= 0.85) AS tp, count_if(failure <> 1 AND score >= 0.85) AS fp,
               count_if(failure = 1 AND score < 0.85) AS fn, count_if(failure <> 1 AND score < 0.85) AS tn FROM s),
m AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS precision, coalesce(tp / NULLIF(tp + fn, 0), 0) AS recall,
             ((tp + fp) * 1 + fn * 5)::DOUBLE AS cost FROM c)
SELECT tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1,
       coalesce((tp + tn) / NULLIF(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tn / NULLIF(tn + fp, 0), 0) AS specificity, cost,
       (tp + fn) * 5 - cost AS savings, coalesce(((tp + fn) * 5 - cost) / NULLIF((tp + fn) * 5, 0), 0) AS savings_pct
FROM m
"""

_SPLIT_SCORED_CTE = READINGS_CTE + _SPLIT_CTE + ", " + CURRENT_SCORES_CTE + """
, s AS (SELECT sp.split, sp.failure, cur.score FROM sp JOIN cur USING (device, date) WHERE cur.score IS NOT NULL)
"""

CLASS_SEPARATION_SQL = _SPLIT_SCORED_CTE + """
SELECT split, failure, count(*) AS n, avg(score) AS mean, stddev_pop(score) AS std, min(score) AS min,
       max(score) AS max
FROM s GROUP BY split, failure
"""

# AUC as the Mann-Whitney statistic (ties count one half), which equals the
# trapezoidal area under the ROC points over distinct scores.
GENERALIZATION_GAP_SQL = _SPLIT_SCORED_CTE + """
, parts AS (SELECT * FROM (VALUES ('train'), ('test')) v(split)),
conf AS (SELECT parts.split,
             count_if(failure = 1 AND score >= 0.85)::DOUBLE AS tp, count_if(failure <> 1 AND score >= 0.85)::DOUBLE AS fp,
             count_if(failure = 1 AND score < 0.85)::DOUBLE AS fn
      FROM parts LEFT JOIN s USING (split) GROUP BY parts.split),
m AS (SELECT split, tp, fp, fn, coalesce(tp / NULLIF(tp + fp, 0), 0) AS precision,
             coalesce(tp / NULLIF(tp + fn, 0), 0) AS recall FROM conf),
k AS (SELECT split, precision, recall, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1,
             coalesce(((tp + fn) * 5 - ((tp + fp) * 1 + fn * 5)) / NULLIF((tp + fn) * 5, 0), 0) AS savings_pct
      FROM m),
sc AS (SELECT split, score, count_if(failure = 1) AS p, count_if(failure <> 1) AS q FROM s GROUP BY split, score),
cu AS (SELECT split, p, q, coalesce(sum(q) OVER (PARTITION BY split ORDER BY score
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
       FROM sc),
au AS (SELECT split, CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (below + 0.5 * q)) / (sum(p) * sum(q)) END AS auc
       FROM cu GROUP BY split),
w AS (SELECT k.*, au.auc FROM k LEFT JOIN au USING (split)),
l AS (SELECT 'auc' AS metric, split, auc AS v FROM w UNION ALL SELECT 'precision', split, precision FROM w
      UNION ALL SELECT 'recall', split, recall FROM w UNION ALL SELECT 'f1', split, f1 FROM w
      UNION ALL SELECT 'savings_pct', split, savings_pct FROM w),
g AS (SELECT metric, max(CASE WHEN split = 'train' THEN v END) AS train, max(CASE WHEN split = 'test' THEN v END) AS test
      FROM l GROUP BY metric)
SELECT metric, train, test, train - test AS gap,
       CASE WHEN metric = 'savings_pct' THEN CASE WHEN abs(train - test) <= 0.05 THEN 'good' ELSE 'large' END
            WHEN abs(train - test) <= 0.02 THEN 'good' WHEN abs(train - test) <= 0.05 THEN 'moderate'
            ELSE 'large' END AS grade
FROM g
"""

# Gaussian kernel density of attribute4 per failure class on 200 even grid
# points between the overall min and max; bandwidth std * n^(-1/5) per class.
DENSITY_CURVE_SQL = READINGS_CTE + """
, v AS (SELECT failure, attribute4::DOUBLE AS x FROM r WHERE attribute4 IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
st AS (SELECT failure, count(*) AS n, stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h FROM v GROUP BY failure),
g AS (SELECT i::INT AS point, lo + i * (hi - lo) / 199 AS gx FROM b, range(200) t(i))
SELECT st.failure, g.point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / st.h, 2))) / (st.n * st.h * sqrt(2 * pi())) AS density
FROM st JOIN v ON st.failure IS NOT DISTINCT FROM v.failure CROSS JOIN g
WHERE st.h > 0
GROUP BY st.failure, g.point, g.gx, st.n, st.h
"""
