"""Reference SQL (DuckDB dialect) for the title similarity jobs, used as test oracles.

Pairs come from a brute-force self-join of the vectors (id_a < id_b), which the
Spark jobs replace with tiles; cosine is dot / (|a| |b|) in double, rounded to
12 decimals so that copies of one vector tie exactly.
"""

CLEAN_TITLE_EXPR = (r"trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), "
                    r"'[^a-z0-9\sáàâãéèêíïóôõúüç]', ' ', 'g'), '\s+', ' ', 'g'))")

TITLES_INGEST_SQL = f"""
SELECT item_id, title, {CLEAN_TITLE_EXPR} AS title_clean, split,
       CASE WHEN {CLEAN_TITLE_EXPR} = '' THEN 0 ELSE len(string_split({CLEAN_TITLE_EXPR}, ' ')) END AS n_words
FROM titles
"""

TITLE_LENGTH_STATS_SQL = f"""
WITH f AS (SELECT 'raw' AS form, coalesce(title, '') AS t FROM titles
           UNION ALL SELECT 'clean', {CLEAN_TITLE_EXPR} FROM titles),
m AS (SELECT form, length(t) AS chars, len(regexp_extract_all(t, '\\S+')) AS words FROM f)
SELECT form, avg(chars) AS chars_mean, stddev_samp(chars) AS chars_std, min(chars) AS chars_min,
       max(chars) AS chars_max, quantile_cont(chars, 0.5) AS chars_median,
       avg(words) AS words_mean, stddev_samp(words) AS words_std, min(words) AS words_min,
       max(words) AS words_max, quantile_cont(words, 0.5) AS words_median
FROM m GROUP BY form
"""


def vectors_cte(model: str) -> str:
    return f"""
vn AS (SELECT item_id, e, sqrt(list_dot_product(e, e)) AS n
       FROM (SELECT DISTINCT item_id, embedding::DOUBLE[] AS e FROM title_vectors WHERE model = '{model}'))
"""


def pairs_cte(model: str) -> str:
    return "WITH " + vectors_cte(model) + """
, p AS (SELECT a.item_id AS id_a, b.item_id AS id_b,
               round(CASE WHEN a.n > 0 AND b.n > 0 THEN list_dot_product(a.e, b.e) / (a.n * b.n) ELSE 0.0 END, 12)
                 AS score
        FROM vn a JOIN vn b ON a.item_id < b.item_id)
"""


def similar_pairs_sql(model: str = "enc_base_v2", threshold: float = 0.9) -> str:
    return pairs_cte(model) + f"""
SELECT p.id_a, p.id_b, ta.title AS title_a, tb.title AS title_b, p.score
FROM p JOIN titles ta ON ta.item_id = p.id_a JOIN titles tb ON tb.item_id = p.id_b
WHERE p.score >= {threshold!r}
"""


SIMILAR_TITLE_PAIRS_SQL = similar_pairs_sql()

TOP_TITLE_PAIRS_SQL = pairs_cte("enc_base_v2") + """
SELECT id_a, id_b, score FROM p ORDER BY score DESC, id_a, id_b LIMIT 100
"""


def nearest_sql(model: str, k: int) -> str:
    return "WITH " + vectors_cte(model) + f"""
, d AS (SELECT a.item_id, b.item_id AS neighbor_id,
               round(CASE WHEN a.n > 0 AND b.n > 0 THEN list_dot_product(a.e, b.e) / (a.n * b.n) ELSE 0.0 END, 12)
                 AS score
        FROM vn a JOIN vn b ON a.item_id <> b.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id) AS rank FROM d)
SELECT item_id, rank::INT AS rank, neighbor_id, score FROM r WHERE rank <= {k}
"""


NEAREST_TITLES_SQL = nearest_sql("enc_base_v2", 5)

SIMILARITY_STATS_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + pairs_cte(m) + f"""
SELECT '{m}' AS model, count(*) AS pairs, avg(score) AS mean, stddev_pop(score) AS std, min(score) AS min,
       max(score) AS max, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.75) AS q75 FROM p)""" for m in ("enc_base_v2", "enc_small_v1"))

EMBEDDING_STATS_SQL = """
WITH v AS (SELECT DISTINCT model, item_id, embedding::DOUBLE[] AS e FROM title_vectors),
r AS (SELECT model, len(e) AS dim, sqrt(list_dot_product(e, e)) AS nrm FROM v),
c AS (SELECT model, unnest(e) AS x FROM v)
SELECT r.model, max(dim)::INT AS dim, count(*) AS rows, avg(nrm) AS norm_mean, stddev_pop(nrm) AS norm_std,
       any_value(cc.value_mean) AS value_mean, any_value(cc.value_std) AS value_std
FROM r JOIN (SELECT model, avg(x) AS value_mean, stddev_pop(x) AS value_std FROM c GROUP BY model) cc USING (model)
GROUP BY r.model
"""

NEIGHBOR_OVERLAP_SQL = f"""
WITH a AS ({nearest_sql("enc_base_v2", 10)}),
b AS ({nearest_sql("enc_small_v1", 10)}),
both_items AS (SELECT DISTINCT item_id FROM title_vectors WHERE model = 'enc_base_v2'
               INTERSECT SELECT DISTINCT item_id FROM title_vectors WHERE model = 'enc_small_v1'),
o AS (SELECT a.item_id, count(*) AS overlap FROM a JOIN b ON a.item_id = b.item_id AND a.neighbor_id = b.neighbor_id
      GROUP BY a.item_id)
SELECT i.item_id, coalesce(o.overlap, 0)::INT AS overlap, 100.0 * coalesce(o.overlap, 0) / 10 AS overlap_pct
FROM both_items i LEFT JOIN o USING (item_id)
"""

_PAIR_SCORES = f"""
WITH base AS (WITH {vectors_cte("enc_base_v2")} SELECT * FROM vn),
small AS (WITH {vectors_cte("enc_small_v1")} SELECT * FROM vn),
sc AS (SELECT p.id_a, p.id_b,
              CASE WHEN a.n > 0 AND b.n > 0 THEN list_dot_product(a.e, b.e) / (a.n * b.n)
                   WHEN a.n IS NOT NULL AND b.n IS NOT NULL THEN 0.0 END AS enc_base_v2,
              CASE WHEN c.n > 0 AND d.n > 0 THEN list_dot_product(c.e, d.e) / (c.n * d.n)
                   WHEN c.n IS NOT NULL AND d.n IS NOT NULL THEN 0.0 END AS enc_small_v1
       FROM title_pairs p
       LEFT JOIN base a ON a.item_id = p.id_a LEFT JOIN base b ON b.item_id = p.id_b
       LEFT JOIN small c ON c.item_id = p.id_a LEFT JOIN small d ON d.item_id = p.id_b)
"""

PAIR_SCORES_BY_MODEL_SQL = _PAIR_SCORES + "SELECT * FROM sc"

MODEL_DISAGREEMENTS_SQL = _PAIR_SCORES + """
SELECT DISTINCT id_a, id_b, enc_base_v2, enc_small_v1, abs(enc_base_v2 - enc_small_v1) AS gap
FROM sc WHERE enc_base_v2 IS NOT NULL AND enc_small_v1 IS NOT NULL
ORDER BY gap DESC, id_a, id_b LIMIT 20
"""
