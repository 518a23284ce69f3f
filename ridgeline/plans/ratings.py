"""Text-similarity, rating-similarity, recommendation and evaluation jobs.

Inputs: ``item_texts`` (item records), ``user_ratings`` (rating events) and ``target_users``.
Reused intermediate tables (effective ratings, the text similarity triangle) are written
to the shared folder once per job, which cuts their lineage and lets every later stage read
them instead of recomputing them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import recommend as rec
from ridgeline.operators import similarity as sim
from ridgeline.functions.text import STOP_WORDS
from ridgeline.operators import text
from ridgeline.operators.rules import liked_item_rules
from ridgeline.session import materialize, new_output_dir, read_table
from ridgeline.sources.records import items_scan, ratings_scan
from ridgeline.sources.sinks import write_ranked_lists, write_triangle

HYBRID_WEIGHT = 0.5
USER_THRESHOLD = 0.1
SPLIT_SEED = 0


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialize(df)


def _items(spark, tables_dir) -> DataFrame:
    return items_scan(read_table(spark, tables_dir, "item_texts"))


def _ratings(spark, tables_dir) -> DataFrame:
    return _checkpoint(spark, ratings_scan(read_table(spark, tables_dir, "user_ratings")))


def _targets(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "target_users").select("user_id").distinct()


def _postings(spark, tables_dir) -> DataFrame:
    return text.term_postings(text.item_tokens(text.clean_item_text(_items(spark, tables_dir))))


def _text_entries(spark, tables_dir) -> DataFrame:
    return _checkpoint(spark, text.similarity_entries(_postings(spark, tables_dir)))


def _content(spark, tables_dir) -> DataFrame:
    """The text similarity triangle (item_a < item_b, sim > 0), materialised once."""
    return _checkpoint(spark, text.content_similarity(_text_entries(spark, tables_dir)))


def _written(spark: SparkSession, triangle: DataFrame, name: str) -> DataFrame:
    """Write a triangle as lines 'a,b,sim' and return it read back, so that its many pairs are stored once."""
    out = new_output_dir(spark, name)
    write_triangle(triangle, out)
    return text.read_triangle(spark, out)


def _hybrid(spark, tables_dir, ratings: DataFrame) -> DataFrame:
    return _checkpoint(spark, sim.hybrid_similarity(ratings, _content(spark, tables_dir), HYBRID_WEIGHT))


# Text ----------------------------------------------------------------------------------------


def items_scan_job(spark, tables_dir):
    return _items(spark, tables_dir)


def clean_item_text_job(spark, tables_dir):
    return text.clean_item_text(_items(spark, tables_dir))


def item_tokens_job(spark, tables_dir):
    return text.item_tokens(text.clean_item_text(_items(spark, tables_dir)))


def term_postings_job(spark, tables_dir):
    return _postings(spark, tables_dir)


def bm25_scores_job(spark, tables_dir):
    return text.bm25_scores(_checkpoint(spark, _postings(spark, tables_dir)))


def content_similarity_matrix_job(spark, tables_dir):
    """Text similarity triangle, also written as CSV lines 'a,b,sim'."""
    return _written(spark, text.content_similarity(_text_entries(spark, tables_dir)), "content_similarity")


def item_duplicate_bodies_job(spark, tables_dir):
    """Items whose cleaned text duplicates another item's, with the smallest id of the group."""
    return text.duplicate_item_texts(text.clean_item_text(_items(spark, tables_dir)))


def most_similar_items_job(spark, tables_dir):
    return text.closest_items(_text_entries(spark, tables_dir), k=1)


def similarity_file_roundtrip_job(spark, tables_dir):
    """Write the text triangle as 'a,b,sim' lines and load it back as a symmetric similarity."""
    triangle = text.content_similarity(_text_entries(spark, tables_dir))
    return text.symmetric_with_diagonal(_written(spark, triangle, "similarity_roundtrip"))


# Ratings -------------------------------------------------------------------------------------


def ratings_scan_job(spark, tables_dir):
    return ratings_scan(read_table(spark, tables_dir, "user_ratings"))


def liked_item_rules_job(spark, tables_dir):
    """Who likes these items also likes that one."""
    return liked_item_rules(_ratings(spark, tables_dir))


def item_cosine_job(spark, tables_dir):
    return sim.item_cosine(_ratings(spark, tables_dir))


def similar_item_ids_job(spark, tables_dir):
    requested = read_table(spark, tables_dir, "item_texts").select("item_id").distinct()
    return sim.similar_item_ids(_ratings(spark, tables_dir), requested, min_sim=0.0)


def similarity_lookup_job(spark, tables_dir):
    return sim.similarity_lookup(_content(spark, tables_dir), _ratings(spark, tables_dir))


def hybrid_similarity_matrix_job(spark, tables_dir):
    """Hybrid similarity triangle at weight 0.5, also written as CSV lines 'a,b,sim'."""
    hybrid = sim.hybrid_similarity(_ratings(spark, tables_dir), _content(spark, tables_dir), HYBRID_WEIGHT)
    return _written(spark, hybrid, "hybrid_similarity")


def user_pearson_job(spark, tables_dir):
    return sim.user_pearson(_ratings(spark, tables_dir), users=_targets(spark, tables_dir))


def user_loglikelihood_job(spark, tables_dir):
    return sim.user_loglikelihood(_ratings(spark, tables_dir), users=_targets(spark, tables_dir))


def user_neighborhood_job(spark, tables_dir):
    pearson = sim.user_pearson(_ratings(spark, tables_dir), users=_targets(spark, tables_dir))
    return sim.user_neighborhood(pearson, USER_THRESHOLD)


def holdout_split_job(spark, tables_dir):
    return rec.holdout_split(_ratings(spark, tables_dir), seed=SPLIT_SEED)


def item_rating_profile_job(spark, tables_dir):
    """Per item: number of raters and the mean and range of its effective ratings."""
    return rec.item_rating_profile(_ratings(spark, tables_dir))


# Recommendations -------------------------------------------------------------------------


def _target_ratings(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    return ratings.join(targets, "user_id")


def cosine_recommendations_job(spark, tables_dir):
    ratings = _ratings(spark, tables_dir)
    mine = _target_ratings(ratings, _targets(spark, tables_dir))
    rated = mine.select("item_id").distinct()
    cos = sim.item_cosine_pairs(ratings, rated)
    est = rec.item_cosine_estimates(mine, cos, sim.defined_items(ratings), rec.rating_bounds(ratings))
    return rec.top_n(rec.unrated(est, mine), 100)


def _item_based_recs(ratings, mine, triangle, n):
    est = rec.item_based_estimates(mine, text.both_ways(triangle), rec.rating_bounds(ratings))
    return rec.top_n(rec.unrated(est, mine), n)


def content_recommendations_job(spark, tables_dir):
    ratings = _ratings(spark, tables_dir)
    # stored, so that Spark knows how few these are and needn't move all estimates to drop rated items
    mine = _checkpoint(spark, _target_ratings(ratings, _targets(spark, tables_dir)))
    est = rec.text_based_estimates(mine, _text_entries(spark, tables_dir), rec.rating_bounds(ratings))
    return rec.top_n(est, 10)


def hybrid_recommendations_job(spark, tables_dir):
    """Top-10 with the hybrid similarity, written as one ranked list per user."""
    ratings = _ratings(spark, tables_dir)
    mine = _target_ratings(ratings, _targets(spark, tables_dir))
    recs = _checkpoint(spark, _item_based_recs(ratings, mine, _hybrid(spark, tables_dir, ratings), 10))
    write_ranked_lists(recs, new_output_dir(spark, "hybrid_recommendations"))
    return recs


def user_based_recommendations_job(spark, tables_dir):
    """Top-10 from Pearson neighbors (>= 0.1), written as one ranked list per user."""
    ratings = _ratings(spark, tables_dir)
    targets = _targets(spark, tables_dir)
    neighbors = sim.user_neighborhood(sim.user_pearson(ratings, users=targets), USER_THRESHOLD)
    est = rec.user_based_estimates(neighbors, ratings, rec.rating_bounds(ratings))
    recs = _checkpoint(spark, rec.top_n(rec.unrated(est, _target_ratings(ratings, targets)), 10))
    write_ranked_lists(recs, new_output_dir(spark, "user_based_recommendations"))
    return recs


def item_pearson_batch_recommendations_job(spark, tables_dir):
    """Batch top-10 with mean-centered item cosine pruned to each item's 100 best neighbors."""
    ratings = _ratings(spark, tables_dir)
    targets = _targets(spark, tables_dir)
    centered = sim.centered_ratings(ratings)
    pairs = sim.cosine_from_dots(sim.item_dot_products(centered), sim.item_norms(centered))
    kept = sim.top_neighbors(pairs, 100)
    neighbors = kept.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("other_id"), "sim")
    mine = _target_ratings(ratings, targets)
    est = rec.item_based_estimates(mine, neighbors, bounds=None, absolute_denominator=True)
    recs = _checkpoint(spark, rec.top_n(rec.unrated(est, mine), 10))
    write_ranked_lists(recs, new_output_dir(spark, "item_pearson_batch_recommendations"))
    return recs


# Hold-out evaluation -----------------------------------------------------------------------


def _split(spark, tables_dir):
    ratings = _ratings(spark, tables_dir)
    split = _checkpoint(spark, rec.holdout_split(ratings, seed=SPLIT_SEED))
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return ratings, train, test


def _asked_pairs(test, train):
    """The item pairs (test item, training item of the same user) whose similarity an evaluation needs."""
    rated = train.select("user_id", F.col("item_id").alias("item_a"))
    pairs = rated.join(test.select("user_id", F.col("item_id").alias("item_b")), "user_id").where("item_a != item_b")
    return pairs.select("item_a", "item_b").distinct()


def _evaluate_item_based(train, test, pairs, support=None):
    similar = pairs.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("other_id"), "sim")
    est = rec.requested_item_estimates(test, train, similar, rec.rating_bounds(train), support=support)
    return rec.rmse(est, test)


def evaluate_item_content_job(spark, tables_dir):
    _, train, test = _split(spark, tables_dir)
    est = rec.text_based_estimates(train, _text_entries(spark, tables_dir), rec.rating_bounds(train), requested=test)
    return rec.rmse(est, test)


def evaluate_item_hybrid_job(spark, tables_dir):
    """The hybrid rescales whole rows of both similarities, so here all pairs are needed."""
    ratings, train, test = _split(spark, tables_dir)
    hybrid = text.both_ways(_hybrid(spark, tables_dir, ratings)).toDF("item_a", "item_b", "sim")
    return _evaluate_item_based(train, test, hybrid)


def evaluate_item_cosine_job(spark, tables_dir):
    """Cosine from all effective ratings, estimates from the training ratings."""
    ratings, train, test = _split(spark, tables_dir)
    cos = sim.requested_item_cosine(ratings, _asked_pairs(test, train))
    return _evaluate_item_based(train, test, cos, rec.cosine_support(train, sim.defined_items(ratings)))


def _evaluate_user_based(train, test, user_sim):
    neighbors = sim.user_neighborhood(user_sim, USER_THRESHOLD)
    return rec.rmse(rec.requested_user_estimates(test, neighbors, train, rec.rating_bounds(train)), test)


def evaluate_user_pearson_job(spark, tables_dir):
    """Pearson over co-rated training ratings between test users and training users."""
    _, train, test = _split(spark, tables_dir)
    test_users = test.select("user_id").distinct()
    return _evaluate_user_based(train, test, sim.user_pearson(train, users=test_users, others=train))


def evaluate_user_loglikelihood_job(spark, tables_dir):
    """Log-likelihood from all effective ratings; neighbors must have training ratings."""
    ratings, train, test = _split(spark, tables_dir)
    test_users = test.select("user_id").distinct()
    train_users = train.select("user_id").distinct()
    return _evaluate_user_based(train, test, sim.user_loglikelihood(ratings, users=test_users, others=train_users))


# Reference SQL (DuckDB) over the input tables, used by the tests -------------------------

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"

ITEMS_SCAN_SQL = r"""
SELECT item_id, regexp_replace(arg_max(body, record_no), '\r\n|\r|\n', '', 'g') AS text
FROM item_texts GROUP BY item_id
"""

_NUMREF = "'&#([xX][0-9a-fA-F]+|[0-9]+);'"

CLEAN_ITEM_TEXT_SQL = f"""
WITH s AS (
  SELECT item_id,
         replace(replace(replace(replace(replace(
           regexp_replace(lower(text), '<[^>]*>', '', 'g'),
           '&amp;', chr(57344)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', '''') AS t
  FROM ({ITEMS_SCAN_SQL})),
p AS (
  SELECT item_id, regexp_split_to_array(t, {_NUMREF}) AS parts,
         list_transform(regexp_extract_all(t, {_NUMREF}, 1),
           lambda r: CASE WHEN lower(r[1]) = 'x' THEN chr(CAST('0x' || r[2:] AS INTEGER))
                          ELSE chr(CAST(r AS INTEGER)) END) AS refs
  FROM s)
SELECT item_id,
       replace(array_to_string(list_transform(range(1, len(parts) + 1),
                                              lambda i: parts[i] || coalesce(refs[i], '')), ''),
               chr(57344), '&') AS text
FROM p
"""

ITEM_TOKENS_SQL = f"""
SELECT item_id, CAST(pos - 1 AS INTEGER) AS token_pos, term FROM (
  SELECT item_id, unnest(toks) AS term, generate_subscripts(toks, 1) AS pos FROM (
    SELECT item_id,
           list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'),
                       lambda w: NOT list_contains({_STOP_LIST}, w)) AS toks
    FROM ({CLEAN_ITEM_TEXT_SQL})))
"""

TERM_POSTINGS_SQL = f"""
WITH t AS ({ITEM_TOKENS_SQL}),
tf AS (SELECT term, item_id, COUNT(*) AS tf FROM t GROUP BY term, item_id),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
dl AS (SELECT item_id, COUNT(*) AS dl FROM t GROUP BY item_id)
SELECT term, item_id, tf, df, dl FROM tf JOIN df USING (term) JOIN dl USING (item_id)
"""

BM25_SCORES_SQL = f"""
WITH p AS ({TERM_POSTINGS_SQL}),
st AS (SELECT COUNT(*)::DOUBLE AS n, AVG(dl) AS avgdl FROM (SELECT DISTINCT item_id, dl FROM p)),
w AS (SELECT term, item_id, tf,
             ln(1 + (st.n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (1 - 0.75 + 0.75 * dl / st.avgdl)) AS w
      FROM p, st)
SELECT q.item_id AS query_id, d.item_id AS item_id, SUM(q.tf * d.w) AS score
FROM w q JOIN w d USING (term) GROUP BY q.item_id, d.item_id
"""

CONTENT_SIMILARITY_SQL = f"""
WITH s AS ({BM25_SCORES_SQL}),
n AS (SELECT s.query_id, s.item_id, s.score / d.score AS n
      FROM s JOIN s d ON d.query_id = s.query_id AND d.item_id = s.query_id
      WHERE s.query_id <> s.item_id)
SELECT least(query_id, item_id) AS item_a, greatest(query_id, item_id) AS item_b, SUM(n) / 2 AS sim
FROM n GROUP BY 1, 2 HAVING SUM(n) / 2 > 0
"""

MOST_SIMILAR_ITEMS_SQL = f"""
WITH c AS ({CONTENT_SIMILARITY_SQL}),
b AS (SELECT item_a AS item_id, item_b AS other_id, sim FROM c
      UNION ALL SELECT item_b, item_a, sim FROM c)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 9) DESC, other_id) AS INTEGER) AS rank,
       other_id, sim
FROM b QUALIFY rank <= 1
"""

SIMILARITY_FILE_ROUNDTRIP_SQL = f"""
WITH c AS ({CONTENT_SIMILARITY_SQL}),
b AS (SELECT item_a, item_b, sim FROM c UNION ALL SELECT item_b, item_a, sim FROM c)
SELECT item_a, item_b, sim FROM b
UNION ALL SELECT DISTINCT item_a, item_a, 1.0::DOUBLE FROM b
"""

RATINGS_SCAN_SQL = """
SELECT user_id, item_id, rating FROM user_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
"""

_COS_PAIRS = f"""
  WITH r AS ({RATINGS_SCAN_SQL}),
  nr AS (SELECT item_id, sqrt(SUM(rating * rating)) AS norm FROM r GROUP BY item_id),
  d AS (SELECT a.item_id AS item_a, b.item_id AS item_b, SUM(a.rating * b.rating) AS dot
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
  SELECT item_a, item_b, dot / (na.norm * nb.norm) AS sim
  FROM d JOIN nr na ON na.item_id = item_a JOIN nr nb ON nb.item_id = item_b
  WHERE na.norm > 0 AND nb.norm > 0
"""

ITEM_COSINE_SQL = f"SELECT * FROM ({_COS_PAIRS}) WHERE item_a < item_b"

_DEFINED_ITEMS = f"""
  SELECT item_id FROM ({RATINGS_SCAN_SQL}) GROUP BY item_id HAVING sqrt(SUM(rating * rating)) > 0
"""

SIMILAR_ITEM_IDS_SQL = f"""
WITH c AS ({_DEFINED_ITEMS}), req AS (SELECT DISTINCT item_id FROM item_texts WHERE item_id IN (SELECT item_id FROM c)),
cos AS ({_COS_PAIRS})
SELECT req.item_id, c.item_id AS other_id FROM req, c
WHERE NOT EXISTS (SELECT 1 FROM cos WHERE cos.item_a = req.item_id AND cos.item_b = c.item_id AND cos.sim < -1e-12)
"""

SIMILARITY_LOOKUP_SQL = f"""
WITH p AS ({CONTENT_SIMILARITY_SQL}), cos AS ({_COS_PAIRS}), c AS ({_DEFINED_ITEMS})
SELECT p.item_a, p.item_b,
       CASE WHEN p.item_a IN (SELECT item_id FROM c) AND p.item_b IN (SELECT item_id FROM c)
            THEN coalesce(cos.sim, 0.0) END AS sim
FROM p LEFT JOIN cos ON cos.item_a = p.item_a AND cos.item_b = p.item_b
"""

_PEARSON_SUMS = f"""
  WITH r AS ({RATINGS_SCAN_SQL}), t AS (SELECT DISTINCT user_id FROM target_users)
  SELECT a.user_id AS user_a, b.user_id AS user_b, COUNT(*)::DOUBLE AS n,
         SUM(a.rating) AS sx, SUM(b.rating) AS sy, SUM(a.rating * b.rating) AS sxy,
         SUM(a.rating * a.rating) AS sxx, SUM(b.rating * b.rating) AS syy
  FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id <> b.user_id
  WHERE a.user_id IN (SELECT user_id FROM t) GROUP BY 1, 2
"""

USER_PEARSON_SQL = f"""
SELECT user_a, user_b,
       greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) AS sim
FROM ({_PEARSON_SUMS})
WHERE n * sxx - sx * sx > 1e-9 * n * sxx AND n * syy - sy * sy > 1e-9 * n * syy
"""

USER_NEIGHBORHOOD_SQL = f"SELECT * FROM ({USER_PEARSON_SQL}) WHERE sim >= 0.1 - 1e-12"

USER_LOGLIKELIHOOD_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, item_id FROM ({RATINGS_SCAN_SQL})),
tot AS (SELECT COUNT(DISTINCT item_id)::DOUBLE AS n FROM r),
cnt AS (SELECT user_id, COUNT(*)::DOUBLE AS c FROM r GROUP BY user_id),
k AS (SELECT a.user_id AS user_a, b.user_id AS user_b, COUNT(*)::DOUBLE AS k11
      FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id <> b.user_id
      WHERE a.user_id IN (SELECT user_id FROM target_users) GROUP BY 1, 2),
t AS (SELECT user_a, user_b, k11, ca.c AS ca, cb.c AS cb, tot.n AS n
      FROM k JOIN cnt ca ON ca.user_id = user_a JOIN cnt cb ON cb.user_id = user_b, tot),
g AS (SELECT user_a, user_b, greatest(0.0, 2 * (
        CASE WHEN k11 > 0 THEN k11 * ln(k11 * n / (ca * cb)) ELSE 0 END
      + CASE WHEN ca - k11 > 0 THEN (ca - k11) * ln((ca - k11) * n / (ca * (n - cb))) ELSE 0 END
      + CASE WHEN cb - k11 > 0 THEN (cb - k11) * ln((cb - k11) * n / ((n - ca) * cb)) ELSE 0 END
      + CASE WHEN n - ca - cb + k11 > 0 THEN (n - ca - cb + k11) * ln((n - ca - cb + k11) * n / ((n - ca) * (n - cb))) ELSE 0 END
      )) AS g FROM t)
SELECT user_a, user_b, 1 - 1 / (1 + g) AS sim FROM g
"""

_BOUNDS = f"(SELECT MIN(rating) AS lo, MAX(rating) AS hi FROM ({RATINGS_SCAN_SQL}))"


def _top_n_sql(estimates: str, n: int) -> str:
    return f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM ({estimates}) QUALIFY rank <= {n}
"""


COSINE_RECOMMENDATIONS_SQL = _top_n_sql(f"""
  WITH r AS ({RATINGS_SCAN_SQL}), cos AS ({_COS_PAIRS}), c AS ({_DEFINED_ITEMS}),
  mine AS (SELECT * FROM r WHERE user_id IN (SELECT user_id FROM target_users)),
  sup AS (SELECT user_id, COUNT(*) AS n FROM mine WHERE item_id IN (SELECT item_id FROM c) GROUP BY user_id),
  s AS (SELECT m.user_id, cos.item_b AS item_id, SUM(cos.sim * m.rating) AS num, SUM(cos.sim) AS den
        FROM mine m JOIN cos ON cos.item_a = m.item_id GROUP BY 1, 2)
  SELECT s.user_id, s.item_id, least(b.hi, greatest(b.lo, num / den)) AS score
  FROM s JOIN sup USING (user_id), {_BOUNDS} b
  WHERE sup.n >= 2 AND abs(den) > 1e-12
    AND NOT EXISTS (SELECT 1 FROM mine x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
""", 100)

CONTENT_RECOMMENDATIONS_SQL = _top_n_sql(f"""
  WITH r AS ({RATINGS_SCAN_SQL}), c AS ({CONTENT_SIMILARITY_SQL}),
  b2 AS (SELECT item_a AS j, item_b AS i, sim FROM c UNION ALL SELECT item_b, item_a, sim FROM c),
  mine AS (SELECT * FROM r WHERE user_id IN (SELECT user_id FROM target_users)),
  s AS (SELECT m.user_id, b2.i AS item_id, SUM(b2.sim * m.rating) AS num, SUM(b2.sim) AS den, COUNT(*) AS n
        FROM mine m JOIN b2 ON b2.j = m.item_id GROUP BY 1, 2)
  SELECT s.user_id, s.item_id, least(b.hi, greatest(b.lo, num / den)) AS score
  FROM s, {_BOUNDS} b
  WHERE n >= 2 AND abs(den) > 1e-12
    AND NOT EXISTS (SELECT 1 FROM mine x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
""", 10)

USER_BASED_RECOMMENDATIONS_SQL = _top_n_sql(f"""
  WITH r AS ({RATINGS_SCAN_SQL}), nb AS ({USER_NEIGHBORHOOD_SQL}),
  s AS (SELECT nb.user_a AS user_id, r.item_id, SUM(nb.sim * r.rating) AS num, SUM(nb.sim) AS den, COUNT(*) AS n
        FROM nb JOIN r ON r.user_id = nb.user_b GROUP BY 1, 2)
  SELECT s.user_id, s.item_id, least(b.hi, greatest(b.lo, num / den)) AS score
  FROM s, {_BOUNDS} b
  WHERE n >= 2 AND abs(den) > 1e-12
    AND NOT EXISTS (SELECT 1 FROM r x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
""", 10)

ITEM_PEARSON_BATCH_SQL = _top_n_sql(f"""
  WITH r0 AS ({RATINGS_SCAN_SQL}),
  r AS (SELECT user_id, item_id, rating - AVG(rating) OVER (PARTITION BY item_id) AS c, rating FROM r0),
  nr AS (SELECT item_id, sqrt(SUM(c * c)) AS norm FROM r GROUP BY item_id),
  d AS (SELECT a.item_id AS item_a, b.item_id AS item_b, SUM(a.c * b.c) AS dot
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
  sim AS (SELECT item_a, item_b, dot / (na.norm * nb.norm) AS sim
          FROM d JOIN nr na ON na.item_id = item_a JOIN nr nb ON nb.item_id = item_b
          WHERE na.norm > 0 AND nb.norm > 0),
  kept AS (SELECT * FROM sim QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY round(sim, 9) DESC, item_b) <= 100),
  mine AS (SELECT * FROM r0 WHERE user_id IN (SELECT user_id FROM target_users)),
  s AS (SELECT m.user_id, k.item_b AS item_id, SUM(k.sim * m.rating) AS num, SUM(abs(k.sim)) AS den, COUNT(*) AS n
        FROM mine m JOIN kept k ON k.item_a = m.item_id GROUP BY 1, 2)
  SELECT user_id, item_id, num / den AS score FROM s
  WHERE n >= 2 AND abs(den) > 1e-12
    AND NOT EXISTS (SELECT 1 FROM mine x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
""", 10)

HYBRID_SIMILARITY_SQL = f"""
WITH cat AS ({_DEFINED_ITEMS}),
kc AS (SELECT COUNT(*) AS kc FROM cat),
cos AS ({_COS_PAIRS}),
crow AS (SELECT c.item_id AS a, COUNT(cos.item_b) AS e, MIN(cos.sim) AS mn, MAX(cos.sim) AS mx
         FROM cat c LEFT JOIN cos ON cos.item_a = c.item_id GROUP BY c.item_id),
cr AS (SELECT a,
              least(1.0, coalesce(mn, 1.0), CASE WHEN e + 1 < kc THEN 0.0 ELSE 1.0 END) AS lo,
              greatest(1.0, coalesce(mx, 1.0), CASE WHEN e + 1 < kc THEN 0.0 ELSE 1.0 END) AS hi
       FROM crow, kc),
con AS ({CONTENT_SIMILARITY_SQL}),
sym AS (SELECT item_a AS a, sim FROM con UNION ALL SELECT item_b, sim FROM con),
tr AS (SELECT a, least(1.0, MIN(sim)) AS lo, greatest(1.0, MAX(sim)) AS hi FROM sym GROUP BY a)
SELECT p.item_a, p.item_b,
       {HYBRID_WEIGHT} * (coalesce(cos.sim, 0.0) - cr.lo) / (cr.hi - cr.lo)
       + (1 - {HYBRID_WEIGHT}) * (p.sim - tr.lo) / (tr.hi - tr.lo) AS sim
FROM con p JOIN cr ON cr.a = p.item_a JOIN tr ON tr.a = p.item_a
LEFT JOIN cos ON cos.item_a = p.item_a AND cos.item_b = p.item_b
WHERE p.item_b IN (SELECT item_id FROM cat) AND cr.hi - cr.lo > 1e-9 AND tr.hi - tr.lo > 1e-9
"""

HYBRID_RECOMMENDATIONS_SQL = _top_n_sql(f"""
  WITH r AS ({RATINGS_SCAN_SQL}), c AS ({HYBRID_SIMILARITY_SQL}),
  b2 AS (SELECT item_a AS j, item_b AS i, sim FROM c UNION ALL SELECT item_b, item_a, sim FROM c),
  mine AS (SELECT * FROM r WHERE user_id IN (SELECT user_id FROM target_users)),
  s AS (SELECT m.user_id, b2.i AS item_id, SUM(b2.sim * m.rating) AS num, SUM(b2.sim) AS den, COUNT(*) AS n
        FROM mine m JOIN b2 ON b2.j = m.item_id GROUP BY 1, 2)
  SELECT s.user_id, s.item_id, least(b.hi, greatest(b.lo, num / den)) AS score
  FROM s, {_BOUNDS} b
  WHERE n >= 2 AND abs(den) > 1e-12
    AND NOT EXISTS (SELECT 1 FROM mine x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
""", 10)

ITEM_RATING_PROFILE_SQL = f"""
SELECT item_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating, MIN(rating) AS min_rating,
       MAX(rating) AS max_rating
FROM ({RATINGS_SCAN_SQL}) GROUP BY item_id
"""

ITEM_DUPLICATE_BODIES_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ITEM_TEXT_SQL}) WHERE text <> ''),
g AS (SELECT text, MIN(item_id) AS group_item, COUNT(*) AS n_items FROM c GROUP BY text HAVING COUNT(*) > 1)
SELECT g.group_item, c.item_id, g.n_items FROM c JOIN g USING (text)
"""
