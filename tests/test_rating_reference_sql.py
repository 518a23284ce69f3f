"""Text and rating jobs against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from ridgeline.plans import ratings as R

from compare import assert_same_rows

CASES = [
    (R.items_scan_job, R.ITEMS_SCAN_SQL),
    (R.clean_item_text_job, R.CLEAN_ITEM_TEXT_SQL),
    (R.item_tokens_job, R.ITEM_TOKENS_SQL),
    (R.term_postings_job, R.TERM_POSTINGS_SQL),
    (R.bm25_scores_job, R.BM25_SCORES_SQL),
    (R.content_similarity_matrix_job, R.CONTENT_SIMILARITY_SQL),
    (R.most_similar_items_job, R.MOST_SIMILAR_ITEMS_SQL),
    (R.similarity_file_roundtrip_job, R.SIMILARITY_FILE_ROUNDTRIP_SQL),
    (R.ratings_scan_job, R.RATINGS_SCAN_SQL),
    (R.item_cosine_job, R.ITEM_COSINE_SQL),
    (R.similar_item_ids_job, R.SIMILAR_ITEM_IDS_SQL),
    (R.similarity_lookup_job, R.SIMILARITY_LOOKUP_SQL),
    (R.user_pearson_job, R.USER_PEARSON_SQL),
    (R.user_neighborhood_job, R.USER_NEIGHBORHOOD_SQL),
    (R.user_loglikelihood_job, R.USER_LOGLIKELIHOOD_SQL),
    (R.cosine_recommendations_job, R.COSINE_RECOMMENDATIONS_SQL),
    (R.content_recommendations_job, R.CONTENT_RECOMMENDATIONS_SQL),
    (R.user_based_recommendations_job, R.USER_BASED_RECOMMENDATIONS_SQL),
    (R.item_pearson_batch_recommendations_job, R.ITEM_PEARSON_BATCH_SQL),
    (R.hybrid_similarity_matrix_job, R.HYBRID_SIMILARITY_SQL),
    (R.hybrid_recommendations_job, R.HYBRID_RECOMMENDATIONS_SQL),
    (R.item_rating_profile_job, R.ITEM_RATING_PROFILE_SQL),
    (R.item_duplicate_bodies_job, R.ITEM_DUPLICATE_BODIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rating_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rating_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
