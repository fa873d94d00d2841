import ast
import json
import math
import re

import numpy as np
import pytest
from encorec.plans import movie_text as mt
from encorec.sources import read_table
from tests.oracle import assert_same

CASES = [
    (mt.title_lookup, mt.TITLE_LOOKUP_SQL),
    (mt.dedupe_titles, mt.DEDUPE_TITLES_SQL),
    (mt.movie_credit_join, mt.MOVIE_CREDIT_JOIN_SQL),
    (mt.tokenize_overview, mt.TOKENIZE_OVERVIEW_SQL),
    (mt.tfidf_vectors, mt.TFIDF_VECTORS_SQL),
    (mt.overview_similarity_pairs, mt.OVERVIEW_SIMILARITY_PAIRS_SQL),
    (mt.overview_recommendations, mt.OVERVIEW_RECOMMENDATIONS_SQL),
    (mt.similar_movies_by_title, mt.SIMILAR_MOVIES_BY_TITLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_text_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _py_parse(cell):
    if cell is None:
        return None
    try:
        v = json.loads(cell)
    except ValueError:
        try:
            v = ast.literal_eval(cell)
        except (ValueError, SyntaxError):
            return None
    return v if isinstance(v, list) else None


def _norm(s):
    return s.lower().replace(" ", "")


def test_catalog_ingest_quarantines_bad_cells(spark, sf_dir):
    out = mt.movie_catalog_ingest(spark, sf_dir)
    rows = out.collect()
    assert len(rows) == len({r.movie_id for r in rows})
    credits = read_table(spark, sf_dir, "credits").toPandas().set_index("movie_id")
    bad = [mid for mid, c in credits.iterrows() if _py_parse(c["crew"]) is None]
    by_id = {r.movie_id: r for r in rows}
    for mid in bad:
        if mid in by_id:
            assert by_id[mid].director is None
    for r in rows:
        assert isinstance(r.cast_names, list) and isinstance(r.genres, list)


def test_metadata_recommendations_shape(spark, sf_dir):
    recs = mt.metadata_recommendations(spark, sf_dir).toPandas()
    assert (recs.movie_id != recs.similar_movie_id).all()
    assert recs.groupby("movie_id").size().max() == 10
    assert recs.groupby("movie_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    assert ((recs.score >= 0) & (recs.score <= 1 + 1e-9)).all()


def test_approx_neighbours_are_valid(spark, sf_dir):
    approx = mt.approx_similar_movies(spark, sf_dir).toPandas()
    assert (approx.movie_id != approx.similar_movie_id).all()
    assert approx.groupby("movie_id").size().eq(10).all()
    assert not math.isnan(approx.score.sum())


def test_metadata_lookup_agrees_with_all_movie_lists(spark, sf_dir):
    by_title = mt.metadata_similar_by_title(spark, sf_dir).toPandas()
    every = mt.metadata_recommendations(spark, sf_dir).toPandas()
    index = mt.catalog.title_index(read_table(spark, sf_dir, "movies").join(
        read_table(spark, sf_dir, "credits").select("movie_id"), "movie_id")).toPandas().set_index("title")
    assert len(by_title) > 0
    for title, g in by_title.groupby("query_title"):
        mid = index.loc[title, "movie_id"]
        want = every[every.movie_id == mid].sort_values("rank")
        assert list(g.sort_values("rank").similar_movie_id) == list(want.similar_movie_id)
