"""Catalogue, metadata and text-similarity jobs over the movies and credits tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.functions.text import TOKEN_PATTERN, english_stop_words, normalize_name, tokens
from encorec.operators import catalog
from encorec.operators import similarity as sim
from encorec.operators.relational import top_k
from encorec.session import scratch_path
from encorec.sources import publish, read_published, read_table

NEIGHBOURS = 10


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


# ------------------------------------------------------------------ titles and joins

def title_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exact title resolved to its lowest movie_id, with the number of movies sharing it."""
    return catalog.title_index(_movies(spark, base_dir)).select("title", "movie_id", "n_movies")


TITLE_LOOKUP_SQL = "SELECT title, min(movie_id) AS movie_id, count(*) AS n_movies FROM movies GROUP BY title"

DEDUPE_COLUMNS = ["movie_id", "title", "overview", "vote_average", "vote_count", "popularity"]


def dedupe_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One movie per exact title: the one with the lowest movie_id."""
    return catalog.dedupe_titles(_movies(spark, base_dir), DEDUPE_COLUMNS)


DEDUPE_TITLES_SQL = ("SELECT movie_id, title, overview, vote_average, vote_count, popularity FROM movies "
                     "WHERE movie_id IN (SELECT min(movie_id) FROM movies GROUP BY title)")


def movie_credit_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies inner-joined to credits on movie_id, both titles and the raw cells kept."""
    movies = _movies(spark, base_dir).select("movie_id", "title", "overview", "genres", "keywords")
    credits = read_table(spark, base_dir, "credits").select(
        "movie_id", F.col("title").alias("credits_title"), "cast", "crew")
    return movies.join(credits, "movie_id").select(
        "movie_id", "title", "credits_title", "overview", "genres", "keywords", "cast", "crew")


MOVIE_CREDIT_JOIN_SQL = """
SELECT m.movie_id, m.title, c.title AS credits_title, m.overview, m.genres, m.keywords, c."cast", c.crew
FROM movies m JOIN credits c ON m.movie_id = c.movie_id
"""


# ------------------------------------------------------------------ parsed credits and metadata

def parse_credit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed cast and crew record lists of every credits row, with parse flags."""
    return catalog.parse_credits(read_table(spark, base_dir, "credits"))


def director_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first crew member with job exactly 'Director', and how many such records exist."""
    parsed = catalog.parse_credits(read_table(spark, base_dir, "credits"))
    return parsed.select("movie_id", catalog.director(F.col("crew")).alias("director"),
                         catalog.n_directors(F.col("crew")).alias("n_directors"))


def top_cast_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three cast names in billing order ([] for missing or unparseable cells)."""
    parsed = catalog.parse_credits(read_table(spark, base_dir, "credits"))
    return parsed.select("movie_id", catalog.first_names(F.col("cast"), 3).alias("top_cast"))


def _parsed_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.parsed_metadata(_movies(spark, base_dir), read_table(spark, base_dir, "credits"))


def normalize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased, space-free genre, keyword, top-cast and director names per movie."""
    return catalog.normalized_metadata(_parsed_metadata(spark, base_dir))


def metadata_soup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bag-of-names text per movie: keywords, cast, director, genres."""
    return catalog.metadata_soup(catalog.normalized_metadata(_parsed_metadata(spark, base_dir)))


CURATED_COLUMNS = ["movie_id", "title", "overview", "genres", "keywords", "cast_names", "director",
                   "vote_average", "vote_count", "popularity"]
PARSED_CELLS = ["genres", "keywords", "cast", "crew"]


def curate_catalog(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined cells) from the parsed movie-credits join."""
    curated = parsed.select(
        "movie_id", "title", "overview",
        F.coalesce(F.transform("__genres", lambda r: r["name"]), F.array().cast("array<string>")).alias("__g"),
        F.coalesce(F.transform("__keywords", lambda r: r["name"]), F.array().cast("array<string>")).alias("__k"),
        catalog.first_names(F.col("__cast"), 1 << 30).alias("cast_names"),
        catalog.director(F.col("__crew")).alias("director"),
        "vote_average", "vote_count", "popularity",
    ).select(
        "movie_id", "title", "overview",
        F.filter("__g", lambda n: n.isNotNull()).alias("genres"),
        F.filter("__k", lambda n: n.isNotNull()).alias("keywords"),
        "cast_names", "director", "vote_average", "vote_count", "popularity")
    bad = F.array(*[F.when(F.col(f"__{c}").isNull(), F.lit(c)) for c in PARSED_CELLS])
    quarantine = parsed.select("movie_id", F.explode(F.filter(bad, lambda c: c.isNotNull())).alias("column_name"))
    return curated.select(*CURATED_COLUMNS), quarantine.withColumn("reason", F.lit("unparseable cell"))


def movie_catalog_ingest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Curated one-row-per-movie catalogue with parsed lists, written with its quarantine of
    unparseable cells; returns the committed curated table."""
    curated, quarantine = curate_catalog(_parsed_metadata(spark, base_dir))
    root = out_path or scratch_path(spark, "movie-catalog")
    publish(curated, f"{root}/curated")
    publish(quarantine, f"{root}/quarantine")
    return read_published(spark, f"{root}/curated")


# ------------------------------------------------------------------ tokens and vectors

def overview_tokens(movies: DataFrame, stop_words=None) -> DataFrame:
    return movies.select("movie_id", tokens(F.col("overview"), stop_words).alias("tokens"))


def tokenize_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens of each overview without stop words, in order."""
    t = overview_tokens(_movies(spark, base_dir))
    return t.select("movie_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def overview_tfidf(movies: DataFrame, stop_words=None) -> DataFrame:
    """Unit-length TF-IDF vectors of the overviews (N counts every movie)."""
    n_docs = movies.count()
    counts = sim.term_counts(overview_tokens(movies, stop_words), "movie_id", "tokens")
    return sim.tfidf(counts, n_docs, "movie_id")


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overview TF-IDF weights per (movie, term) in long form."""
    return overview_tfidf(_movies(spark, base_dir))


def soup_counts(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    soup = catalog.metadata_soup(catalog.normalized_metadata(_parsed_metadata(spark, base_dir)))
    toks = soup.select("movie_id", tokens(F.col("soup"), stop_words).alias("tokens"))
    return sim.term_counts(toks, "movie_id", "tokens")


def count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts of each movie's metadata soup in long form."""
    return soup_counts(spark, base_dir)


def text_vectors(texts: DataFrame, tokenizer: Callable[[Column], Column], id_col: str = "movie_id",
                 text_col: str = "text") -> DataFrame:
    """Unit-length TF-IDF weights of the tokens that ``tokenizer`` makes of each text.

    ``tokenizer`` turns a text column into a column of token lists, with built-in functions or a UDF.
    Its tokens are used as they are.
    """
    counts = sim.term_counts(texts.select(id_col, tokenizer(F.col(text_col)).alias("tokens")), id_col, "tokens")
    return sim.tfidf(counts, texts.count(), id_col)


def split_at_spaces(text: Column) -> Column:
    """Tokens between single spaces (U+0020), so that hyphenated names stay whole."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def custom_tokenizer_vectors(spark: SparkSession, base_dir: str,
                             tokenizer: Callable[[Column], Column] = split_at_spaces) -> DataFrame:
    """Term weights of each movie's metadata text with a tokenizer of the caller's choice."""
    return text_vectors(metadata_soup(spark, base_dir).withColumnRenamed("soup", "text"), tokenizer)


def soup_token_collisions(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Metadata terms that two or more different names give, with those names and the movies affected."""
    parsed = _parsed_metadata(spark, base_dir)
    names = F.concat(*[F.coalesce(catalog.first_names(F.col(c), k), F.array().cast("array<string>"))
                       for c in ("__keywords", "__cast", "__genres")], F.array(catalog.director(F.col("__crew"))))
    given = parsed.select(F.explode(names).alias("name")).filter("name IS NOT NULL").distinct()
    terms = given.select("name", F.explode(F.array_distinct(tokens(normalize_name(F.col("name"))))).alias("term"))
    shared = terms.groupBy("term").agg(F.array_sort(F.collect_list("name")).alias("names"),
                                       F.count(F.lit(1)).alias("n_names")).filter("n_names > 1")
    movies = soup_counts(spark, base_dir).groupBy("term").agg(F.count(F.lit(1)).alias("n_movies"))
    return shared.join(movies, "term").select("term", "names", "n_names", "n_movies")


def _pairs_out(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("score") > 0).select(F.col("a").alias("movie_a"), F.col("b").alias("movie_b"), "score")


def overview_similarity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie pair sharing an overview term, with its TF-IDF cosine."""
    return _pairs_out(sim.pair_scores(overview_tfidf(_movies(spark, base_dir)), "movie_id"))


def metadata_unit_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = soup_counts(spark, base_dir).withColumn("__c", F.col("count").cast("double"))
    return sim.unit_length(counts, "movie_id", "__c")


def metadata_cosine_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie pair sharing a metadata term, with the cosine of their term counts."""
    return _pairs_out(sim.pair_scores(metadata_unit_vectors(spark, base_dir), "movie_id"))


def _recommendations(pairs: DataFrame, items: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    ranked = sim.top_neighbours(pairs, items, "movie_id", NEIGHBOURS, queries)
    return ranked.select(F.col("a").alias("movie_id"), "rank", F.col("b").alias("similar_movie_id"), "score")


def overview_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every movie, the ten most similar other movies by overview TF-IDF cosine."""
    movies = _movies(spark, base_dir)
    pairs = sim.nearest_by_blocks(overview_tfidf(movies), "movie_id", NEIGHBOURS)
    return _recommendations(pairs, movies.select("movie_id"))


def metadata_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every movie with credits, the ten most similar others by metadata term cosine."""
    vectors = metadata_unit_vectors(spark, base_dir)
    items = _parsed_metadata(spark, base_dir).select("movie_id")
    pairs = sim.nearest_by_blocks(vectors, "movie_id", NEIGHBOURS)
    return _recommendations(pairs, items)


def query_titles(movies: DataFrame, n: int = 50) -> DataFrame:
    """Titles of the ``n`` movies with the most votes (ties to the lower movie_id)."""
    return top_k(movies.select("movie_id", "title", "vote_count"), n,
                 [F.col("vote_count").desc(), F.col("movie_id").asc()]).select("title").distinct()


def similar_movies_by_title(spark: SparkSession, base_dir: str, titles: DataFrame | None = None) -> DataFrame:
    """Ten most similar movies by overview for each title of a query list (default: the
    titles of the 50 most-voted movies). Titles resolve to their lowest movie_id; the
    query items are picked before the term join, so only their rows are joined."""
    movies = _movies(spark, base_dir)
    titles = titles if titles is not None else query_titles(movies)
    index = catalog.title_index(movies)
    q = titles.join(index, "title").select(F.col("title").alias("query_title"), "movie_id")
    vectors = overview_tfidf(movies)
    left = vectors.join(q.select("movie_id").distinct(), "movie_id", "left_semi")
    pairs = sim.pair_scores(vectors, "movie_id", left=left)
    ranked = _recommendations(pairs, movies.select("movie_id"), q.select("movie_id"))
    names = movies.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return (q.join(ranked, "movie_id").join(names, "similar_movie_id")
            .select("query_title", "rank", "similar_movie_id", "similar_title", "score"))


def approx_similar_movies(spark: SparkSession, base_dir: str, max_df_share: float = 0.05,
                          min_max_df: int = 20) -> DataFrame:
    """Approximate overview neighbours: terms held by more than max(min_max_df,
    max_df_share * N) movies are dropped from the join, which bounds the pairs any one term
    can generate. Scores use the full TF-IDF weights of the remaining terms."""
    movies = _movies(spark, base_dir)
    n = movies.count()
    vectors = sim.cap_document_frequency(overview_tfidf(movies), max(min_max_df, int(max_df_share * n)))
    pairs = sim.both_ways(sim.pair_scores(vectors, "movie_id"))
    return _recommendations(pairs, movies.select("movie_id"))


# ------------------------------------------------------------------ SQL oracles

_STOP_SQL = "[" + ", ".join(f"'{w}'" for w in english_stop_words()) + "]"
_TOKENS_SQL = (f"list_filter(regexp_extract_all(lower(coalesce(overview, '')), '{TOKEN_PATTERN}'), "
               f"lambda t: NOT list_contains({_STOP_SQL}, t))")

TOKENIZE_OVERVIEW_SQL = f"""
SELECT movie_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM (SELECT movie_id, {_TOKENS_SQL} AS tokens FROM movies)
"""

_TFIDF_CTE = f"""
toks AS (SELECT movie_id, unnest({_TOKENS_SQL}) AS term FROM movies),
tf AS (SELECT movie_id, term, count(*) AS tf FROM toks GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT tf.movie_id, tf.term, tf.tf, dfs.df,
               tf.tf * (ln((1 + (SELECT count(*) FROM movies)) / (1 + dfs.df)) + 1) AS w
        FROM tf JOIN dfs USING (term)),
vec AS (SELECT movie_id, term, tf, df, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM raw)
"""

TFIDF_VECTORS_SQL = f"WITH {_TFIDF_CTE} SELECT movie_id, term, tf, df, weight FROM vec"

OVERVIEW_SIMILARITY_PAIRS_SQL = f"""
WITH {_TFIDF_CTE}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.weight * b.weight) AS score
FROM vec a JOIN vec b ON a.term = b.term AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING sum(a.weight * b.weight) > 0
"""

OVERVIEW_RECOMMENDATIONS_SQL = f"""
WITH {_TFIDF_CTE},
p AS (SELECT a.movie_id AS x, b.movie_id AS y, sum(a.weight * b.weight) AS score
      FROM vec a JOIN vec b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY 1, 2),
d AS (SELECT m1.movie_id AS x, m2.movie_id AS y, coalesce(p.score, 0.0) AS score
      FROM movies m1 JOIN movies m2 ON m1.movie_id <> m2.movie_id
      LEFT JOIN p ON p.x = m1.movie_id AND p.y = m2.movie_id),
r AS (SELECT x, y, score, row_number() OVER (PARTITION BY x ORDER BY round(score, 9) DESC, y) AS rank FROM d)
SELECT x AS movie_id, CAST(rank AS INTEGER) AS rank, y AS similar_movie_id, score FROM r WHERE rank <= 10
"""

SIMILAR_MOVIES_BY_TITLE_SQL = f"""
WITH {_TFIDF_CTE},
q AS (SELECT DISTINCT m.title AS query_title, (SELECT min(movie_id) FROM movies x WHERE x.title = m.title) AS qid
      FROM (SELECT title FROM movies ORDER BY vote_count DESC, movie_id LIMIT 50) m),
p AS (SELECT a.movie_id AS x, b.movie_id AS y, sum(a.weight * b.weight) AS score
      FROM vec a JOIN vec b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY 1, 2),
d AS (SELECT q.query_title, m2.movie_id AS y, m2.title AS similar_title, coalesce(p.score, 0.0) AS score
      FROM q JOIN movies m2 ON q.qid <> m2.movie_id
      LEFT JOIN p ON p.x = q.qid AND p.y = m2.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_title ORDER BY round(score, 9) DESC, y) AS rank FROM d)
SELECT query_title, CAST(rank AS INTEGER) AS rank, y AS similar_movie_id, similar_title, score FROM r WHERE rank <= 10
"""


def metadata_similar_by_title(spark: SparkSession, base_dir: str, titles: DataFrame | None = None) -> DataFrame:
    """Ten most similar movies by metadata (keywords, cast, director, genres) for each title of
    a query list (default: the titles of the 50 most-voted movies with credits). Titles
    resolve to the lowest movie_id among movies with credits; query items are picked before
    the term join."""
    parsed = _parsed_metadata(spark, base_dir).select("movie_id", "title", "vote_count")
    titles = titles if titles is not None else query_titles(parsed)
    index = catalog.title_index(parsed)
    q = titles.join(index, "title").select(F.col("title").alias("query_title"), "movie_id")
    vectors = metadata_unit_vectors(spark, base_dir)
    left = vectors.join(q.select("movie_id").distinct(), "movie_id", "left_semi")
    pairs = sim.pair_scores(vectors, "movie_id", left=left)
    ranked = _recommendations(pairs, parsed.select("movie_id"), q.select("movie_id"))
    names = parsed.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return (q.join(ranked, "movie_id").join(names, "similar_movie_id")
            .select("query_title", "rank", "similar_movie_id", "similar_title", "score"))
