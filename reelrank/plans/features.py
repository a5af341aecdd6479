"""Queries over film documents: vocabulary, TF-IDF, similarity, neighbours and title search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import analytics, enrichment, fuzzy, similarity, text
from reelrank.plans import recommenders
from reelrank.plans.recommenders import COLLABORATIVE_STEPS_SQL, SPLIT_STEPS_SQL
from reelrank.plans.study import Study
from reelrank.sources import files


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).documents(False)


def item_documents_with_overview(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).documents(True)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return text.vocabulary(Study(spark, folder).documents(False))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).weights(False)


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.item_similarity(Study(spark, folder).weights(False))


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).similar(False, 10)


def similar_items_with_overview(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).similar(True, 10)


def recommend_content(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).content(5)


def recommend_content_with_overview(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).content(5, overview=True)


def recommend_content_liked(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).content_liked(5)


def recommend_mixed(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).mixed(5)


def recommend_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cascade(5)


def recommend_cascade_with_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Films near each user's collaborative list, where plot summaries count towards nearness."""
    return Study(spark, folder).cascade(5, overview=True)


def user_recommendation_report(spark: SparkSession, folder: str) -> DataFrame:
    return recommenders.report(Study(spark, folder))


def _title_candidates(study: Study) -> DataFrame:
    return study.features.select("item_id", "title").distinct()


def match_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue title with its third character dropped, matched back to the closest title."""
    s = Study(spark, folder)
    candidates = _title_candidates(s)
    return fuzzy.match_titles(fuzzy.misspelt_queries(candidates), candidates, save=s.keep)


def similar_to_title(spark: SparkSession, folder: str) -> DataFrame:
    """For each misspelt query, the five nearest films (documents with overviews) of its match."""
    s = Study(spark, folder)
    candidates = _title_candidates(s)
    matched = fuzzy.match_titles(fuzzy.misspelt_queries(candidates), candidates, save=s.keep).select("query", "item_id")
    near = matched.join(s.similar(True, 5), "item_id").select(
        "query", "rank", "neighbor_id", "similarity"
    )
    return analytics.attach_titles(near, s.titles, id_col="neighbor_id").select(
        "query", "rank", "neighbor_id", "similarity", "title"
    )


def overlap_with_external(neighbors: DataFrame, titles: DataFrame, lists: DataFrame, n: int = 10) -> DataFrame:
    """Per seed, our neighbour titles found among its external list's titles cut before `` (``.

    ``lists`` holds the outside service's lists as received; every list whose seed
    has neighbours gives a row, an empty one too. Output: ``seed_id, n_matches,
    matches`` (titles in rank order).
    """
    seeds = lists.select(F.col("seed_key").try_cast("bigint").alias("item_id")).distinct()
    ours = (
        neighbors.filter(F.col("rank") <= n)
        .join(seeds, "item_id", "left_semi")
        .join(titles.withColumnRenamed("item_id", "neighbor_id"), "neighbor_id", "left")
        .select(F.col("item_id").alias("seed_id"), "rank", "title")
    )
    external = enrichment.flatten_external_lists(lists)
    cut = external.select("seed_id", F.substring_index("title", " (", 1).alias("title")).distinct()
    flagged = ours.join(cut.withColumn("_hit", F.lit(True)), ["seed_id", "title"], "left")
    hits = F.filter(
        F.array_sort(F.collect_list(F.struct("rank", "title", F.coalesce("_hit", F.lit(False)).alias("hit")))),
        lambda x: x["hit"],
    )
    return flagged.groupBy("seed_id").agg(hits.alias("_m")).select(
        "seed_id",
        F.size("_m").cast("int").alias("n_matches"),
        F.transform("_m", lambda x: x["title"]).alias("matches"),
    )


def external_overlap(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return overlap_with_external(s.similar(True, 10), s.titles, s.raw.external_lists)


def approx_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """About ten nearest films of every film, for catalogues too large to compare all pairs."""
    return similarity.approx_similar_items(Study(spark, folder).saved_weights)


def similar_to_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest films of each film that leads the first page of a title search, with titles."""
    s = Study(spark, folder)
    seeds = s.raw.title_search_pages.where("page = 1").select(F.get("results", F.lit(0))["id"].alias("item_id"))
    near = similarity.similar_to_seeds(s.saved_weights, s.documents(False), seeds.where("item_id is not null"))
    titled = near.join(s.titles.withColumnRenamed("item_id", "neighbor_id"), "neighbor_id", "left")
    return titled.select(F.col("item_id").alias("seed_id"), "rank", "neighbor_id", "title", "similarity")


def build_neighbours(study: Study, out_dir: str) -> DataFrame:
    """Documents, weights and neighbour tables of both document variants, saved under ``out_dir``.

    Writes ``similar_items``, ``similar_items_with_overview`` and
    ``vocabulary_sizes`` (one row per variant); returns ``similar_items``.
    """
    spark = study.spark
    for overview, name in ((False, "similar_items"), (True, "similar_items_with_overview")):
        files.write_if_absent(study.similar(overview, 10), f"{out_dir}/{name}")
    sizes = None
    for overview, variant in ((False, "metadata"), (True, "metadata_with_overview")):
        n = text.vocabulary(study.documents(overview)).agg(F.count(F.lit(1)).cast("bigint").alias("n_terms"))
        part = n.select(F.lit(variant).alias("variant"), "n_terms")
        sizes = part if sizes is None else sizes.unionByName(part)
    files.write_if_absent(sizes, f"{out_dir}/vocabulary_sizes")
    return files.read_saved(spark, f"{out_dir}/similar_items", study.similar(False, 10).schema)


def item_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_neighbours(Study(spark, folder), session.run_folder(spark, "neighbours"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

DOCUMENT_STEPS_SQL = SPLIT_STEPS_SQL + COLLABORATIVE_STEPS_SQL + r"""
, doc_rows AS (
    SELECT item_id,
        lower(concat_ws(' ', coalesce(array_to_string(genres, ' '), ''), coalesce(array_to_string(production_companies, ' '), ''),
            coalesce(array_to_string(actors, ' '), ''), coalesce(array_to_string(directors, ' '), ''),
            coalesce(array_to_string(writers, ' '), ''), coalesce(array_to_string(production_countries, ' '), ''),
            coalesce(original_language, ''))) AS document,
        lower(concat_ws(' ', coalesce(array_to_string(genres, ' '), ''), coalesce(array_to_string(production_companies, ' '), ''),
            coalesce(array_to_string(actors, ' '), ''), coalesce(array_to_string(directors, ' '), ''),
            coalesce(array_to_string(writers, ' '), ''), coalesce(array_to_string(production_countries, ' '), ''),
            coalesce(original_language, ''), coalesce(overview, ''))) AS document_ov
    FROM features
), docs AS (SELECT item_id, min(document) AS document FROM doc_rows GROUP BY item_id
), docs_ov AS (SELECT item_id, min(document_ov) AS document FROM doc_rows GROUP BY item_id
), tf AS (
    SELECT item_id, term, count(*) AS tf FROM (
        SELECT item_id, unnest(regexp_extract_all(document, '[\p{L}\p{Nd}_]{2,}')) AS term FROM docs) GROUP BY 1, 2
), tf_ov AS (
    SELECT item_id, term, count(*) AS tf FROM (
        SELECT item_id, unnest(regexp_extract_all(document, '[\p{L}\p{Nd}_]{2,}')) AS term FROM docs_ov) GROUP BY 1, 2
), vocab AS (SELECT term, count(*) AS df FROM tf GROUP BY term
), vocab_ov AS (SELECT term, count(*) AS df FROM tf_ov GROUP BY term
), raw_w AS (
    SELECT t.item_id, t.term, t.tf * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + v.df)) + 1.0) AS raw
    FROM tf t JOIN vocab v ON v.term = t.term
), raw_w_ov AS (
    SELECT t.item_id, t.term, t.tf * (ln((1.0 + (SELECT count(*) FROM docs_ov)) / (1.0 + v.df)) + 1.0) AS raw
    FROM tf_ov t JOIN vocab_ov v ON v.term = t.term
), weights AS (
    SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM raw_w
), weights_ov AS (
    SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM raw_w_ov
), sims AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.item_id <> b.item_id GROUP BY 1, 2
    HAVING round(sum(a.weight * b.weight), 9) > 0
), sims_ov AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
    FROM weights_ov a JOIN weights_ov b ON a.term = b.term AND a.item_id <> b.item_id GROUP BY 1, 2
    HAVING round(sum(a.weight * b.weight), 9) > 0
), neighbors AS (
    SELECT * FROM (
        SELECT a.item_id, b.item_id AS neighbor_id, coalesce(s.similarity, 0.0) AS similarity,
            CAST(row_number() OVER (PARTITION BY a.item_id
                ORDER BY round(coalesce(s.similarity, 0.0), 9) DESC, b.item_id) AS INTEGER) AS rank
        FROM docs a JOIN docs b ON a.item_id <> b.item_id
        LEFT JOIN sims s ON s.item_id = a.item_id AND s.neighbor_id = b.item_id)
    WHERE rank <= 20
), neighbors_ov AS (
    SELECT * FROM (
        SELECT a.item_id, b.item_id AS neighbor_id, coalesce(s.similarity, 0.0) AS similarity,
            CAST(row_number() OVER (PARTITION BY a.item_id
                ORDER BY round(coalesce(s.similarity, 0.0), 9) DESC, b.item_id) AS INTEGER) AS rank
        FROM docs_ov a JOIN docs_ov b ON a.item_id <> b.item_id
        LEFT JOIN sims_ov s ON s.item_id = a.item_id AND s.neighbor_id = b.item_id)
    WHERE rank <= 20
)
"""

ITEM_DOCUMENTS_SQL = DOCUMENT_STEPS_SQL + "SELECT item_id, document FROM docs"

ITEM_DOCUMENTS_WITH_OVERVIEW_SQL = DOCUMENT_STEPS_SQL + "SELECT item_id, document FROM docs_ov"

VOCABULARY_SQL = DOCUMENT_STEPS_SQL + "SELECT term, df FROM vocab"

TFIDF_WEIGHTS_SQL = DOCUMENT_STEPS_SQL + "SELECT item_id, term, weight FROM weights"

ITEM_SIMILARITY_SQL = DOCUMENT_STEPS_SQL + "SELECT item_id, neighbor_id, similarity FROM sims"

SIMILAR_ITEMS_SQL = DOCUMENT_STEPS_SQL + "SELECT item_id, rank, neighbor_id, similarity FROM neighbors WHERE rank <= 10"

SIMILAR_ITEMS_WITH_OVERVIEW_SQL = (
    DOCUMENT_STEPS_SQL + "SELECT item_id, rank, neighbor_id, similarity FROM neighbors_ov WHERE rank <= 10"
)

ITEM_NEIGHBOURS_JOB_SQL = SIMILAR_ITEMS_SQL

SIMILAR_TO_SEARCH_HITS_SQL = DOCUMENT_STEPS_SQL + """
SELECT n.item_id AS seed_id, n.rank, n.neighbor_id, t.title, n.similarity
FROM neighbors n LEFT JOIN titles t ON t.item_id = n.neighbor_id
WHERE n.rank <= 10 AND n.item_id IN (SELECT results[1].id FROM title_search_pages WHERE page = 1 AND results[1].id IS NOT NULL)
"""

EXTERNAL_OVERLAP_SQL = DOCUMENT_STEPS_SQL + """
, ext AS (
    SELECT CAST(seed_key AS BIGINT) AS seed_id, r.title
    FROM (SELECT seed_key, unnest(results) AS r FROM external_lists)
), cut AS (
    SELECT DISTINCT seed_id, CASE WHEN strpos(title, ' (') > 0 THEN substr(title, 1, strpos(title, ' (') - 1) ELSE title END AS title
    FROM ext
), ours AS (
    SELECT n.item_id AS seed_id, n.rank, t.title FROM neighbors_ov n LEFT JOIN titles t ON t.item_id = n.neighbor_id
    WHERE n.rank <= 10 AND n.item_id IN (SELECT CAST(seed_key AS BIGINT) FROM external_lists)
)
SELECT o.seed_id,
    CAST(count(c.title) AS INTEGER) AS n_matches,
    coalesce(list(o.title ORDER BY o.rank) FILTER (WHERE c.title IS NOT NULL), []::VARCHAR[]) AS matches
FROM ours o LEFT JOIN cut c ON c.seed_id = o.seed_id AND c.title = o.title
GROUP BY o.seed_id
"""

CONTENT_STEPS_SQL = """
, seen AS (SELECT DISTINCT user_id, item_id FROM train)
, content_pairs AS (
    SELECT t.user_id, n.neighbor_id AS item_id, n.similarity, t.rating
    FROM train t JOIN neighbors n ON n.item_id = t.item_id AND n.rank <= 5
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = t.user_id AND s.item_id = n.neighbor_id))
, content_scored AS (
    SELECT user_id, item_id, sum(similarity * rating) / (sum(similarity) + 0.2) AS score FROM content_pairs GROUP BY 1, 2)
, content AS (
    SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
        FROM content_scored)
    WHERE rank <= 5)
"""

RECOMMEND_CONTENT_SQL = DOCUMENT_STEPS_SQL + CONTENT_STEPS_SQL + "SELECT user_id, rank, item_id, score FROM content"

RECOMMEND_CONTENT_WITH_OVERVIEW_SQL = RECOMMEND_CONTENT_SQL.replace(
    "JOIN neighbors n ON n.item_id = t.item_id", "JOIN neighbors_ov n ON n.item_id = t.item_id"
)

LIKED_STEPS_SQL = """
, liked_seen AS (SELECT DISTINCT user_id, item_id FROM train)
, liked_pairs AS (
    SELECT t.user_id, n.neighbor_id AS item_id, n.similarity
    FROM train t JOIN neighbors n ON n.item_id = t.item_id AND n.rank <= 10
    WHERE t.rating > 7
        AND NOT EXISTS (SELECT 1 FROM liked_seen s WHERE s.user_id = t.user_id AND s.item_id = n.neighbor_id))
, liked_scored AS (SELECT user_id, item_id, avg(similarity) AS score FROM liked_pairs GROUP BY 1, 2)
, content_liked AS (
    SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
        FROM liked_scored)
    WHERE rank <= 5)
"""

RECOMMEND_CONTENT_LIKED_SQL = DOCUMENT_STEPS_SQL + LIKED_STEPS_SQL + "SELECT user_id, rank, item_id, score FROM content_liked"

RECOMMEND_MIXED_SQL = DOCUMENT_STEPS_SQL + CONTENT_STEPS_SQL + """
, both_lists AS (
    SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.item_id, b.item_id) AS item_id,
        (a.item_id IS NOT NULL AND b.item_id IS NOT NULL) AS in_both
    FROM collaborative a FULL OUTER JOIN content b ON a.user_id = b.user_id AND a.item_id = b.item_id)
, mixed_scored AS (
    SELECT l.user_id, l.item_id, l.in_both, coalesce(n.similarity, 0.0) AS score
    FROM both_lists l LEFT JOIN neighbors n ON n.item_id = l.item_id AND n.rank = 1)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score, in_both FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY in_both DESC, round(score, 9) DESC, item_id) AS rank
    FROM mixed_scored)
WHERE rank <= 5
"""

RECOMMEND_CASCADE_SQL = DOCUMENT_STEPS_SQL + """
, reached AS (
    SELECT c.user_id, n.neighbor_id AS item_id, arg_min(n.similarity, c.rank) AS score
    FROM collaborative c JOIN neighbors n ON n.item_id = c.item_id AND n.rank <= 5
    GROUP BY 1, 2)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank FROM reached)
WHERE rank <= 5
"""

RECOMMEND_CASCADE_WITH_OVERVIEW_SQL = RECOMMEND_CASCADE_SQL.replace("JOIN neighbors n ON", "JOIN neighbors_ov n ON")

USER_RECOMMENDATION_REPORT_SQL = DOCUMENT_STEPS_SQL + CONTENT_STEPS_SQL + LIKED_STEPS_SQL + """
, train_users AS (SELECT DISTINCT user_id FROM train)
, history AS (
    SELECT user_id, rank, item_id, title FROM (
        SELECT x.user_id, x.item_id, coalesce(t.title, 'ID ' || x.item_id) AS title,
            row_number() OVER (PARTITION BY x.user_id ORDER BY x.rating DESC, x.item_id) AS rank
        FROM interactions x LEFT JOIN titles t ON t.item_id = x.item_id)
    WHERE rank <= 5)
, sections AS (
    SELECT user_id, 'history' AS section, rank, item_id, title FROM history
    UNION ALL SELECT user_id, 'popular', rank, item_id, NULL FROM popular
    UNION ALL SELECT user_id, 'content', rank, item_id, NULL FROM content
    UNION ALL SELECT user_id, 'content_liked', rank, item_id, NULL FROM content_liked)
SELECT s.user_id, s.section, CAST(s.rank AS INTEGER) AS rank, s.item_id,
    coalesce(s.title, t.title, 'Unknown ID (' || s.item_id || ')') AS title
FROM sections s LEFT JOIN titles t ON t.item_id = s.item_id AND s.section <> 'history'
WHERE s.user_id IN (SELECT user_id FROM train_users)
"""
