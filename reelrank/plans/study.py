"""The derived tables of one data folder, built lazily and shared by the jobs.

``Study`` names every intermediate table of the analysis (cleaned catalogue and
ratings, id map, merged metadata, item features, interactions, hold-out split,
documents, TF-IDF weights, neighbour tables) as a lazily built DataFrame. A
query asks for the tables it needs and Catalyst plans the whole chain at once;
nothing is computed until the caller acts on the result.

Tables that many later steps read (cleaned ratings and items, item features,
documents, the hold-out split, neighbour tables and collaborative lists) are
written once per query as Parquet into the shared work folder, so a lost
executor costs a re-read of the saved copy rather than a recomputation of the
chain.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import analytics, cleaning, colikes, content, enrichment, evaluation, factors, popularity, similarity, text
from reelrank.sources import files
from reelrank.tables import RawTables

NEIGHBOUR_DEPTH = 20


class Study:
    """Derived tables of the raw sources in ``folder`` under the default parameters."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_genre_count: int = cleaning.MIN_GENRE_COUNT,
        min_user_ratings: int = cleaning.MIN_USER_RATINGS,
        first_year: int = cleaning.FIRST_YEAR,
        last_year: int = cleaning.LAST_YEAR,
        test_share: float = evaluation.TEST_SHARE,
        seed: int = evaluation.SEED,
    ):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables(spark, folder)
        self.min_genre_count = min_genre_count
        self.min_user_ratings = min_user_ratings
        self.first_year = first_year
        self.last_year = last_year
        self.test_share = test_share
        self.seed = seed
        self._neighbors: dict[tuple[bool, int], DataFrame] = {}
        self._documents: dict[bool, DataFrame] = {}
        self._cf: dict[int, DataFrame] = {}
        self._work: str | None = None
        self._parts = count()

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as a Parquet table in the shared work folder and continue from it.

        Unlike an RDD checkpoint, which runs the plan a second time to save it,
        the table is computed once; later reads prune columns and push filters.
        """
        if self._work is None:
            self._work = session.run_folder(self.spark, "study")
        path = f"{self._work}/{name}"
        files.write_table(df, path)
        return files.read_saved(self.spark, path, df.schema)

    def keep(self, df: DataFrame) -> DataFrame:
        """``cut`` for a part of a larger computation, under a name of its own."""
        return self.cut(df, f"part_{next(self._parts)}")

    # catalogue stages, in their fixed order
    @cached_property
    def distinct_catalogue(self) -> DataFrame:
        return cleaning.dedup_rows(self.raw.movie_catalogue)

    @cached_property
    def split_catalogue(self) -> DataFrame:
        return cleaning.split_genres(self.distinct_catalogue, keep_text=True)

    @cached_property
    def common_genre_catalogue(self) -> DataFrame:
        return cleaning.drop_rare_genres(self.split_catalogue, self.min_genre_count)

    @cached_property
    def parsed_catalogue(self) -> DataFrame:
        return cleaning.parse_title_year(self.common_genre_catalogue).select("item_id", "title", "release_year", "genres")

    @cached_property
    def year_catalogue(self) -> DataFrame:
        return cleaning.filter_years(self.parsed_catalogue, self.first_year, self.last_year)

    # rating stages
    @cached_property
    def known_ratings(self) -> DataFrame:
        return cleaning.ratings_of_known_items(self.raw.rating_log, self.year_catalogue)

    @cached_property
    def user_activity(self) -> DataFrame:
        """Rows of each user in the log, and those of items that pass the catalogue filters, from one scan; saved."""
        items = self.cut(self.year_catalogue.select("item_id").distinct().withColumn("known", F.lit(1)), "year_items")
        rows = self.raw.rating_log.select("user_id", "item_id").join(items, "item_id", "left")
        return self.cut(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count("known").alias("n_known")), "user_activity")

    @cached_property
    def active_users(self) -> DataFrame:
        """Saved, so that its join with the ratings can split a very active user."""
        if "user_activity" in self.__dict__:  # counted already
            return self.user_activity.where(F.col("n_known") >= self.min_user_ratings).select("user_id")
        return self.cut(cleaning.active_users(self.known_ratings, self.min_user_ratings), "active_users")

    @cached_property
    def clean_ratings(self) -> DataFrame:
        return self.cut(cleaning.keep_active_users(self.known_ratings, active=self.active_users), "clean_ratings")

    @cached_property
    def clean_items(self) -> DataFrame:
        return self.cut(cleaning.keep_rated_items(self.year_catalogue, self.clean_ratings), "clean_items")

    @cached_property
    def ratings_per_user(self) -> DataFrame:
        return analytics.ratings_per_user(self.clean_ratings)

    # metadata
    @cached_property
    def id_map(self) -> DataFrame:
        """Saved, so that joins with it read both sides as they are and can split popular films."""
        return self.cut(self.mapped_ids, "id_map")

    @cached_property
    def mapped_ids(self) -> DataFrame:
        return enrichment.build_id_map(self.raw.movie_attributes, self.clean_items)

    @cached_property
    def first_attributes(self) -> DataFrame:
        return enrichment.first_per_key(self.raw.in_file_order("movie_attributes"), "id")

    @cached_property
    def attributes(self) -> DataFrame:
        return enrichment.project_attributes(self.first_attributes, self.id_map)

    def credits(self, source: str = "crew") -> DataFrame:
        return enrichment.extract_credits(self.raw.in_file_order("movie_credits"), self.id_map, source)

    @cached_property
    def metadata(self) -> DataFrame:
        return enrichment.join_metadata(self.attributes, self.credits())

    @cached_property
    def rekeyed_metadata(self) -> DataFrame:
        return enrichment.rekey_metadata(self.metadata, self.id_map)

    @cached_property
    def features(self) -> DataFrame:
        return self.cut(enrichment.build_item_features(self.clean_items, self.id_map, self.metadata), "features")

    @cached_property
    def titles(self) -> DataFrame:
        return analytics.titles_by_item(self.features)

    @cached_property
    def interactions(self) -> DataFrame:
        return enrichment.build_interactions(self.clean_ratings, self.id_map)

    @cached_property
    def dated_interactions(self) -> DataFrame:
        """The interactions with the time of each rating, saved."""
        return self.cut(enrichment.build_interactions(self.clean_ratings, self.id_map, keep=["ts"]), "dated_interactions")

    @cached_property
    def likes(self) -> DataFrame:
        """Distinct users and items with a rating above 7, saved."""
        return self.cut(colikes.likes(self.interactions), "likes")

    # hold-out split
    @cached_property
    def split(self) -> DataFrame:
        return self.cut(evaluation.holdout_split(self.interactions, self.test_share, self.seed), "split")

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("part") == "train").select("user_id", "item_id", "rating")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("part") == "test").select("user_id", "item_id", "rating")

    @cached_property
    def train_users(self) -> DataFrame:
        return self.train.select("user_id").distinct()

    @cached_property
    def relevant(self) -> DataFrame:
        return evaluation.relevant_items(self.test)

    @cached_property
    def popularity(self) -> DataFrame:
        return popularity.popularity_scores(self.train)

    def popular(self, k: int = 5) -> DataFrame:
        return popularity.recommend_popular(self.popularity, self.train_users, k)

    # factor models
    @cached_property
    def stand_in(self) -> factors.FactorModel:
        return factors.stand_in_model(self.train)

    def collaborative(self, k: int = 5) -> DataFrame:
        if k not in self._cf:
            self._cf[k] = self.cut(factors.recommend_unseen(self.stand_in, self.train, k, save=self.keep), f"collaborative_{k}")
        return self._cf[k]

    # content features
    def documents(self, overview: bool = False) -> DataFrame:
        if overview not in self._documents:
            self._documents[overview] = self.cut(text.item_documents(self.features, overview), f"documents_{int(overview)}")
        return self._documents[overview]

    def weights(self, overview: bool = False) -> DataFrame:
        return text.tfidf(self.documents(overview), save=self.keep)

    @cached_property
    def saved_weights(self) -> DataFrame:
        """The weights without overviews, saved for searches that join them with themselves."""
        return self.cut(self.weights(False), "weights")

    def neighbors(self, overview: bool = False, k: int = 10) -> DataFrame:
        """The nearest items of every item, saved: enough for lists of ``k``, and ``NEIGHBOUR_DEPTH`` at least."""
        depth = max(NEIGHBOUR_DEPTH, 2 * k)
        if (overview, depth) not in self._neighbors:
            docs = self.documents(overview)
            table = similarity.similar_items(self.weights(overview), docs, depth, n_items=docs.count())
            self._neighbors[overview, depth] = self.cut(table, f"neighbors_{int(overview)}_{depth}")
        return self._neighbors[overview, depth]

    def similar(self, overview: bool = False, n: int = 10) -> DataFrame:
        return self.neighbors(overview, n).filter(F.col("rank") <= n)

    def content(self, k: int = 5, overview: bool = False) -> DataFrame:
        return content.recommend_content(self.train, self.neighbors(overview, k), k)

    def content_liked(self, k: int = 5) -> DataFrame:
        return content.recommend_content_liked(self.train, self.neighbors(False, k), k)

    def mixed(self, k: int = 5, cf: DataFrame | None = None, by_content: DataFrame | None = None) -> DataFrame:
        cf = self.collaborative(k) if cf is None else cf
        by_content = self.content(k) if by_content is None else by_content
        return content.recommend_mixed(cf, by_content, self.neighbors(False, k), k)

    def cascade(self, k: int = 5, cf: DataFrame | None = None, overview: bool = False) -> DataFrame:
        cf = self.collaborative(k) if cf is None else cf
        return content.recommend_cascade(cf, self.neighbors(overview, k), k)

    def recommenders(self, k: int) -> dict[str, DataFrame]:
        """Every deterministic recommender's lists built with ``k`` (also as fan-out)."""
        by_content = self.cut(self.content(k), f"content_{k}")
        return {
            "popular": self.popular(k),
            "collaborative": self.collaborative(k),
            "content": by_content,
            "content_overview": self.content(k, overview=True),
            "content_liked": self.content_liked(k),
            "mixed": self.mixed(k, by_content=by_content),
            "cascade": self.cascade(k),
        }
