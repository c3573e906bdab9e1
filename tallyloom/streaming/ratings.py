"""Streaming jobs for rating changes and new-user ratings. Each micro-batch reads only its users' partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio_or_zero, snap_to_zero
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.recommend import scoring
from tallyloom.operators.recommend.cells import ITEM, RATING, USER, drop_zero_ratings
from tallyloom.operators.recommend.recommenders import ItemItem
from tallyloom.operators.recommend.similarity import compute_item_dot_products
from tallyloom.plans import recommendations
from tallyloom.plans.recommendations import BUSINESS, NEW_USER_ID
from tallyloom.sources.rating_store import RatingStore
from tallyloom.sources.tables import SCHEMAS
from tallyloom.sources.versioned import UpsertTable, AggregateTable
from tallyloom.streaming.base import StreamJob, foreach_batch_idempotent
from tallyloom.workspace import materialise

_PAIR_KEYS = ["item_a", "item_b"]


class BusinessTotals(StreamJob):
    """Merge changes into the stored rating matrix and maintain n_raters, rating_sum and n_changed per business."""

    def __init__(self, spark: SparkSession, job_dir: str, ratings: DataFrame):
        """The matrix is initialised from ``ratings`` on the first run."""
        super().__init__(spark, job_dir)
        self.ratings = ratings
        self.store = RatingStore(spark, job_dir)
        schema = (
            "business_id bigint, n_raters bigint, rating_sum double, n_changed bigint"
        )
        self.totals = AggregateTable(
            spark, f"{job_dir}/totals", schema, [BUSINESS], "n_raters"
        )

    def writer(self, stream):
        self.store.load(self.ratings)
        initial = self.store.matrix(before=1)
        self.totals.add(
            initial.selectExpr(
                BUSINESS, "1 AS n_raters", "rating AS rating_sum", "0 AS n_changed"
            ),
            0,
        )
        return foreach_batch_idempotent(stream, self.totals, self._apply)

    def result(self):
        return self.totals.read()

    def _apply(self, changes: DataFrame, version: int) -> None:
        deltas = self.store.merge(changes, version).selectExpr(
            BUSINESS,
            "int(rating != 0) - int(old_rating != 0) AS n_raters",
            "rating - old_rating AS rating_sum",
            "int(rating != 0) - int(old_rating != 0 AND old_change_id IS NOT NULL) AS n_changed",
        )
        self.totals.add(deltas, version)


class SimilarityModel(StreamJob):
    """Merge changes into the stored rating matrix and maintain candidate-to-profile cosine similarities.

    The model stores the dot product of each candidate with each profile business, and of each business with itself.
    These are sums over users, so each micro-batch only needs to add the delta for the users it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        ratings: DataFrame,
        businesses: DataFrame,
    ):
        """The matrix and the model are initialised from ``ratings`` on the first run."""
        super().__init__(spark, job_dir)
        self.ratings = ratings
        self.candidates = recommendations.get_candidates(businesses)
        self.store = RatingStore(spark, job_dir)
        schema = "item_a bigint, item_b bigint, n_shared bigint, dot_product double"
        self.first_products = UpsertTable(
            spark, f"{job_dir}/first_products", schema, _PAIR_KEYS
        )
        self.products = AggregateTable(
            spark, f"{job_dir}/products", schema, _PAIR_KEYS, "n_shared"
        )

    def writer(self, stream):
        self.store.load(self.ratings)
        if not self.products.has(0):
            self.first_products.replace(self._products_of(self.ratings), 0)
            self.products.add(self.first_products.read(), 0)
        return foreach_batch_idempotent(stream, self.products, self._apply)

    def result(self):
        """Return old_cosine (initial) and new_cosine (current) per candidate_id and profile_id, unless both are 0."""
        old = self.first_products.read().selectExpr(
            *_PAIR_KEYS, "dot_product AS old", "0D AS new"
        )
        new = self.products.read().selectExpr(*_PAIR_KEYS, "0D", "dot_product")
        products = materialise(
            old.union(new).groupBy(*_PAIR_KEYS).sum("old", "new").toDF(*old.columns)
        )
        norms = products.filter("item_a = item_b").selectExpr(
            "item_a", "sqrt(old)", "sqrt(new)"
        )
        pairs = products.filter("item_a != item_b")
        for side in "ab":
            side_norms = norms.toDF(f"item_{side}", f"old_{side}", f"new_{side}")
            pairs = join_lookup(pairs, side_norms, [f"item_{side}"], stored=True)
        cosines = (
            snap_to_zero(ratio_or_zero(col, F.expr(f"{col}_a * {col}_b")))
            for col in ("old", "new")
        )
        similarities = pairs.select(*_PAIR_KEYS, *cosines).toDF(
            "candidate_id", "profile_id", "old_cosine", "new_cosine"
        )
        return similarities.filter("old_cosine != 0 OR new_cosine != 0")

    def _apply(self, changes: DataFrame, version: int) -> None:
        updates = self.store.merge(changes, version).filter("rating != old_rating")
        user_ratings = materialise(
            self.store.matrix(before=version, within=updates.select(USER))
            .selectExpr(USER, BUSINESS, "rating AS old", "NULL AS new")
            .union(updates.select(USER, BUSINESS, "old_rating", "rating"))
            .groupBy(USER, BUSINESS)
            .agg(
                F.expr("max(old) AS old"), F.expr("coalesce(max(new), max(old)) AS new")
            )
        )
        old, new = (
            self._products_of(user_ratings.withColumnRenamed(col, "rating"))
            for col in ("old", "new")
        )
        self.products.add(
            new.union(old.selectExpr(*_PAIR_KEYS, "-n_shared", "-dot_product")), version
        )

    def _products_of(self, ratings: DataFrame) -> DataFrame:
        """Compute the dot products contributed by a set of users. ``ratings`` must hold all of their ratings."""
        cells = drop_zero_ratings(recommendations.get_training_cells(ratings))
        diagonal = cells.groupBy(ITEM).agg(
            F.count("*").alias("n"),
            F.sum(F.col(RATING) * F.col(RATING)).alias("squares"),
        )
        return compute_item_dot_products(cells, self.candidates).union(
            diagonal.select(ITEM, ITEM, "n", "squares")
        )


class NewUserRecommendations(StreamJob):
    """Maintain the top five item-based recommendations per new user, recomputed whenever their ratings arrive."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        ratings: DataFrame,
        businesses: DataFrame,
    ):
        """The model is trained on ``ratings`` at startup and is not updated while the stream runs."""
        super().__init__(spark, job_dir)
        self.ratings = ratings
        self.businesses = businesses
        schema = SCHEMAS["new_user_ratings"]
        self.cells = UpsertTable(
            spark,
            f"{job_dir}/cells",
            schema,
            [NEW_USER_ID, BUSINESS],
            filed_by=NEW_USER_ID,
        )
        schema = "new_user_id bigint, rank_no int, business_id bigint, business_name string, score double"
        self.lists = UpsertTable(
            spark, f"{job_dir}/lists", schema, [NEW_USER_ID, "rank_no"]
        )

    def writer(self, stream):
        candidates = recommendations.get_candidates(self.businesses)
        model = scoring.Model(
            recommendations.get_training_cells(self.ratings), candidates, [ItemItem()]
        )

        def process_batch(batch: DataFrame, version: int) -> None:
            self.cells.upsert(batch.dropDuplicates([NEW_USER_ID, BUSINESS]), version)
            user_ratings = self.cells.read(within=batch.select(NEW_USER_ID))
            top_items = recommendations.add_business_names(
                model.lists(recommendations.get_new_user_cells(user_ratings)),
                self.businesses,
            )
            self.lists.upsert(top_items.withColumnRenamed(USER, NEW_USER_ID), version)

        return foreach_batch_idempotent(stream, self.lists, process_batch)

    def result(self):
        return self.lists.read()
