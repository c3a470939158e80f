"""Time-based attribution of reviews to app releases, without a range join.

Time is split into slices at every midnight and at every boundary (a release, or either end of its
comparison period). Reviews are assigned to slices by an equi-join on app and day, and the slices
are pre-aggregated map-side. Range and as-of lookups then become window functions over a few rows
per day, regardless of how many reviews an app has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.numbers import total
from reviewlytics.functions.ratings import is_low_rating, is_valid_rating
from reviewlytics.operators.frames import join_lookup


def release_impact(
    scored: DataFrame, apps: DataFrame, releases: DataFrame, days: int = 14
) -> DataFrame:
    """Compare review counts and net sentiment in the ``days`` before and after each release.

    The after period includes the release time itself.
    """
    step = F.col("step")
    bank_codes = apps.select("app_id", "bank")
    boundaries = (
        releases.dropna(subset="released_at")
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("moment", F.col("released_at") + F.make_dt_interval(step * days))
    )
    reviews = join_lookup(
        scored.withColumnRenamed("date", "moment"), bank_codes, ["bank"]
    )
    slices = (
        _snap_to_slice(reviews, boundaries)
        .groupBy("bank", "moment")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("sentiment_numeric").alias("net"),
        )
    )
    running_window = Window.partitionBy("bank").orderBy("moment", step.asc_nulls_last())
    running_totals = (
        boundaries.join(bank_codes, "app_id")
        .unionByName(slices, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("reviews", "net")}
        )
        .dropna(subset="step")
    )

    def sum_period(name: str, start_step: int) -> Column:
        return total(F.col(name), step == start_step + 1) - total(
            F.col(name), step == start_step
        )

    before_net = F.try_divide(sum_period("net", -1), sum_period("reviews", -1))
    after_net = F.try_divide(sum_period("net", 0), sum_period("reviews", 0))
    return running_totals.groupBy("release_id", "bank", "version_name").agg(
        sum_period("reviews", -1).alias("before_count"),
        sum_period("reviews", 0).alias("after_count"),
        before_net.alias("before_net"),
        after_net.alias("after_net"),
        (after_net - before_net).alias("net_change"),
    )


def ratings_by_release(current_reviews: DataFrame, releases: DataFrame) -> DataFrame:
    """Aggregate store ratings by the latest release as of each review's posting time.

    Ties between simultaneous releases go to the highest id. Reviews with no timestamp, or posted
    before the first release, are grouped into one row per app with a null ``release_id``.
    """
    score = F.col("score")
    release_starts = releases.dropna(subset="released_at").select(
        "app_id",
        F.col("released_at").alias("moment"),
        F.struct("release_id", "version_name").alias("release"),
    )
    reviews = current_reviews.withColumnRenamed("posted_at", "moment")
    slices = (
        _snap_to_slice(reviews, release_starts)
        .groupBy("app_id", "moment")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(is_valid_rating(score)).alias("rated_count"),
            F.count_if(is_low_rating(score)).alias("low_count"),
            total(score, is_valid_rating(score)).alias("stars"),
        )
    )
    as_of_window = Window.partitionBy("app_id").orderBy(F.asc_nulls_first("moment"))
    latest_release = F.max(
        F.when(F.col("release").isNotNull(), F.struct("moment", "release"))
    )
    attributed = (
        release_starts.unionByName(slices, allowMissingColumns=True)
        .withColumn("release", latest_release.over(as_of_window)["release"])
        .dropna(subset="review_count")
    )
    return attributed.groupBy(
        "app_id", "release.release_id", "release.version_name"
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("review_count", "rated_count", "low_count")
        ),
        F.try_divide(F.sum("stars"), F.sum("rated_count")).alias("mean_score"),
    )


def _snap_to_slice(reviews: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Round each review's ``moment`` down to its app's latest boundary that day, or to midnight."""
    timestamp = F.col("moment")
    day = F.col("moment").cast("date")
    daily_boundaries = boundaries.groupBy("app_id", day.alias("day")).agg(
        F.collect_set(timestamp).alias("cuts")
    )
    last_boundary = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= timestamp)
    )
    joined = join_lookup(
        reviews.withColumn("day", day), daily_boundaries, ["app_id", "day"], "left"
    )
    return joined.withColumn(
        "moment", F.coalesce(last_boundary, F.col("day").cast(schemas.TIME))
    )
