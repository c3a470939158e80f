"""Validate star ratings and map them to sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlytics.schemas import NEGATIVE, NEUTRAL, POSITIVE

STARS = (1, 2, 3, 4, 5)


def is_valid_rating(rating: Column) -> Column:
    """Check whether the rating is within the app store's 1-5 range."""
    return rating.between(STARS[0], STARS[-1])


def is_low_rating(rating: Column) -> Column:
    """Check whether the rating is one or two stars."""
    return rating.between(1, 2)


def rating_to_sentiment(rating: Column) -> Column:
    """Map a rating to its sentiment label, or null if it is out of range."""
    return (
        F.when(is_low_rating(rating), NEGATIVE)
        .when(rating == 3, NEUTRAL)
        .when(rating.between(4, 5), POSITIVE)
    )
