"""Data quality checks: missing values, row counts per stage, and stored table constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.numbers import percent, total
from reviewlytics.functions.text import normalize_text
from reviewlytics.operators.cleaning import deduplicate, is_complete
from reviewlytics.operators.frames import evaluate_once, join_lookup, union_all
from reviewlytics.operators.ingest import MIN_REVIEWS_PER_BANK
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.schemas import BANK_WIDTHS, REVIEW_WIDTHS

# Required review columns, and the threshold for the percentage of missing values in them.
REQUIRED_VALUES = ("review", "rating", "date", "bank", "source")
MISSING_TARGET_PCT = 5


def profile_missing_values(
    typed: DataFrame, target_pct: float = MISSING_TARGET_PCT
) -> DataFrame:
    """Count missing values at the 'typed', 'deduplicated' and 'clean' stages, in one pass.

    Each deduplicated row carries the counts of its duplicate group, which give the 'typed' totals.
    """
    non_key_cols = ("date", "source")
    # Only nullness matters, and Spark aggregates a boolean without the sort that strings need.
    flagged = typed.withColumns(
        {name: F.when(F.col(name).isNotNull(), True) for name in non_key_cols}
    )
    deduplicated = deduplicate(
        flagged,
        **{
            f"without_{name}": F.count_if(F.col(name).isNull()) for name in non_key_cols
        },
    )

    def profile_stage(stage: str, row_weight: Column, **overrides: Column) -> Column:
        missing_counts = [
            overrides.get(name, total(row_weight, F.col(name).isNull())).alias(
                f"missing_{name}"
            )
            for name in REQUIRED_VALUES
        ]
        return F.struct(
            F.lit(stage).alias("stage"),
            total(row_weight).alias("row_count"),
            *missing_counts,
        )

    stages = F.array(
        profile_stage(
            "typed",
            F.col("copies"),
            **{n: total(F.col(f"without_{n}")) for n in non_key_cols},
        ),
        profile_stage("deduplicated", F.lit(1)),
        profile_stage("clean", is_complete().cast("int")),
    )
    stage_counts = deduplicated.agg(stages.alias("stages")).select(F.inline("stages"))
    total_missing = sum(F.col(f"missing_{name}") for name in REQUIRED_VALUES)
    missing_pct = percent(total_missing, F.col("row_count") * len(REQUIRED_VALUES))
    return stage_counts.withColumns(
        {
            "missing_pct": missing_pct,
            "kpi_met": F.coalesce(missing_pct < target_pct, F.lit(False)),
        }
    )


def funnel(
    typed: DataFrame, tokenizer: Tokenizer, min_reviews: int = MIN_REVIEWS_PER_BANK
) -> DataFrame:
    """Count the reviews remaining per bank after each stage up to topic modelling, in one pass."""
    text = normalize_text(F.when(is_complete(), F.col("review")))
    deduplicated = evaluate_once(
        deduplicate(typed).withColumn("clean", is_complete()), "review", text
    )
    tokenized = tokenizer.attach(deduplicated)
    counts = tokenized.groupBy("bank").agg(
        F.sum("copies").alias("raw_count"),
        F.count("*").alias("deduplicated_count"),
        F.count_if("clean").alias("clean_count"),
        F.count_if(F.col("review") != "").alias("with_text_count"),
        F.count_if(F.col("review_processed") != "").alias("with_tokens_count"),
    )
    return counts.withColumn("meets_minimum", F.col("with_tokens_count") >= min_reviews)


def audit_constraints(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Count violations of each constraint that a relational database would enforce."""
    known_banks = banks.select("bank_id", F.lit(True).alias("known")).distinct()
    review_rules = {
        "review_text_not_null": F.count_if(F.col("review_text").isNull()),
        "rating_not_null": F.count_if(F.col("rating").isNull()),
        "bank_exists": F.count_if(
            F.col("bank_id").isNotNull() & F.col("known").isNull()
        ),
        **_width_rules(REVIEW_WIDTHS),
        "populated": (F.count("*") == 0).cast("bigint"),
    }
    checks = [
        _check_primary_key(banks, "bank_id"),
        _check_primary_key(banks, "bank_name"),
        _check_rows(banks, _width_rules(BANK_WIDTHS)),
        _check_primary_key(reviews, "review_id"),
        _check_rows(
            join_lookup(reviews, known_banks, ["bank_id"], "left"), review_rules
        ),
    ]
    return union_all(checks).withColumn("passed", F.col("violations") == 0)


def _width_rules(widths: Mapping[str, int]) -> dict[str, Column]:
    return {
        f"{name}_width": F.count_if(F.length(name) > width)
        for name, width in widths.items()
    }


def _check_rows(table: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violation_counts = table.agg(
        F.count("*").alias("rows_checked"),
        *(rule.alias(name) for name, rule in rules.items()),
    )
    return violation_counts.unpivot(
        "rows_checked", list(rules), "check_name", "violations"
    )


def _check_primary_key(table: DataFrame, key: str) -> DataFrame:
    row_count = F.col("count")
    key_counts = table.groupBy(key).count()
    return key_counts.agg(
        F.lit(f"{key}_key").alias("check_name"),
        total(row_count).alias("rows_checked"),
        total(row_count, F.col(key).isNull() | (row_count > 1)).alias("violations"),
    )
