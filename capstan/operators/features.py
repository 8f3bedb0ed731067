"""Listing features for the dialer model: rollups, eligibility and attempt totals.

The work tables are large and keyed by listing. Every rollup is a single
``groupBy(listing_id)`` whose aggregates (means, conditional counts) combine
map-side, so a listing holding a large share of rows never lands whole in
one task. Candidate-side work is restricted to eligible listings with a
semi-join before aggregating.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.config import ATTRIBUTES, WORKFLOW_CODES, code_column
from capstan.functions.dates import date_lit, hour_boundaries, timestamp_lit


def customer_segment() -> Column:
    """Segment of a listing: returning borrowers, others by rating; NULL without a rating."""
    rating = F.col("rating")
    return (F.when(F.col("is_prior_borrower") == F.lit(True), "returning").when(rating.between(1, 2), "prime")
            .when(rating.between(3, 4), "near-prime").when(rating.between(5, 7), "subprime"))


def training_rollup(training: DataFrame, attributes: list[str] = ATTRIBUTES,
                    codes: list[str] = WORKFLOW_CODES, label: str = "is_originated",
                    fill: str = "after") -> DataFrame:
    """One row per listing: attribute means, exact code counts and the mean label.

    Every row counts, repeated rows too. Booleans average as 1/0. With
    ``fill="after"`` NULLs are skipped and a NULL mean becomes 0; with
    ``fill="before"`` NULL attributes count as 0 in the mean. Codes outside
    ``codes`` and NULL count nowhere; an absent code still gets its column of zeros.
    """
    if fill not in ("after", "before"):
        raise ValueError(f"fill must be 'after' or 'before', not {fill!r}")

    def value(a: str) -> Column:
        v = F.col(a).cast("double")
        return F.coalesce(v, F.lit(0.0)) if fill == "before" else v

    aggs = [F.avg(value(a)).alias(a) for a in attributes]
    aggs += [F.count_if(F.col("code") == F.lit(c)).alias(code_column(c)) for c in codes]
    aggs.append(F.avg(F.col(label).cast("double")).alias("label"))
    return training.groupBy("listing_id").agg(*aggs).na.fill(0.0, subset=[*attributes, "label"])


def attempt_totals(listings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per listing: attempt rows (0 when never called) and summed attempts (NULL then)."""
    totals = attempts.groupBy("listing_id").agg(F.count(F.lit(1)).alias("attempt_rows"),
                                                F.sum("attempts").alias("total_attempts"))
    return (listings.select("listing_id").join(totals, "listing_id", "left")
            .select("listing_id", F.coalesce("attempt_rows", F.lit(0)).alias("attempt_rows"),
                    "total_attempts"))


def eligible_listings(listings: DataFrame, attempts: DataFrame, as_of: datetime,
                      recent_days: int = 7, max_days: int = 29, max_attempts: int = 2,
                      min_hours: int = 2) -> DataFrame:
    """Open listings ready to be called at ``as_of``, with all their columns and total_attempts.

    Screened (complete, result flag off) at least ``min_hours`` clock-hour
    boundaries ago, documents status exactly 'None', approved at most
    ``recent_days`` days ago, or at most ``max_days`` days ago with fewer than
    ``max_attempts`` attempts (or none). Approval dates compare at midnight.
    """
    recent = timestamp_lit(as_of - timedelta(days=recent_days))
    oldest = as_of - timedelta(days=max_days)
    # The earliest approval date whose midnight is not before the oldest cutoff.
    first_day = oldest.date() if oldest.time() == datetime.min.time() else oldest.date() + timedelta(days=1)
    open_ = (listings
             .where((F.col("is_active") == F.lit(True))
                    & (F.col("screening_complete") == F.lit(True))
                    & (F.col("screening_flag") == F.lit(False))
                    & (F.col("doc_status") == F.lit("None"))
                    & (F.col("approval_date") >= date_lit(first_day))
                    & (F.col("approval_date") <= date_lit(as_of))
                    & (hour_boundaries(F.col("screened_at"), timestamp_lit(as_of)) >= min_hours)))
    ids = open_.select("listing_id")
    totals = (attempts.join(ids, "listing_id", "left_semi").groupBy("listing_id")
              .agg(F.sum("attempts").alias("total_attempts")))
    approved = F.col("approval_date").cast("timestamp_ntz")
    few = F.col("total_attempts").isNull() | (F.col("total_attempts") < max_attempts)
    return (open_.join(totals, "listing_id", "left")
            .where((approved >= recent) | ((approved >= timestamp_lit(oldest)) & few)))


def candidate_rollup(candidates: DataFrame, workflows: DataFrame,
                     attributes: list[str] = ATTRIBUTES,
                     codes: list[str] = WORKFLOW_CODES) -> DataFrame:
    """Scoring features of candidate listings, in the training rollup's column order.

    Attributes as 1/0 or numbers with NULL as 0; each code column is 1 when
    the listing has a workflow with exactly that code, else 0.
    """
    flags = (workflows.join(candidates.select("listing_id"), "listing_id", "left_semi")
             .where(F.col("code").isin(*codes))
             .groupBy("listing_id")
             .agg(*[F.max(F.when(F.col("code") == F.lit(c), 1).otherwise(0)).cast("long")
                    .alias(code_column(c)) for c in codes]))
    code_cols = [code_column(c) for c in codes]
    rows = candidates.select("listing_id", *[F.col(a).cast("double").alias(a) for a in attributes])
    return (rows.join(flags, "listing_id", "left")
            .na.fill(0.0, subset=attributes).na.fill(0, subset=code_cols)
            .select("listing_id", *attributes, *code_cols))


def workflow_codes(listings: DataFrame, workflows: DataFrame) -> DataFrame:
    """Distinct stored codes of every open listing; no workflows gives one NULL code."""
    active = listings.where(F.col("is_active") == F.lit(True)).select("listing_id")
    codes = workflows.select("listing_id", "code").join(active, "listing_id", "left_semi").distinct()
    return active.join(codes, "listing_id", "left")


def align_features(df: DataFrame, columns: list[str], keep: list[str] = ("listing_id",)) -> DataFrame:
    """Conform scoring rows to a model's training columns.

    Columns the rows lack are added as 0, columns the model never saw are
    dropped, and the training order is restored after the ``keep`` columns.
    """
    present = set(df.columns)
    return df.select(*keep, *[F.col(c) if c in present else F.lit(0).alias(c) for c in columns])
