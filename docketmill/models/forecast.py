"""Forecast each court's monthly filings a year ahead.

A single court's series is too noisy to estimate trend or seasonality, so both are fitted to the national totals.
A court's forecast is the national curve multiplied by the court's recent share of it. Both fits use the full
history, and downweight older months as well as outliers, such as months with a mass filing.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.slicing import ALL_CASES
from docketmill.runtime import materialize, register_pickle_by_value

# Half-lives, in months, of the recency weights for the national curve and for a court's share.
_CURVE_HALF_LIFE = 48
_SHARE_HALF_LIFE = 24

# A month's weight is halved when its standardised residual reaches this value.
_OUTLIER_SCALE = 3.0
_IRLS_ITERATIONS = 8

register_pickle_by_value(__name__)


def _monthly_history(months: np.ndarray, filings: np.ndarray) -> np.ndarray:
    """Return zero-filled filing counts from the earliest of ``months`` to month -1, the last before the forecast."""
    return np.bincount(months - months.min(), filings, minlength=-months.min())


def _recency_weights(num_months: int, half_life: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_months, 0, -1) / half_life)


def _robust_weights(residuals: np.ndarray) -> np.ndarray:
    return 1 / (1 + (residuals / _OUTLIER_SCALE) ** 2)


def _fit_national_curve(observed: np.ndarray, horizon: int) -> np.ndarray:
    """Fit trend and seasonality to the log of the national counts, and extend the curve by ``horizon`` months."""
    months = np.arange(-len(observed), horizon)
    log_counts = np.log1p(observed)
    angles = 2 * np.pi * np.outer(months, (1, 2, 3)) / 12
    design = np.column_stack(
        [np.ones(len(months)), months / 12, np.sin(angles), np.cos(angles)]
    )
    x_train = design[: len(observed)]
    ridge_penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    # Small counts are noisy on a log scale. Downweight them so that a few spurious early dates do not inflate the trend.
    baseline = np.median(observed[observed > 0][-_CURVE_HALF_LIFE:])
    weights = base_weights = (
        _recency_weights(len(observed), _CURVE_HALF_LIFE)
        * np.minimum((observed + 1) / baseline, 1) ** 2
    )
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.solve(
            x_train.T * weights @ x_train + ridge_penalty,
            x_train.T * weights @ log_counts,
        )
        abs_residuals = np.abs(log_counts - x_train @ coefficients)
        robust_scale = 1.4826 * np.quantile(
            abs_residuals, 0.5, weights=base_weights, method="inverted_cdf"
        )
        weights = base_weights * _robust_weights(
            abs_residuals / max(robust_scale, baseline**-0.5)
        )
    # Clip so that a trend extrapolated back over centuries stays within the range of a double.
    return np.exp(np.clip(design @ coefficients, -50, 50))


def _estimate_court_share(observed: np.ndarray, curve: np.ndarray) -> float:
    """Estimate a court's share of the national curve since its first filing, including months with no filings."""
    weights = base_weights = _recency_weights(len(observed), _SHARE_HALF_LIFE)
    for _ in range(_IRLS_ITERATIONS):
        share = weights @ observed / (weights @ curve)
        weights = base_weights * _robust_weights(
            (observed - share * curve) / np.sqrt(2 * share * curve + 1)
        )
    return share


def forecast_filings(
    cases: DataFrame, first_month: date, horizon: int = 12
) -> DataFrame:
    """Return ``(court_slug, bucket, actual, forecast)`` from ``first_month`` on, fitted only on earlier filings."""
    first_month = first_month.replace(day=1)
    month_no = (
        (F.year("filing_date") - first_month.year) * 12
        + F.month("filing_date")
        - first_month.month
    )
    counts = (
        ALL_CASES.dated(cases)
        .groupBy("court_slug", month_no.alias("month_no"))
        .agg(F.count("*").alias("actual"))
    )
    monthly_counts = materialize(counts)
    history = monthly_counts.where("month_no < 0")
    national_counts = np.array(
        history.groupBy("month_no").sum("actual").collect() or [(-1, 1)]
    )
    curve = _fit_national_curve(_monthly_history(*national_counts.T), horizon)

    def forecast_court(court_pdf: pd.DataFrame) -> pd.DataFrame:
        observed = _monthly_history(
            court_pdf.month_no.to_numpy(), court_pdf.actual.to_numpy()
        )
        forecast = (
            _estimate_court_share(observed, curve[-horizon - len(observed) : -horizon])
            * curve[-horizon:]
        )
        return pd.DataFrame(
            {
                "court_slug": court_pdf.court_slug[0],
                "month_no": range(horizon),
                "forecast": forecast,
            }
        )

    return (
        history.groupBy("court_slug")
        .applyInPandas(
            forecast_court, "court_slug string, month_no int, forecast double"
        )
        .join(monthly_counts, ["court_slug", "month_no"], "left")
        .select(
            "court_slug",
            F.add_months(F.lit(first_month), F.col("month_no")).alias("bucket"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "forecast",
        )
    )
