"""Structural break detection for level shifts in monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalake.functions.numbers import between
from vitalake.operators.relational import aggregate, with_columns
from vitalake.vocabulary import STUDY_WINDOW, YearRange

_TIE_TOLERANCE = 1e-9


def detect_structural_breaks(
    totals_df: DataFrame,
    series_keys: Sequence[str],
    years: YearRange = STUDY_WINDOW,
    min_segment_months: int = 12,
) -> DataFrame:
    """Find the breakpoint in each series whose two segment means explain the most variance.

    ``fecha_quiebre`` is the start of the second segment, and ``r2`` is the fraction of variance
    explained. Ties go to the earliest split. Missing months count as 0 deaths, and the series is not
    detrended or seasonally adjusted. A constant series has no break. Each series has only twelve
    totals per year, so collecting it into one row is safe at any scale.
    """
    n_months = 12 * (years.last - years.first + 1)
    series_df = aggregate(
        totals_df.filter(between("anio", *years)),
        *series_keys,
        defunciones="sum(observado)",
        by_month=f"map_from_entries(collect_list((12 * (anio - {years.first}) + mes, observado)))",
    )
    filled_df = with_columns(
        series_df,
        deaths=f"transform(sequence(1, {n_months}), month -> coalesce(by_month[month], 0))",
    )
    total_ss_expr = f"aggregate(deaths, 0D, (total, month) -> total + pow(month - defunciones / {n_months}, 2))"
    splits_expr = (
        f"explode(sequence({min_segment_months}, {n_months - min_segment_months}))"
    )
    splits_df = with_columns(
        with_columns(filled_df, squares=total_ss_expr), earlier=splits_expr
    )
    means_df = with_columns(
        with_columns(
            splits_df,
            before="aggregate(slice(deaths, 1, earlier), 0L, (total, month) -> total + month)",
        ),
        media_antes="before / earlier",
        media_despues=f"(defunciones - before) / ({n_months} - earlier)",
    )
    explained_ss_expr = f"earlier * ({n_months} - earlier) / {n_months} * pow(media_despues - media_antes, 2)"
    scored_df = with_columns(means_df, r2=f"try_divide({explained_ss_expr}, squares)")
    flagged_df = with_columns(
        scored_df,
        is_best=f"r2 >= max(r2) OVER (PARTITION BY {', '.join(series_keys)}) - {_TIE_TOLERANCE}",
    )
    breaks_df = aggregate(
        flagged_df,
        *series_keys,
        "defunciones",
        best="min((earlier, media_antes, media_despues, r2)) FILTER (WHERE is_best)",
    )
    return breaks_df.selectExpr(
        *series_keys,
        "defunciones",
        f"add_months(make_date({years.first}, 1, 1), best.earlier) AS fecha_quiebre",
        *("best.media_antes", "best.media_despues", "best.r2"),
    )
