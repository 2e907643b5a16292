"""Daily traffic index per territory that stays comparable when doors open, close or break down.

Each reading is modelled as a door-hour factor times the index of its territory and date, such that
modelled and observed totals match on both margins. Given the index, the factors have a closed form,
so only the index is solved for, using Newton's method. This converges in a few iterations even when
doors overlap so little in time that alternating updates would take thousands.

The Hessian is never materialized. Each iteration multiplies it by a fixed number of basis vectors (a
coarse grid over the dates plus the latest residuals and steps) and takes the best step in their span,
so the state per territory is linear in its number of dates.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_from_unix_date,
    expr,
    inline,
    isnotnull,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from doortally.functions.counts import as_count
from doortally.operators.days import hourly_array, hourly_sum, explode_present_hours
from doortally.operators.doors import with_store
from doortally.operators.joins import join_dimension
from doortally.operators.readings import get_healthy_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import LoopCheckpoint, cached, materialize
from doortally.sources.tables import Tables

MAX_ITERATIONS = 1000
GRID_POINTS = 96
DIRECTION_HISTORY_SIZE = 32
PANELS_PER_BUNDLE = 256
TOLERANCE = 1e-10


def territory_traffic_index(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each territory's daily traffic index from its healthy readings, normalized to a mean of 1."""
    tables = Tables(spark, data_dir)
    territories = tables.stores.where(isnotnull("territory")).select(
        "store_id", "territory"
    )
    with cached(
        with_store(
            get_healthy_days(tables.readings, schedule), tables.doors, territories
        )
    ) as door_days:
        return fit_traffic_index(door_days, schedule)


def fit_traffic_index(
    door_days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Fit the index to pivoted door-days with non-negative readings and a ``territory`` column.

    Door-hours measured on the same dates behave as one series, so they are first merged into a panel.
    Each iteration sums its terms across tasks; only a territory's dates, never its doors, are
    collected into a single task.
    """
    door_days = door_days.withColumn("day", unix_date("open_date"))
    bundles = materialize(
        _bundle_panels(materialize(_build_panels(door_days, schedule)))
    )
    checkpoint = LoopCheckpoint()
    estimate = checkpoint.replace(
        explode_present_hours(door_days, schedule)
        .where(isnotnull("visits_nb"))
        .groupBy("territory", "day")
        .agg(
            count("*").alias("slots"),
            F.sum("visits_nb").alias("visits"),
            avg("visits_nb").alias("index"),
        )
        .groupBy("territory")
        .agg(
            sort_array(collect_list(struct("day", "slots", "visits", "index"))).alias(
                "dates"
            )
        )
        .select("territory", "dates.day", "dates.slots", "dates.visits", "dates.index")
        .withColumn("directions", array().cast("array<double>"))
    )
    for _ in range(MAX_ITERATIONS):
        estimate = checkpoint.replace(_update_estimate(estimate, bundles))
        if estimate.where("NOT settled").isEmpty():
            return estimate.select(
                "territory", inline(arrays_zip("day", "slots", "visits", "index"))
            ).select(
                "territory",
                date_from_unix_date("day").alias("open_date"),
                "slots",
                as_count("visits").alias("visits"),
                col("index").alias("traffic_index"),
            )
    raise RuntimeError(f"the traffic index did not settle in {MAX_ITERATIONS} passes")


def _build_panels(door_days: DataFrame, schedule: Schedule) -> DataFrame:
    measured_mask = hourly_sum(
        "if(counts[{i}] IS NULL, 0, shiftleft(1, {i}))", schedule
    ).alias("measured")
    door_totals = door_days.groupBy("door_name", "territory").agg(
        sort_array(collect_list(struct("day", measured_mask))).alias("days"),
        hourly_array("sum(counts[{i}])", schedule).alias("totals"),
    )
    return (
        door_totals.select(
            "territory", "days", posexplode("totals").alias("i", "total")
        )
        .where(col("total") > 0)
        .groupBy(
            "territory",
            expr("filter(days, d -> getbit(d.measured, i) = 1).day AS measured_days"),
        )
        .agg(F.sum("total").alias("total"))
    )


def _bundle_panels(panels: DataFrame) -> DataFrame:
    """Group panels into rows of bounded size, so each row needs only one copy of its territory's state."""
    bundle_counts = panels.groupBy("territory").agg(
        ceil(count("*") / PANELS_PER_BUNDLE).alias("bundles")
    )
    return (
        join_dimension(panels, materialize(bundle_counts), ["territory"])
        .groupBy("territory", pmod(xxhash64("measured_days"), "bundles"))
        .agg(collect_list(struct("measured_days", "total")).alias("panels"))
        .select("territory", "panels.measured_days", "panels.total")
        .sortWithinPartitions("territory")
    )


def _update_estimate(estimate: DataFrame, bundles: DataFrame) -> DataFrame:
    terms = (
        join_dimension(
            bundles,
            estimate.selectExpr("territory", "day", "index AS level", "directions"),
            ["territory"],
        )
        .mapInPandas(_newton_terms, "territory STRING, terms ARRAY<DOUBLE>")
        .select("territory", posexplode("terms").alias("position", "term"))
        .groupBy("territory", "position")
        .agg(F.sum("term").alias("term"))
        .groupBy("territory")
        .agg(
            sort_array(collect_list(struct("position", "term")))["term"].alias("terms")
        )
    )
    newton_step_udf = pandas_udf(
        _newton_steps, "index ARRAY<DOUBLE>, directions ARRAY<DOUBLE>, settled BOOLEAN"
    )
    step = newton_step_udf("visits", "index", "directions", "terms")
    updated = estimate.join(terms, "territory", "left").withColumn("step", step)
    return updated.select("territory", "day", "slots", "visits", "step.*")


def _newton_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the terms of a partition's bundles per territory. Bundles are stored sorted by territory."""
    bundles = (bundle for batch in batches for bundle in batch.itertuples())
    for territory, group in groupby(bundles, key=attrgetter("territory")):
        yield pd.DataFrame(
            {
                "territory": [territory],
                "terms": [sum(map(_share_products, group)).ravel()],
            }
        )


def _build_basis(num_dates: int, directions: np.ndarray) -> np.ndarray:
    """Build the basis columns: the grid's hat functions, which sum to 1, then the stored search directions."""
    num_points = min(num_dates, GRID_POINTS)
    hat_functions = 1 - np.abs(
        np.linspace(0, num_points - 1, num_dates)[:, None] - np.arange(num_points)
    )
    return np.hstack([hat_functions.clip(0), directions.reshape(-1, num_dates).T])


def _share_products(bundle: tuple) -> np.ndarray:
    """Sum total * shares * (shares . direction) over panels, for each basis direction.

    A panel's shares are the fractions of its total that the index assigns to each date. They sum to 1,
    so the grid columns add up to the modelled visits per date.
    """
    panel_idx = np.repeat(
        np.arange(len(bundle.total)), list(map(len, bundle.measured_days))
    )
    day_idx = np.searchsorted(bundle.day, np.concatenate(bundle.measured_days))
    shares = np.zeros((len(bundle.total), len(bundle.day)))
    shares[panel_idx, day_idx] = bundle.level[day_idx]
    shares /= shares.sum(axis=1, keepdims=True)
    return (shares.T * bundle.total) @ (
        shares @ _build_basis(len(bundle.day), bundle.directions)
    )


def _newton_steps(
    visits: pd.Series, index: pd.Series, directions: pd.Series, terms: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_newton_step, visits, index, directions, terms),
        columns=["index", "directions", "settled"],
    )


def _newton_step(
    visits: np.ndarray,
    index: np.ndarray,
    directions: np.ndarray,
    terms: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Take one damped Newton step on the log of the index. Dates without visits stay at 0."""
    if terms is None:
        return index, directions, True
    num_dates, has_visits = len(index), visits > 0
    basis = _build_basis(num_dates, directions)[has_visits]
    products = terms.reshape(num_dates, -1)[has_visits]
    modelled = products[:, :GRID_POINTS].sum(axis=1)
    residual = visits[has_visits] - modelled
    coefficients = _solve_in_subspace(basis, products, modelled, residual)
    step = basis @ coefficients
    step_size = np.ptp(step)
    index = index.copy()
    index[has_visits] *= np.exp(
        step * np.log1p(step_size) / step_size if step_size > 1 else step
    )

    converged = np.abs(residual / visits[has_visits]).max() < TOLERANCE
    if num_dates <= GRID_POINTS:
        # The grid spans the full space, so the error after a step is about the square of the step size.
        return (
            index / index.mean(),
            directions,
            bool(converged or step_size**2 < TOLERANCE),
        )
    new_directions = np.zeros((2, num_dates))
    new_directions[:, has_visits] = (
        residual + products @ coefficients
    ) / modelled - step, step
    return (
        index / index.mean(),
        np.append(new_directions, directions)[: DIRECTION_HISTORY_SIZE * num_dates],
        bool(converged),
    )


def _solve_in_subspace(
    basis: np.ndarray, products: np.ndarray, modelled: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Orthonormalize the basis and solve the Newton system within its span."""
    scaled_basis = basis * np.sqrt(modelled)[:, None]
    norms = np.linalg.norm(scaled_basis, axis=0)
    norms[norms == 0] = 1
    _, singular_values, vh = np.linalg.svd(scaled_basis / norms, full_matrices=False)
    independent = singular_values > 1e-5
    transform = vh[independent].T / singular_values[independent] / norms[:, None]
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(transform.shape[1]) - (basis @ transform).T @ (products @ transform)
    )
    # The scale of a set of dates that no door connects to the rest is unidentifiable, so leave it unchanged.
    identifiable = eigvals > 1e-13 / singular_values[independent][-1]
    transform = transform @ eigvecs[:, identifiable]
    return transform @ ((basis @ transform).T @ residual / eigvals[identifiable])
