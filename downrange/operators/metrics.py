"""Aggregate metrics collected with `DataFrame.observe`, without an extra pass over the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from downrange.session import materialize


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach metrics to `df`; the returned function gives their values after the first action.

    Attach them after the last shuffle; otherwise retried tasks can be counted more than once.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    observed = df.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return observed, lambda: observation.get


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it together with the observed metric values."""
    observed, get_metrics = observe_metrics(df, **metrics)
    return materialize(observed), get_metrics()
