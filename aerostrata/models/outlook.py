"""Forecast each city's short-term AQI with a Markov chain of its own hourly level transitions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from aerostrata.analytics.series import POOR_AQI, hourly_aqi_pairs
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import AQI_LEVELS

_OUTLOOK_SCHEMA = "abbr string, hours_ahead int, start_aqi smallint, expected_aqi double, chance_poor double"


def _run_markov_chains(
    batches: Iterator[pd.DataFrame], hours: int
) -> Iterator[pd.DataFrame]:
    """Advance the Markov chains hour by hour, vectorised over the cities in each batch."""
    levels = np.array(AQI_LEVELS)
    identity = np.eye(len(AQI_LEVELS))
    for cities_pdf in batches:
        transition_counts = np.stack(cities_pdf.pop("moves")).reshape(
            -1, *identity.shape
        )
        row_totals = transition_counts.sum(axis=2, keepdims=True)
        transition_probs = np.where(
            row_totals > 0, transition_counts / np.maximum(row_totals, 1), identity
        )
        state_probs = (cities_pdf["start_aqi"].to_numpy()[:, None] == levels).astype(
            float
        )
        for hours_ahead in range(1, hours + 1):
            state_probs = np.einsum("ci,cij->cj", state_probs, transition_probs)
            poor_aqi_prob = state_probs[:, levels >= POOR_AQI].sum(axis=1)
            yield cities_pdf.assign(
                hours_ahead=hours_ahead,
                expected_aqi=state_probs @ levels,
                chance_poor=poor_aqi_prob,
            )


def aqi_outlook(star: StarSchema, hours: int = 24) -> DataFrame:
    """Return each city's expected AQI and probability of poor air for the hours after its latest hourly fact.

    Spark aggregates each city to 25 transition counts. A level with no observed transitions is an absorbing state.
    """
    counts_sql = ", ".join(
        f"count_if(from_aqi = {i} AND to_aqi = {j})"
        for i in AQI_LEVELS
        for j in AQI_LEVELS
    )
    start_aqi = max_by("from_aqi", "hour").alias("start_aqi")
    transition_counts = expr(f"array({counts_sql}) AS moves")
    chains_df = (
        hourly_aqi_pairs(star).groupBy("ville_id").agg(start_aqi, transition_counts)
    )
    return star.by_code(chains_df).mapInPandas(
        partial(_run_markov_chains, hours=hours), _OUTLOOK_SCHEMA
    )
