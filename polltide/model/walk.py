"""Forward-backward propagation of daily evidence through the random walk.

Each step of the walk preserves a Dirichlet's mean and, by variance matching, shrinks its total weight W to
W * c / (c + 1 + W). Decaying the weights and adding each day's evidence thus gives a Dirichlet for every day
without sampling. The recursion is sequential, but only over a run's days-by-options matrix: Spark has already
aggregated the polls, so the cost of this step doesn't depend on the number of polls.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, zip_with

from polltide.core.joins import join_lookup
from polltide.core.tasks import register_pickle_by_value
from polltide.model.inputs import RUN_KEYS, ModelInput, daily_evidence, est_date
from polltide.settings import CONCENTRATION

register_pickle_by_value(__name__)

_WALK_KEYS = [*RUN_KEYS, "concentration", "n_days"]
_STATE_SCHEMA = """
    race_id bigint, horizon date, concentration int, day int, forward array<double>, backward array<double>"""


def compute_daily_states(
    inputs: ModelInput,
    concentration: int | Column = CONCENTRATION,
    last_day_only: bool = False,
) -> DataFrame:
    """Return one row per run and day, with the run's columns and three arrays of Dirichlet weights by slot.

    ``forward`` holds the evidence up to and including the day, ``backward`` the contribution of later days, and
    ``weights`` their sum. ``concentration`` may be a generator expression, to evaluate each run once per value.
    """
    evidence = daily_evidence(inputs).withColumn("concentration", lit(concentration))

    def compute_run_states(cells: pa.Table) -> pa.Table:
        states = _walk_run(cells)
        return states.slice(states.num_rows - 1) if last_day_only else states

    states = evidence.groupBy(*_WALK_KEYS).applyInArrow(
        compute_run_states, _STATE_SCHEMA
    )
    runs = inputs.runs.select(
        *RUN_KEYS, "first_start", "n_days", "n_polls", "options", "colours"
    )
    weights = zip_with(
        "forward", "backward", lambda forward, backward: forward + backward
    )
    return join_lookup(states, runs, RUN_KEYS).select(
        "*", est_date(), weights.alias("weights")
    )


def propagate_weights(evidence: np.ndarray, concentration: float) -> np.ndarray:
    """Return the decayed weights propagated to each day from earlier days of a days-by-options evidence matrix."""
    propagated = np.zeros_like(evidence)
    total_weight = 0.0
    for day, day_weight in enumerate(evidence[:-1].sum(axis=1).tolist()):
        decay = concentration / (concentration + 1 + total_weight + day_weight)
        propagated[day + 1] = (propagated[day] + evidence[day]) * decay
        total_weight = (total_weight + day_weight) * decay
    return propagated


def forward_weights(evidence: np.ndarray, concentration: float) -> np.ndarray:
    """Compute each day's weights from the evidence up to and including that day, using an equal-share prior."""
    with_prior = evidence.copy()
    with_prior[0] += concentration / evidence.shape[1]
    return propagate_weights(with_prior, concentration) + with_prior


def forward_backward_weights(
    evidence: np.ndarray, concentration: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward weights for every day."""
    return (
        forward_weights(evidence, concentration),
        propagate_weights(evidence[::-1], concentration)[::-1],
    )


def _walk_run(cells: pa.Table) -> pa.Table:
    n_days = cells["n_days"][0].as_py()
    slots = cells["slot"].to_numpy()
    evidence = np.zeros((n_days, slots.max() + 1))
    evidence[cells["day"].to_numpy() - 1, slots] = cells["respondents"].to_numpy()
    forward, backward = forward_backward_weights(
        evidence, cells["concentration"][0].as_py()
    )
    offsets = np.arange(0, evidence.size + 1, evidence.shape[1], dtype=np.int32)
    return pa.table(
        {
            **{
                name: pa.repeat(cells[name][0], n_days)
                for name in (*RUN_KEYS, "concentration")
            },
            "day": np.arange(1, n_days + 1, dtype=np.int32),
            "forward": pa.ListArray.from_arrays(offsets, forward.ravel()),
            "backward": pa.ListArray.from_arrays(offsets, backward.ravel()),
        }
    )
