"""Minimum-cost flow for the transportation problem, using successive shortest paths."""

import numpy as np

_ROUNDING_TOLERANCE = 1e-9


def solve_min_cost_flow(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return a matrix whose ``[i, j]`` entry is the integer flow from source ``i`` to sink ``j``.

    All supply is routed, no sink receives more than its demand, and the sum of
    ``flow[i, j] * costs[i, j]`` is minimized.
    """
    if supplies.sum() > demands.sum() or not np.isfinite(costs).all():
        raise ValueError("the demands must cover the supplies, at finite costs")
    supplies = supplies.copy()
    demands = demands.copy()
    flow = np.zeros(costs.shape, np.int64)
    for origin in range(len(supplies)):
        while supplies[origin]:
            sources, sinks = _find_augmenting_path(origin, demands, costs, flow)
            forward = (sources, sinks)
            backward = (sources[:-1], sinks[1:])
            bottleneck = min(supplies[origin], demands[sinks[0]], *flow[backward])
            flow[forward] += bottleneck
            flow[backward] -= bottleneck
            supplies[origin] -= bottleneck
            demands[sinks[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    origin: int, demands: np.ndarray, costs: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and sinks on the cheapest residual path to unmet demand, in reverse order.

    Runs Bellman-Ford on the residual graph. Every source has an edge to every sink. A sink has a
    reverse edge with negated cost to each source that supplies it, which cancels that flow.
    """
    source_dist = np.full(len(costs), np.inf)
    sink_dist = np.full(len(demands), np.inf)
    prev_sink = np.zeros(len(costs), int)
    prev_source = np.zeros(len(demands), int)
    source_dist[origin], sources = 0, np.array([origin])
    while len(sources):
        sinks = _relax(
            source_dist[sources, None] + costs[sources], sources, sink_dist, prev_source
        )
        reverse_dist = np.where(
            flow[:, sinks] > 0, sink_dist[sinks] - costs[:, sinks], np.inf
        )
        sources = _relax(reverse_dist.T, sinks, source_dist, prev_sink)

    sinks = [np.where(demands > 0, sink_dist, np.inf).argmin()]
    while prev_source[sinks[-1]] != origin:
        sinks.append(prev_sink[prev_source[sinks[-1]]])
    return prev_source[sinks], np.array(sinks)


def _relax(
    candidates: np.ndarray,
    from_nodes: np.ndarray,
    distances: np.ndarray,
    predecessors: np.ndarray,
) -> np.ndarray:
    """Relax distances in place using each column's minimum, and return the improved columns."""
    improved = np.flatnonzero(
        candidates.min(axis=0, initial=np.inf) < distances - _ROUNDING_TOLERANCE
    )
    if len(improved):
        distances[improved] = candidates[:, improved].min(axis=0)
        predecessors[improved] = from_nodes[candidates[:, improved].argmin(axis=0)]
    return improved
