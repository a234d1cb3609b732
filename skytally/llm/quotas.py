"""Compute per-source quotas for a data mix and allocate them across documents when sources overlap.

A pattern is the set of sources a document belongs to. This module works on sizes aggregated by pattern.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

COST_STEPS = 32


def source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return source sizes, with names in code point order and null last. Documents count towards all their sources."""
    sizes = Counter()
    for pattern, size in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split the budget by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_epochs * sizes[source]))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: float,
    steps: int = COST_STEPS,
) -> dict[Source, Counter[Pattern]]:
    """Solve a min-cost max-flow from patterns to quotas and return each source's allocation by pattern.

    A pattern's capacity is `max_epochs` times its size, split over `steps` arcs of increasing cost to penalise
    repeated use of its documents. All other arcs have zero cost, so the successive shortest path algorithm reduces
    to exhausting the augmenting paths at each cost level in order. Quotas are left partly unmet if overlapping
    sources cannot satisfy them all.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand = Counter(quotas)
    outflow = Counter()
    dead_ends = set()
    for step in range(1, steps + 1):
        for pattern, size in pattern_sizes.items():
            capacity = int(size * max_epochs * step / steps)
            while outflow[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, demand, dead_ends)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                sink = path[-1][1]
                amount = min(
                    capacity - outflow[pattern],
                    demand[sink],
                    *(flow[s][p] for p, s in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += amount
                for supplier, source in reverse_arcs:
                    flow[source][supplier] -= amount
                outflow[pattern] += amount
                demand[sink] -= amount
    return {source: +flow[source] for source in quotas}


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter[Pattern]],
    demand: Counter[Source],
    dead_ends: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path from `start` to an unmet quota by BFS. Each arc but the last displaces the next pattern's flow.

    If no path exists, the visited sources are added to `dead_ends`, since no later flow can open a path from them.
    """
    paths: dict[Source, list[tuple[Pattern, Source]]] = {}
    queue = deque([(start, [])])
    while queue:
        pattern, prefix = queue.popleft()
        unvisited = [
            source
            for source in pattern
            if source not in paths and source not in dead_ends
        ]
        for source in unvisited:
            paths[source] = [*prefix, (pattern, source)]
            if demand[source] > 0:
                return paths[source]
        queue.extend(
            (supplier, paths[source])
            for source in unvisited
            for supplier in +flow[source]
        )
    dead_ends.update(paths)
    return []
