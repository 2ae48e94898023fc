"""Network simplex solver for the transportation problem with Euclidean distance costs."""

from itertools import cycle, pairwise

import numpy as np

# Sentinel index for the missing endpoint of unshipped supply or unused capacity.
UNMATCHED = -1

# Amounts are quantised to integer multiples of this value so that flows sum exactly.
TOLERANCE = 1e-9


def solve_transport(
    origins: np.ndarray,
    supplies: np.ndarray,
    destinations: np.ndarray,
    capacities: np.ndarray,
) -> list[tuple[int, int, float]]:
    """Return the minimum-cost maximum flow as ``(origin, destination, amount)`` tuples.

    Positions are complex numbers. Excess supply or capacity is paired with ``UNMATCHED``.
    """
    if not len(origins) and not len(destinations):
        return []
    supply, demand = (
        [max(round(v / TOLERANCE), 1) for v in side] for side in (supplies, capacities)
    )
    if sum(supply) > sum(demand):
        return [
            (i, j, v)
            for j, i, v in solve_transport(destinations, capacities, origins, supplies)
        ]

    # A zero-cost dummy origin fills the spare capacity. Perturbing every supply rules out
    # degenerate (zero) flows, which could make the algorithm cycle.
    costs = np.zeros((len(supply) + 1, len(demand)))
    for row, origin in zip(costs, origins):
        row[:] = np.abs(origin - destinations)
    num_origins = len(costs)
    scale = 2 * len(costs) + 1
    supply = [amount * scale + 1 for amount in (*supply, sum(demand) - sum(supply))]
    demand = [amount * scale for amount in demand]
    demand[-1] += num_origins

    tree = _SpanningTree(costs, _build_greedy_plan(costs, supply, demand))
    tree.optimise()
    plan = ((i, j, (flow + num_origins) // scale) for i, j, flow in tree.flows())
    return [
        (i if i < num_origins - 1 else UNMATCHED, j, units * TOLERANCE)
        for i, j, units in plan
        if units
    ]


def _build_greedy_plan(
    costs: np.ndarray, supply: list[int], demand: list[int]
) -> list[tuple]:
    """Build an initial feasible plan in which each origin fills the nearest remaining capacity."""
    plan = []
    unmet_demand = list(demand)
    penalty = np.zeros(len(demand))
    for origin, remaining in enumerate(supply):
        while remaining:
            nearest = int(np.argmin(costs[origin] + penalty))
            flow = min(remaining, unmet_demand[nearest])
            plan.append((origin, nearest, flow))
            remaining, unmet_demand[nearest] = (
                remaining - flow,
                unmet_demand[nearest] - flow,
            )
            penalty[nearest] = 0 if unmet_demand[nearest] else np.inf
    return plan


class _SpanningTree:
    """A transport plan stored as a spanning tree, with origins indexed before destinations.

    Each node stores the flow on the arc to its parent and a dual price (node potential). On every
    tree arc, the origin's price minus the destination's equals the cost. The plan is optimal when
    no arc has a negative reduced cost.
    """

    def __init__(self, costs: np.ndarray, plan: list[tuple]) -> None:
        self._costs = costs
        self._origins = len(costs)
        num_nodes = sum(costs.shape)
        adjacency = [[] for _ in range(num_nodes)]
        for i, j, flow in plan:
            adjacency[i].append((self._origins + j, flow, -costs[i, j]))
            adjacency[self._origins + j].append((i, flow, costs[i, j]))
        self._parent = [None] * num_nodes
        self._flow = [0] * num_nodes
        self._price = np.zeros(num_nodes)
        self._children, queue = [[] for _ in range(num_nodes)], [self._origins - 1]
        for node in queue:
            for child, flow, price_delta in adjacency[node]:
                if child != self._parent[node]:
                    self._hang(child, node, flow)
                    self._price[child] = self._price[node] + price_delta
                    queue.append(child)

    def optimise(self) -> None:
        """Pivot on each origin's best arc in turn until no arc has a negative reduced cost."""
        epsilon = 1e-9 * self._costs.max()
        scans_since_pivot = 0
        for origin in cycle(range(self._origins)):
            adjusted_costs = self._costs[origin] + self._price[self._origins :]
            best = int(adjusted_costs.argmin())
            saving = self._price[origin] - adjusted_costs[best]
            scans_since_pivot = scans_since_pivot + 1
            if saving > epsilon:
                self._enter(origin, self._origins + best, saving)
                scans_since_pivot = 0
            elif scans_since_pivot == self._origins:
                return

    def flows(self) -> list[tuple[int, int, int]]:
        """Return the plan as ``(origin, destination, flow)`` tuples."""
        return [
            (min(node, parent), max(node, parent) - self._origins, self._flow[node])
            for node, parent in enumerate(self._parent)
            if parent is not None
        ]

    def _enter(self, origin: int, destination: int, saving: float) -> None:
        """Pivot: push maximum flow around the entering arc's cycle and remove the leaving arc."""
        origin_path = self._to_root(origin)
        dest_path = self._to_root(destination)
        while origin_path and dest_path and origin_path[-1] == dest_path[-1]:
            del origin_path[-1], dest_path[-1]
        # Origins and destinations alternate along the cycle, so flow decreases on every other arc.
        leaving = min(origin_path[::2] + dest_path[::2], key=self._flow.__getitem__)
        amount = self._flow[leaving]
        for path in (origin_path, dest_path):
            for node, delta in zip(path, cycle((-amount, amount))):
                self._flow[node] += delta

        # Reattach the leaving arc's subtree via the entering arc, reversing the path between them.
        path = (
            [destination, *origin_path]
            if leaving < self._origins
            else [origin, *dest_path]
        )
        for parent, node in pairwise(path[: path.index(leaving, 1) + 1]):
            self._children[self._parent[node]].remove(node)
            flow, amount = amount, self._flow[node]
            self._hang(node, parent, flow)
        subtree = [path[1]]
        for node in subtree:
            subtree += self._children[node]
        self._price[subtree] += -saving if leaving < self._origins else saving

    def _to_root(self, node: int | None) -> list[int]:
        path = []
        while node is not None:
            path.append(node)
            node = self._parent[node]
        return path

    def _hang(self, node: int, parent: int, flow: int) -> None:
        self._parent[node], self._flow[node] = parent, flow
        self._children[parent].append(node)
