"""Minimum-cost binary labelling of a sparse graph using max-flow/min-cut.

See Greig, Porteous and Seheult, "Exact maximum a posteriori estimation for binary images" (1989).
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

from herdline.runtime.tasks import runs_in_tasks

# Residual capacity from each node to each of its neighbours.
Capacities = list[dict[int, int]]


@runs_in_tasks
def source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize total ``gains`` minus the weights of the cut edges ``(a, b, weight)``.

    A positive gain is the capacity from the source to a node, and a negative gain the capacity from it to the sink.
    Flow is pushed along shortest augmenting paths until none remain. Ties go to the smallest set of nodes.
    """
    excess = list(gains)
    residual: Capacities = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            end = next(
                (
                    node
                    for node in _bfs_reachable(predecessors, residual, on_source_side)
                    if excess[node] < 0
                ),
                None,
            )
            if end is None:
                # These nodes can never reach the sink again, so later searches can skip them.
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment_path(start, end, predecessors, residual, excess)
    return on_source_side


def _bfs_reachable(
    predecessors: dict[int, int], residual: Capacities, excluded: list[bool]
) -> Iterator[int]:
    """Yield nodes reachable from those in ``predecessors`` in breadth-first order, updating it in place."""
    queue = deque(predecessors)
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors and not excluded[neighbour]:
                predecessors[neighbour] = node
                queue.append(neighbour)
                yield neighbour


def _augment_path(
    start: int,
    end: int,
    predecessors: dict[int, int],
    residual: Capacities,
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
