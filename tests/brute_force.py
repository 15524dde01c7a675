"""Single-machine reference implementations for verifying the distributed graph and nearest-neighbor algorithms."""

from collections import defaultdict

import numpy as np
import pytest


def _make_distance_search(memberships):
    """Return a breadth-first search function that computes hop counts from a member to all reachable members."""
    groups_by_member = defaultdict(set)
    members_by_group = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            groups_by_member[member].add(group)
            members_by_group[group].add(member)

    def bfs(start):
        hops = {start: 0}
        queue = [start]
        visited_groups = set()
        for member in queue:
            for group in groups_by_member[member] - visited_groups:
                visited_groups.add(group)
                for neighbor in members_by_group[group] - hops.keys():
                    hops[neighbor] = hops[member] + 1
                    queue.append(neighbor)
        return hops

    return bfs


def components(memberships):
    bfs = _make_distance_search(memberships)
    assignments = {}
    for member in sorted({member for member, _ in memberships}):
        if member not in assignments:
            reachable = bfs(member)
            assignments |= {node: (node, member, len(reachable)) for node in reachable}
    return sorted(assignments.values())


def distances(memberships, sources):
    bfs = _make_distance_search(memberships)
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in bfs(source).items():
            candidates_by_member[member].append((hops, source))
    return sorted(
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    )


def page_rank(nodes, weights, damping=0.85):
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transitions / transitions.sum(axis=0),
        np.ones(len(index)),
    )
    return dict(zip(index, scores / scores.sum()))


def assert_nearest_neighbors(rows, points, k):
    """Assert that sorted (id, rank, neighbor, distance) rows list each point's ``k`` distinct nearest neighbors, excluding itself."""
    neighbors_by_id = defaultdict(list)
    matrix = np.array(list(points.values()))
    for point_id, rank, neighbor, distance in rows:
        assert neighbor != point_id and rank == len(neighbors_by_id[point_id]) + 1
        assert (
            abs(
                distance
                - np.linalg.norm(np.subtract(points[point_id], points[neighbor]))
            )
            <= 1e-7
        )
        neighbors_by_id[point_id].append((neighbor, distance))
    for point_id, point in points.items():
        expected_distances = np.sort(np.linalg.norm(matrix - point, axis=1))[1 : k + 1]
        assert list(dict(neighbors_by_id[point_id]).values()) == pytest.approx(
            list(expected_distances), abs=1e-7
        )
