"""Reference model fits using dense NumPy matrices, suitable only for small datasets."""

import numpy as np

from tests.support.plain_geometry import find_connected_components


def compute_adjusted_means(hourly_values: dict[tuple, float]) -> list[tuple]:
    """Return each station's hour count, raw mean and adjusted mean, fitting station and hour effects per component."""
    edges = {
        key: ((key[0], "station", key[1]), (key[0], "hour", key[2]))
        for key in hourly_values
    }
    rows = []
    for component in find_connected_components(
        {node for edge in edges.values() for node in edge}, edges.values()
    ):
        column_by_node = {node: index for index, node in enumerate(component)}
        normal_matrix, sums = np.zeros((len(component), len(component))), np.zeros(
            len(component)
        )
        for key, edge in edges.items():
            if edge[0] in column_by_node:
                edge_columns = [column_by_node[node] for node in edge]
                normal_matrix[np.ix_(edge_columns, edge_columns)] += 1
                sums[edge_columns] += hourly_values[key]
        effects = np.append(np.linalg.solve(normal_matrix[:-1, :-1], sums[:-1]), 0)
        mean_hour_effect = np.mean(
            [
                effects[index]
                for node, index in column_by_node.items()
                if node[1] == "hour"
            ]
        )
        rows += [
            (
                network,
                name,
                int(normal_matrix[index, index]),
                sums[index] / normal_matrix[index, index],
                effects[index] + mean_hour_effect,
            )
            for (network, node_type, name), index in column_by_node.items()
            if node_type == "station"
        ]
    return rows


def compute_best_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 200
) -> float:
    """Return the lowest k-means cost across random restarts."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centroids = rng.permutation(points)[:num_clusters]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
