"""Unoptimised in-memory reference implementations that follow the textbook definitions."""

import itertools

import numpy as np
import pandas as pd

CLASSES = np.array(["high", "low", "medium"])
PROBABILITIES = [f"p_{name}" for name in CLASSES]


def pairwise_distances(a, b, p=2):
    return np.stack([(np.abs(b - point) ** p).sum(axis=1) ** (1 / p) for point in a])


def within_ss(x, labels):
    return sum(
        ((x[labels == label] - x[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def silhouettes(x, labels, distances=None):
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sums = (pairwise_distances(x, x) if distances is None else distances) @ (
        cluster_idx[:, None] == np.arange(len(clusters))
    )
    intra = sums[np.arange(len(x)), cluster_idx] / np.maximum(sizes[cluster_idx] - 1, 1)
    sums[np.arange(len(x)), cluster_idx] = np.inf
    inter = (sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def centroid_indices(x, labels):
    """Return the Davies-Bouldin and Calinski-Harabasz indices."""
    clusters = [x[labels == label] for label in np.unique(labels)]
    means = np.stack([cluster.mean(axis=0) for cluster in clusters])
    scatter = np.array(
        [
            np.linalg.norm(cluster - mean, axis=1).mean()
            for cluster, mean in zip(clusters, means)
        ]
    )
    distances = pairwise_distances(means, means)
    davies_bouldin = (
        ((scatter[:, None] + scatter) / np.where(distances < 1e-9, np.inf, distances))
        .max(axis=1)
        .mean()
    )
    bcss = sum(
        len(cluster) * ((mean - x.mean(axis=0)) ** 2).sum()
        for cluster, mean in zip(clusters, means)
    )
    wcss = within_ss(x, labels)
    return davies_bouldin, (
        bcss * (len(x) - len(clusters)) / (wcss * (len(clusters) - 1))
        if wcss > 1e-15
        else 1.0
    )


def lloyd(x, centres):
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, pairwise_distances(centres, x).argmin(axis=0)
        centres = np.stack(
            [
                x[labels == j].mean(axis=0) if j in labels else centre
                for j, centre in enumerate(centres)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centres


def best_inertia(x, k, n_starts=20):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_starts):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            sq_distances = pairwise_distances(centres, x).min(axis=0) ** 2
            centres = np.vstack(
                [centres, x[rng.choice(len(x), p=sq_distances / sq_distances.sum())]]
            )
        inertias.append(within_ss(x, lloyd(x, centres)[0]))
    return min(inertias)


def dbscan(distances, eps, min_samples):
    is_neighbour = distances <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(is_neighbour), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed], frontier = labels.max() + 1, [seed]
            while frontier:
                new_neighbours = np.flatnonzero(
                    is_neighbour[frontier.pop()] & (labels < 0)
                )
                labels[new_neighbours] = labels[seed]
                frontier += list(new_neighbours[is_core[new_neighbours]])
    return labels, is_core


def ward_merges(x):
    """Return Ward merges as (left, right, height, size), using Lance-Williams updates of the full distance matrix."""
    sq_dist = pairwise_distances(x, x) ** 2
    sizes = np.ones(len(x))
    merges = []
    np.fill_diagonal(sq_dist, np.inf)
    for _ in range(len(x) - 1):
        a, b = divmod(int((sq_dist <= sq_dist.min() + 1e-12).argmax()), len(x))
        merges.append((a, b, sq_dist[a, b] ** 0.5, sizes[a] + sizes[b]))
        numerator = (
            (sizes + sizes[a]) * sq_dist[a]
            + (sizes + sizes[b]) * sq_dist[b]
            - sizes * sq_dist[a, b]
        )
        sizes[a] += sizes[b]
        sq_dist[a] = sq_dist[:, a] = numerator / (sizes + sizes[a])
        sq_dist[b] = sq_dist[:, b] = np.inf
    return merges


def scaled(features: pd.DataFrame, train_ids, scale_flags: bool) -> pd.DataFrame:
    is_flag = features.isin([0, 1]).all()
    imputed_df = features.fillna(features.loc[train_ids].median())
    train_df = imputed_df.loc[train_ids]
    scale = train_df.std(ddof=0).where(
        (train_df.nunique() > 1) & (scale_flags | ~is_flag), 1
    )
    return (imputed_df - train_df.mean().where(~is_flag, 0)) / scale


def train_test_splits(features, split: pd.DataFrame, target, scale_flags):
    """Yield (x_train, y_train, x_test, y_test) for each of the four CV folds, then for the test set."""
    split = split.set_index("game_id").sort_index()
    for test_mask in [*(split.fold == fold for fold in range(4)), split.fold.isna()]:
        train_ids = split.index[split.fold.notna() & ~test_mask]
        test_ids = split.index[test_mask]
        x = scaled(features, train_ids, scale_flags)
        yield x.loc[train_ids].values, split[target][train_ids].values, x.loc[
            test_ids
        ].values, split[target][test_ids].values


def macro_f1(y_true, y_pred):
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    scores = [
        2
        * ((y_true == label) & (y_pred == label)).sum()
        / ((y_true == label).sum() + (y_pred == label).sum())
        for label in sorted({*y_true, *y_pred})
    ]
    return np.mean(scores)


def r_squared(y_true, y_pred):
    return 1 - ((y_true - y_pred) ** 2).sum() / ((y_true - y_true.mean()) ** 2).sum()


def most_probable_class(probabilities):
    return CLASSES[probabilities.round(12).argmax(axis=1)]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def naive_bayes(x, y, x_test, smoothing=1e-9):
    scores = []
    for x_class in (x[y == label] for label in CLASSES):
        variance = x_class.var(axis=0) + smoothing * x.var(axis=0).max()
        deviance = (
            np.log(variance) + (x_test - x_class.mean(axis=0)) ** 2 / variance
        ).sum(axis=1)
        scores.append(np.log(len(x_class)) - deviance / 2)
    return softmax(np.column_stack(scores))


def neighbour_votes(distances, y, k, weighting):
    knn_indices = distances.round(11).argsort(axis=1, kind="stable")[:, :k]
    knn_distances, weights = np.take_along_axis(
        distances, knn_indices, axis=1
    ), np.ones(knn_indices.shape)
    if weighting == "distance":
        weights = np.where(
            knn_distances[:, :1] == 0,
            knn_distances == 0,
            1 / np.maximum(knn_distances, 1e-300),
        )
    votes = np.column_stack(
        [(weights * (y[knn_indices] == label)).sum(axis=1) for label in CLASSES]
    )
    return votes / votes.sum(axis=1, keepdims=True)


def ridge(x, y, x_test, alpha):
    centred = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
    )
    return (x_test - x.mean(axis=0)) @ coefficients + y.mean()


def logistic(x, y, x_test, c, class_weight):
    """Fit multinomial logistic regression and return class probabilities for `x_test`.

    Uses gradient descent with momentum, preconditioned by a fixed bound on the Hessian.
    """
    design = np.column_stack([x, np.ones(len(x))])
    y_onehot = y[:, None] == CLASSES
    weights = c * (
        y_onehot @ (len(y) / (3 * y_onehot.sum(axis=0)))
        if class_weight == "balanced"
        else np.ones(len(y))
    )
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    preconditioner = np.linalg.inv(design.T * weights @ design / 2 + penalty)
    coefficients = velocity = np.zeros((design.shape[1], 3))
    for _ in range(1500):
        gradient = (
            design.T * weights @ (softmax(design @ coefficients) - y_onehot)
            + penalty @ coefficients
        )
        velocity = 0.9 * velocity - preconditioner @ gradient
        coefficients = coefficients + velocity
    return softmax(x_test @ coefficients[:-1] + coefficients[-1])


def decision_tree(x, y_weighted, criterion, max_depth, min_leaf, penalty):
    """Return the cost of the optimally pruned greedy tree and the class probabilities of each row's leaf."""

    def cost(mask):
        totals = y_weighted[mask].sum(axis=0)
        probs = totals[totals > 0] / totals.sum()
        return totals.sum() * (
            1 - probs @ probs if criterion == "gini" else -probs @ np.log2(probs)
        )

    all_rows = np.ones(len(x), dtype=bool)
    leaf_result = cost(all_rows) + penalty, np.tile(
        y_weighted.sum(axis=0) / y_weighted.sum(), (len(x), 1)
    )
    splits = [values <= threshold for values in x.T for threshold in np.unique(values)]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    if not max_depth or not splits:
        return leaf_result
    left = min(splits, key=lambda mask: round(cost(mask) + cost(~mask), 9))
    total_cost, probs = 0, np.empty_like(y_weighted)
    for mask in (left, ~left):
        child_cost, probs[mask] = decision_tree(
            x[mask], y_weighted[mask], criterion, max_depth - 1, min_leaf, penalty
        )
        total_cost += child_cost
    return (total_cost, probs) if total_cost < leaf_result[0] - 1e-9 else leaf_result


def itemset_counts(transactions, max_length):
    itemsets = (
        s
        for items in transactions
        for n in range(1, max_length + 1)
        for s in itertools.combinations(items, n)
    )
    return pd.Series(itemsets).value_counts().to_dict()
