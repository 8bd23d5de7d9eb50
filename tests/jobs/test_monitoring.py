import math
from collections import Counter

import numpy as np

from mixwell.plans import monitoring
from tests import brute_force
from tests.helpers import assert_rows, group_by_key, collect_records, vectors


def _score_points(tables) -> list[dict]:
    (rows, x), model = tables.valid(), tables.model()
    scores = zip(model.clusters(x), model.log_density(x), model.cluster_distances(x))
    return [
        row | dict(zip(("cluster", "score", "distance"), s))
        for row, s in zip(rows, scores)
    ]


def test_top_anomalies(spark, tables):
    ranked = sorted(
        _score_points(tables), key=lambda row: (round(row["score"], 9), row["point_id"])
    )
    expected = [
        (rank, row["point_id"], row["source_id"], row["cluster"], row["score"])
        for rank, row in enumerate(ranked[:100], 1)
    ]
    assert_rows(monitoring.top_anomalies(spark, tables.folder), expected, key=1)


def test_anomaly_rates_by_source(spark, tables, tmp_path):
    rows = _score_points(tables)
    threshold = sorted(row["score"] for row in rows)[math.ceil(len(rows) / 100) - 1]
    flagged = {row["point_id"] for row in rows if row["score"] <= threshold + 1e-12}
    expected = []
    for source, group in group_by_key(rows, "source_id").items():
        count = sum(r["point_id"] in flagged for r in group)
        min_score = min(r["score"] for r in group)
        expected.append(
            (source, len(group), count, count / len(group), min_score, threshold)
        )
    result = monitoring.anomaly_rates_by_source(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=1)
    stored = collect_records(spark.read.parquet(f"{tmp_path}/flagged"))
    assert {row["point_id"] for row in stored} == flagged


def test_density_quantiles(spark, tables):
    clusters = group_by_key(_score_points(tables), "cluster")
    actual = collect_records(monitoring.density_quantiles(spark, tables.folder))
    assert len(actual) == 4 * len(clusters)
    for row in actual:
        scores = sorted(member["score"] for member in clusters[row["cluster"]])
        n, quantile = len(scores), row["per_mille"] / 1000
        ranks = np.clip(
            [math.floor((quantile - 5e-4) * n), math.ceil((quantile + 5e-4) * n) + 1],
            1,
            n,
        )
        assert row["n_points"] == n
        assert (
            scores[ranks[0] - 1] - 1e-9
            <= row["log_density"]
            <= scores[ranks[1] - 1] + 1e-9
        )


def test_daily_drift(spark, tables):
    model, expected = tables.model(), []
    dated = (
        r | {"day": r["observed_at"] and r["observed_at"].date()}
        for r in tables["points"]
    )
    for day, rows in sorted(group_by_key(dated, "day").items()):
        if len(
            x := vectors(
                row for row in rows if brute_force.is_valid(row["features"], 3)
            )
        ):
            scores = model.log_density(x)
            score_change = scores.mean() - expected[-1][3] if expected else None
            weight_shift = (
                np.abs(model.responsibilities(x).mean(axis=0) - model.weights).sum() / 2
            )
            counts = len(x), len(rows) - len(x)
            expected.append(
                (
                    day,
                    *counts,
                    scores.mean(),
                    score_change,
                    (scores < -12).sum(),
                    weight_shift,
                )
            )
    assert_rows(monitoring.daily_drift(spark, tables.folder), expected, key=1)


def test_cluster_exemplars(spark, tables):
    expected = []
    for cluster, rows in group_by_key(_score_points(tables), "cluster").items():
        by_vector = group_by_key(
            (row | {"vector": tuple(row["features"])} for row in rows), "vector"
        )
        deduplicated = sorted(
            (group[0]["distance"], group[0]["point_id"], len(group))
            for group in by_vector.values()
        )
        expected += [
            (cluster, rank, *rest, distance)
            for rank, (distance, *rest) in enumerate(deduplicated[:10], 1)
        ]
    assert_rows(monitoring.cluster_exemplars(spark, tables.folder), expected, key=2)


def test_cluster_overlap(spark, tables):
    log_joint = tables.model().log_joint(tables.valid()[1])
    resp, (best, second, _) = (
        brute_force.normalise(log_joint)[1],
        np.argsort(-log_joint, stable=True).T,
    )
    is_ambiguous = resp.max(axis=1) < 0.9
    expected = [
        (
            c,
            j,
            mask.sum(),
            resp[mask, j].mean(),
            (mask & is_ambiguous & (second == j)).sum(),
        )
        for c, mask in enumerate(best == np.arange(3)[:, None])
        for j in range(3)
    ]
    assert_rows(monitoring.cluster_overlap(spark, tables.folder), expected, key=2)


def test_cluster_coverage(spark, tables):
    expected = []
    for cluster, rows in group_by_key(_score_points(tables), "cluster").items():
        distances = np.array([row["distance"] for row in rows])
        for level, threshold in ((50, 2.366), (90, 6.251), (99, 11.345)):
            covered = distances <= threshold
            expected.append(
                (
                    cluster,
                    level,
                    len(distances),
                    covered.sum(),
                    covered.mean(),
                    distances.mean(),
                )
            )
    assert_rows(monitoring.cluster_coverage(spark, tables.folder), expected, key=2)


def test_cluster_label_agreement(spark, tables):
    rows = [row for row in tables.valid()[0] if row["label"] is not None]
    n = len(rows)
    labels = [row["label"] for row in rows]
    expected = []
    for name in ("current", "previous"):
        clusters = tables.model(name).clusters(vectors(rows)).tolist()
        counts = Counter(zip(clusters, labels)), Counter(clusters), Counter(labels)
        joint_pairs, cluster_pairs, label_pairs = (
            sum(math.comb(size, 2) for size in c.values()) for c in counts
        )
        joint_entropy, *marginal_entropies = (
            -sum(s / n * math.log(s / n) for s in c.values()) for c in counts
        )
        expected_pairs = cluster_pairs * label_pairs / math.comb(n, 2)
        purity = (
            sum(max(counts[0][c, label] for label in counts[2]) for c in counts[1]) / n
        )
        adjusted_rand = (joint_pairs - expected_pairs) / (
            (cluster_pairs + label_pairs) / 2 - expected_pairs
        )
        expected.append(
            (
                name,
                n,
                purity,
                adjusted_rand,
                (sum(marginal_entropies) - joint_entropy) / np.mean(marginal_entropies),
            )
        )
    assert_rows(
        monitoring.cluster_label_agreement(spark, tables.folder), expected, key=1
    )


def test_cluster_silhouette(spark, tables):
    _, x = tables.valid()
    labels = tables.model().clusters(x)
    members = [x[labels == c] for c in range(3)]
    expected = []
    for c, points in enumerate(members):
        sq_norms = (points**2).sum(axis=1)
        sq_dist_sums = [
            len(m) * sq_norms - 2 * points @ m.sum(axis=0) + (m**2).sum()
            for m in members
        ]
        intra_dist = sq_dist_sums[c] / (len(points) - 1)
        inter_dist = np.min(
            [sq_dist_sums[j] / len(members[j]) for j in range(3) if j != c], axis=0
        )
        silhouettes = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        expected.append((c, len(points), silhouettes.mean(), (silhouettes < 0).sum()))
    assert_rows(monitoring.cluster_silhouette(spark, tables.folder), expected, key=1)


def test_cluster_principal_axes(spark, tables):
    _, x = tables.valid("wide_points", 32)
    labels = tables.model("wide").clusters(x)
    expected = []
    for cluster in set(labels):
        _, cov = brute_force.mean_and_cov(x[labels == cluster])
        eigvals, eigvecs = brute_force.truncated_eigh(cov)
        for axis_index, (variance, axis) in enumerate(
            zip(eigvals[:-4:-1], eigvecs.T[::-1])
        ):
            loadings = enumerate(axis * np.sign(axis[np.abs(axis).argmax()]))
            expected += [
                (cluster, axis_index, i, variance, variance / cov.trace(), v)
                for i, v in loadings
            ]
    assert_rows(
        monitoring.cluster_principal_axes(spark, tables.folder), expected, key=3
    )


def test_model_migration(spark, tables):
    (_, x), old, new = tables.valid(), tables.model("previous"), tables.model()
    before = old.clusters(x)
    after = new.clusters(x)
    gain = new.log_density(x) - old.log_density(x)
    expected = []
    for (a, b), size in Counter(zip(before, after)).items():
        target_counts = np.bincount(after[before == a])
        mean_gain = gain[(before == a) & (after == b)].mean()
        expected.append(
            (
                a,
                b,
                size,
                size / target_counts.sum(),
                mean_gain,
                b == target_counts.argmax(),
            )
        )
    assert_rows(monitoring.model_migration(spark, tables.folder), expected, key=2)
