"""Tests for clustering, checked against brute-force reference implementations."""

import numpy as np
import pytest

from tests.support import brute_force, published_states
from tests.support.builders import read_csv_lines, sheet_row, table, write_tables
from tests.support.comparison import assert_same_rows, connect_duckdb, normalize_rows
from wardlens.errors import ClusteringError
from wardlens.operators.clustering import (
    kmeans,
    profiles,
    segmentation,
    silhouette,
    space,
)
from wardlens.operators.clustering.grid import CELL_BUDGET
from wardlens.operators.dashboard import with_profile
from wardlens.queries import jobs
from wardlens.queries import profiles as queries
from wardlens.sources.annual_sheet import parse_sheet_figures
from wardlens.vocabulary import (
    HIGH_PRESSURE,
    LOW_TURNOVER,
    PROFILE_METRICS,
    SPARE_CAPACITY,
)

PROFILES = [HIGH_PRESSURE, LOW_TURNOVER, SPARE_CAPACITY]
SMALL_BUDGET = 600


def create_figures_df(spark, points):
    rows = [sheet_row(entity_id, point) for entity_id, point in enumerate(points)]
    return parse_sheet_figures(table(spark, "annual_sheet", rows))


def create_labelled_df(spark, points, names):
    labels = [
        {"entity_id": entity_id, "cluster_name": name}
        for entity_id, name in enumerate(names)
    ]
    scaled_df = space.standardize(create_figures_df(spark, points))
    return with_profile(scaled_df, table(spark, "cluster_labels", labels))


def to_pandas_by_entity(df):
    return df.toPandas().set_index("entity_id").sort_index()


def generate_points(shape: str) -> np.ndarray:
    """Generate 3,000 points, far more than the ``SMALL_BUDGET`` grid has cells."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 4)) + 2 * np.eye(4)[rng.integers(3, size=3000)]
    if shape == "a third are equal":
        points[:1000] = points[0]
    if shape == "one outlier dwarfs the rest":
        points[0] = 1e9
    return np.exp(points) if shape == "heavy tails" else points


def test_reads_annual_sheet_csv_in_any_column_order(spark, tmp_path):
    header = ";".join(["note", *reversed(PROFILE_METRICS), "entity_name", "entity_id"])
    path = tmp_path / "sheet.csv"
    path.write_text(
        f'{header}\r\nx;6;-;4;3;2.5;1,5;"São; Beta";7\r\n', encoding="utf-8-sig"
    )
    row = queries.read_annual_sheet(spark, str(path)).first()
    assert row == (7, "São; Beta", 1.5, 2.5, 3, 4, None, 6, True)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    features_df = create_figures_df(
        spark, [[x, 0.1, 1, 1] for x in (0, 1, 4, 6)] + [[99, None, 1, 1]]
    )
    scaler = space.Scaler.fit(features_df)
    assert scaler.deviations == pytest.approx([2.384848, 0, 0, 0])
    assert normalize_rows(scaler.points(features_df).select("z_avg_stay")) == [(0,)] * 4


def test_euclidean_and_squared_silhouettes_differ(spark):
    points_df = create_labelled_df(spark, [[x, 1, 1, 1] for x in (0, 1, 4, 6)], "aabb")
    (euclidean_mean,) = (
        silhouette.compute_exact_silhouette(points_df)
        .agg({"silhouette": "avg"})
        .first()
    )
    assert euclidean_mean == pytest.approx(0.653734)
    overall = (
        silhouette.squared_means(points_df).where("cluster_name = '(all)'").first()
    )
    assert overall.squared_silhouette == pytest.approx(0.862892)


def test_silhouette_is_zero_for_singleton_and_coincident_clusters(spark):
    points_df = create_labelled_df(
        spark, [[0.1] * 4] * 40 + [[7] * 4], "a" * 11 + "b" * 29 + "c"
    )
    assert {
        row.silhouette
        for row in silhouette.compute_exact_silhouette(points_df).collect()
    } == {0}
    assert {
        row.silhouette
        for row in silhouette.compute_squared_silhouette(points_df).collect()
    } == {0}
    assert {
        row.silhouette for row in silhouette.estimated_means(points_df).collect()
    } == {0}


def test_silhouette_is_null_for_single_cluster(spark):
    points_df = create_labelled_df(spark, [[1] * 4, [2] * 4], "aa")
    assert normalize_rows(silhouette.compute_exact_silhouette(points_df)) == [
        (0, "a", None, None),
        (1, "a", None, None),
    ]
    for compute_means in (silhouette.squared_means, silhouette.estimated_means):
        assert normalize_rows(compute_means(points_df)) == [
            ("(all)", 2, None),
            ("a", 2, None),
        ]


def test_exact_silhouette_is_independent_of_tiling(spark):
    raw = generate_points("a third are equal")
    names = ["abcd"[column] for column in raw.argmax(axis=1)]
    actual = to_pandas_by_entity(
        silhouette.compute_exact_silhouette(create_labelled_df(spark, raw, names))
    )
    expected = brute_force.silhouette_scores(
        (raw - raw.mean(axis=0)) / raw.std(axis=0), names
    )
    assert actual["silhouette"].to_numpy() == pytest.approx(expected, abs=1e-9)


def test_tile_emits_at_most_one_row_per_block_and_cluster(spark, monkeypatch):
    emitted_rows = spark.sparkContext.accumulator(0)
    original_tile_totals = silhouette._tile_totals
    num_blocks = 6

    def tile_totals_spy(*args):
        compute_totals = original_tile_totals(*args)

        def compute_and_count(tile):
            emitted_rows.add(len(rows := compute_totals(tile)))
            return rows

        return compute_and_count

    monkeypatch.setattr(silhouette, "_tile_totals", tile_totals_spy)
    monkeypatch.setattr(silhouette, "_block_count", lambda *_: num_blocks)
    # Most blocks lack the two tiny clusters, and some points are duplicated across clusters.
    raw = np.random.default_rng(3).normal(size=(600, 4))
    raw = np.vstack([raw, raw[:50], raw[50:100] + 1e-9])
    names = ["lone", "pair", "pair", *("abc"[n % 7 % 3] for n in range(3, len(raw)))]
    actual = to_pandas_by_entity(
        silhouette.compute_exact_silhouette(create_labelled_df(spark, raw, names))
    )
    expected = brute_force.silhouette_scores(
        (raw - raw.mean(axis=0)) / raw.std(axis=0), names
    )
    assert actual["silhouette"].to_numpy() == pytest.approx(expected, abs=1e-9)
    assert emitted_rows.value <= num_blocks**2 * len(set(names))


@pytest.mark.parametrize("size", [0, 6])
def test_exact_silhouette_handles_duplicates_missing_labels_and_empty_input(
    spark, tmp_path, size
):
    coordinates = [0, 0, -1, 1, 0, None]
    names = ["m", "m", "b", "a", None, "a"]
    sheet_rows = [sheet_row(n, [x, 1, 1, 1]) for n, x in enumerate(coordinates[:size])]
    labels = [{"entity_id": n, "cluster_name": name} for n, name in enumerate(names)]
    input_dir = write_tables(
        tmp_path, annual_sheet=sheet_rows + sheet_rows[:1], cluster_labels=labels
    )
    expected = [(n, "m", "a", 1.0) for n in (0, 0, 1)] + [
        (2, "b", "m", 0.0),
        (3, "a", "m", 0.0),
    ]
    assert_same_rows(queries.silhouette_exact(spark, input_dir), expected[:size])


@pytest.mark.parametrize("shape", ["heavy tails", "one outlier dwarfs the rest"])
def test_coarse_grid_silhouette_estimate_is_within_tolerance(spark, shape):
    raw = generate_points(shape)
    names = np.where(raw[:, 0] > raw[:, 1], "a", "b")
    exact = brute_force.silhouette_scores(
        (raw - raw.mean(axis=0)) / raw.std(axis=0), names
    )
    for row in silhouette.estimated_means(
        create_labelled_df(spark, raw, names), SMALL_BUDGET
    ).collect():
        cluster_scores = (
            exact if row.cluster_name == "(all)" else exact[names == row.cluster_name]
        )
        assert row.points == len(cluster_scores)
        assert row.silhouette == pytest.approx(cluster_scores.mean(), abs=0.02)


def test_silhouette_estimate_is_exact_with_one_cell_per_point(spark, data_dir):
    scores_pdf = brute_force.run_reference_sql(data_dir, "silhouette_exact")
    groups = [*scores_pdf.groupby("cluster_name"), ("(all)", scores_pdf)]
    expected = [
        (name, len(group), float(group["silhouette"].mean())) for name, group in groups
    ]
    assert_same_rows(queries.silhouette_estimate(spark, data_dir), expected)


@pytest.mark.parametrize(
    "shape", ["a third are equal", "heavy tails", "one outlier dwarfs the rest"]
)
def test_coarse_grid_initialization_converges_to_low_cost_clustering(spark, shape):
    points_df = segmentation.prepare_points(
        create_figures_df(spark, generate_points(shape)), budget=SMALL_BUDGET
    )
    points_pdf = to_pandas_by_entity(points_df)
    assert points_pdf["cell"].nunique() < 1.2 * SMALL_BUDGET
    labels = to_pandas_by_entity(segmentation.cluster_with_distances(points_df, 4))[
        "cluster_id"
    ].to_numpy()
    scaled = brute_force.standardize(points_pdf)
    assert brute_force.cost(scaled, labels) <= 1.01 * brute_force.best_cost(scaled, 4)
    nearest = brute_force.pairwise_distances(
        scaled, brute_force.compute_centroids(scaled, labels)
    ).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99


def test_kmeans_restarts_keep_lowest_cost_run(spark, data_dir):
    sheet_pdf = brute_force.load_usable_sheet(data_dir)
    actual = to_pandas_by_entity(queries.kmeans_restarts(spark, data_dir))
    points = brute_force.standardize(sheet_pdf)
    labels = actual["cluster_id"].to_numpy()
    assert list(actual.index) == list(sheet_pdf.index)
    assert sorted(set(actual["cluster_name"])) == [f"Cluster {n}" for n in range(5)]
    assert brute_force.cost(points, labels) <= 1.01 * brute_force.best_cost(points, 5)
    distances = np.linalg.norm(
        points - brute_force.compute_centroids(points, labels)[labels], axis=1
    )
    assert actual["distance"].to_numpy() == pytest.approx(distances)


@pytest.mark.parametrize("budget", [SMALL_BUDGET, CELL_BUDGET])
def test_single_start_is_independent_of_input_partitioning(spark, budget):
    features_df = create_figures_df(spark, generate_points("a third are equal"))

    def run_clustering(num_partitions):
        points_df = segmentation.prepare_points(
            features_df.repartition(num_partitions), budget=budget
        )
        return segmentation.cluster_with_distances(
            points_df, 5, kmeans.SearchConfig(starts=1)
        )

    assert_same_rows(run_clustering(1), run_clustering(7))


def test_fewer_distinct_points_than_clusters_raises(spark):
    points_df = segmentation.prepare_points(
        create_figures_df(spark, [[1] * 4, [2] * 4, [4] * 4] * 3)
    )
    models = kmeans.fit(points_df, [2, 3, 4])
    with pytest.raises(ClusteringError):
        models.only(4)
    scores = normalize_rows(
        segmentation.score_ks(points_df, models, [2, 3, 4]).where("cost IS NULL")
    )
    assert scores == [(3, 9, None, None), (4, 9, None, None)]


def test_supports_large_k(spark):
    centroids = [[100 * n, n % 3, n % 4, 1] for n in range(12)]
    points_df = segmentation.prepare_points(create_figures_df(spark, centroids * 7))
    grouped = segmentation.cluster_with_distances(points_df, 12).groupBy(
        "cluster_id", "distance"
    )
    assert normalize_rows(grouped.count()) == [(n, 0, 7) for n in range(12)]


def test_k_sweep_scores_match_brute_force(spark, sample_dir, tmp_path):
    points = brute_force.standardize(brute_force.load_usable_sheet(sample_dir))
    scores = queries.k_sweep(spark, sample_dir, str(tmp_path)).collect()
    assert [row[:2] for row in scores] == [(k, len(points)) for k in range(2, 7)]
    assert [line[0] for line in read_csv_lines(tmp_path / "k_scores")] == list("k23456")
    for row in scores:
        labels = brute_force.best_labels(points, row.k)
        assert row.cost == pytest.approx(brute_force.cost(points, labels), rel=0.01)
        exact = brute_force.silhouette_scores(points, labels).mean()
        assert row.silhouette == pytest.approx(exact, abs=0.02)


def test_coarse_grid_scores_match_point_level_scores(spark):
    points_df = segmentation.prepare_points(
        create_figures_df(spark, generate_points("plain")), budget=SMALL_BUDGET
    )
    models = kmeans.fit(points_df, [2, 3])
    assignments_pdf = models.assign(points_df).toPandas()
    for row in segmentation.score_ks(points_df, models, [2, 3]).collect():
        members_pdf = assignments_pdf[assignments_pdf["k"] == row.k]
        scaled = brute_force.standardize(members_pdf)
        labels = members_pdf["cluster_id"]
        assert row.cost == pytest.approx(brute_force.cost(scaled, labels))
        exact = brute_force.silhouette_scores(scaled, labels).mean()
        assert row.silhouette == pytest.approx(exact, abs=0.01)


def test_grid_is_refined_until_error_is_within_tolerance(spark):
    raw = generate_points("plain")
    names = np.where(raw[:, 0] > raw[:, 1], "a", "b")
    exact = brute_force.silhouette_scores(
        (raw - raw.mean(axis=0)) / raw.std(axis=0), names
    ).mean()
    means_df = silhouette.estimated_means(
        create_labelled_df(spark, raw, names), 100, allowed_error=0.001
    )
    assert means_df.where("points = 3000").first().silhouette == pytest.approx(
        exact, abs=0.001
    )


def test_default_settings_meet_tolerances_on_50k_points(spark, tmp_path):
    rng = np.random.default_rng(8)
    true_centroids = 3 * np.eye(5, 4)[rng.integers(5, size=50_000)]
    raw = np.exp(0.3 * rng.normal(true_centroids))
    input_dir = write_tables(
        tmp_path, annual_sheet=[sheet_row(*row) for row in enumerate(raw)]
    )
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    labels = to_pandas_by_entity(queries.kmeans_restarts(spark, input_dir))[
        "cluster_id"
    ].to_numpy()
    assert brute_force.cost(points, labels) <= 1.01 * brute_force.best_cost(points, 5)
    nearest = brute_force.pairwise_distances(
        points, brute_force.compute_centroids(points, labels)
    ).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99

    sweep_row = queries.k_sweep(spark, input_dir).where("k = 5").first()
    assert sweep_row.cost == pytest.approx(brute_force.cost(points, labels))
    # The points are in random order, so the first 4,000 estimate the mean to within about 0.003.
    sample_mean = brute_force.silhouette_scores(points, labels, scored=4_000).mean()
    assert sweep_row.silhouette == pytest.approx(sample_mean, abs=0.015)


def test_reproduces_reference_state_clustering(spark, tmp_path):
    sheet_rows = [sheet_row(*state) for state in published_states.FEATURES.items()]
    work_dir = write_tables(tmp_path, annual_sheet=sheet_rows)
    clusters_df = jobs.segment_entities(spark, work_dir, work_dir)
    sizes = dict(clusters_df.groupBy("cluster_name").count().collect())
    assert sizes == dict(zip(PROFILES, published_states.PROFILE_SIZES))
    scores = (
        line.replace(",", ".").split(";")
        for line in read_csv_lines(tmp_path / "k_scores")[1:3]
    )
    rounded = {int(k): round(float(score), 3) for k, *_, score in scores}
    assert rounded == published_states.SILHOUETTES


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    points_df = segmentation.prepare_points(
        create_figures_df(spark, generate_points("plain")), budget=SMALL_BUDGET
    )
    with pytest.raises(ClusteringError, match="settle"):
        kmeans.fit(points_df, [4], search=kmeans.SearchConfig(starts=1))


def test_segmentation_preserves_all_rows_and_clusters_only_usable_ones(spark, data_dir):
    clusters_df = jobs.segment_entities(spark, data_dir)
    features_df = queries.read_annual_sheet(spark, data_dir).drop("usable")
    assert_same_rows(clusters_df.select(features_df.columns), features_df)
    members_pdf = to_pandas_by_entity(clusters_df.where("cluster_id IS NOT NULL"))
    assert list(members_pdf.index) == list(
        brute_force.load_usable_sheet(data_dir).index
    )
    brute_force.assert_valid_profiles(members_pdf)


def test_segments_state_level_aggregates(spark, sample_dir):
    actual = jobs.segment_states(spark, sample_dir).toPandas().sort_values("state_code")
    expected = brute_force.run_reference_sql(
        sample_dir, "state_indicators"
    ).sort_values("state_code")
    columns = ["state_code", *PROFILE_METRICS]
    assert actual[columns].to_numpy() == pytest.approx(expected[columns].to_numpy())
    brute_force.assert_valid_profiles(actual)


def test_segments_each_state_independently(spark, data_dir):
    states_pdf = (
        connect_duckdb(data_dir)
        .execute("SELECT entity_id, state_code FROM entity_registry")
        .df()
    )
    registered_pdf = brute_force.load_usable_sheet(data_dir).join(
        states_pdf.set_index("entity_id"), how="inner"
    )
    actual = to_pandas_by_entity(queries.segment_within_states(spark, data_dir))
    assert actual["state_code"].to_dict() == registered_pdf["state_code"].to_dict()
    for _, members_pdf in registered_pdf.join(actual["cluster_name"]).groupby(
        "state_code"
    ):
        if len(np.unique(brute_force.standardize(members_pdf), axis=0)) < 3:
            assert members_pdf["cluster_name"].isna().all()
        else:
            brute_force.assert_valid_profiles(members_pdf)


def test_warm_start_matches_lloyd_from_published_centroids(spark, data_dir):
    sheet_pdf = (
        brute_force.run_reference_sql(data_dir, "sheet_points")
        .set_index("entity_id")
        .sort_index()
    )
    points = np.stack(sheet_pdf["point"])
    has_label = sheet_pdf["cluster_name"].notna().to_numpy()
    published_names = sheet_pdf["cluster_name"][has_label].to_numpy()
    labels, centroids = brute_force.run_lloyd(
        points, brute_force.compute_centroids(points[has_label], published_names)
    )
    actual = to_pandas_by_entity(queries.kmeans_warm_start(spark, data_dir))
    assert actual["published_name"].equals(sheet_pdf["cluster_name"])
    assert list(actual["cluster_name"]) == list(np.unique(published_names)[labels])
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert actual["distance"].to_numpy() == pytest.approx(distances)


def test_assignments_are_null_without_published_profiles(spark, tmp_path):
    input_dir = write_tables(tmp_path, annual_sheet=[sheet_row(1, [1, 2, 3, 4])])
    for query in (queries.kmeans_warm_start, queries.assign_nearest_profile):
        assert normalize_rows(query(spark, input_dir)) == [(1, None, None, None)]


def test_only_boundary_entity_is_unstable(spark, tmp_path):
    centroids = np.array([[50, 4, 1, 14], [30, 9, 2, 11], [35, 4, 3, 8]])
    noise = np.random.default_rng(2).normal(scale=0.1, size=(20, 4))
    points = [
        centroid + sign * offset
        for centroid in centroids
        for offset in noise
        for sign in (1, -1)
    ]
    points.append(centroids[1:].mean(axis=0))
    sheet_rows = [sheet_row(entity_id, point) for entity_id, point in enumerate(points)]
    actual = to_pandas_by_entity(
        queries.cluster_stability(
            spark, write_tables(tmp_path, annual_sheet=sheet_rows)
        )
    )
    stable_rows = actual.iloc[:-1]
    boundary_row = actual.iloc[-1]
    assert list(stable_rows["cluster_name"]) == list(np.repeat(PROFILES, 40))
    assert (stable_rows["stability"] == 1).all() and stable_rows[
        "runner_up"
    ].isna().all()
    assert 0 < boundary_row["stability"] < 1
    assert {boundary_row["cluster_name"], boundary_row["runner_up"]} == {
        LOW_TURNOVER,
        SPARE_CAPACITY,
    }


@pytest.mark.parametrize(
    "means",
    ["(0, 50, 9), (1, 30, 6), (2, 35, 4)", "(0, 50, 1), (1, 50, 5), (2, 50, 5)"],
    ids=["the busiest is named first", "ties go to the lowest id"],
)
def test_profile_names_are_derived_from_cluster_means(spark, means):
    clusters_df = spark.sql(
        f"FROM VALUES {means} AS t(id, admissions_per_bed, avg_stay)"
    )
    named_df = profiles.with_profile_name(clusters_df, "id").orderBy("id")
    assert [row.profile for row in named_df.collect()] == PROFILES


def test_profile_means_round_half_to_even(spark):
    members_df = create_labelled_df(spark, [[0.125, 0.375, 1, 1]], "a")
    assert profiles.describe_profiles(members_df).first() == (
        "a",
        1,
        0.12,
        0.38,
        1,
        1,
        None,
        None,
    )


def test_member_lists_are_independent_of_page_size(spark, awkward_dir):
    members_df = queries.cluster_listing(spark, awkward_dir)
    assert (
        max(row.entities for row in profiles.member_pages(members_df, 2).collect()) == 2
    )
    assert_same_rows(
        profiles.build_member_lists(members_df, 2),
        queries.cluster_members(spark, awkward_dir),
    )
