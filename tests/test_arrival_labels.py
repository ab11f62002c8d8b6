"""Tests that hotspot labels assigned on arrival match a sequential replay of the points."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from kerbline.streaming.arrival_labels import RefreshSchedule, stream_label_on_arrival
from tests.tables import append_table_file, make_message
from tests.test_grid_clusters import brute_force_hotspots, get_grid_cell

RECLUSTER_INTERVAL = 200
DECAY = 0.004


def generate_drifting_clusters():
    """Generate (day, latitude, longitude) points, some arriving late. One cluster decays as another emerges."""
    rng = random.Random(8)
    return [
        (
            date(2020, 1, 1) + timedelta(i * 2 - rng.choice([0, 0, 0, 90])),
            rng.gauss(rng.choice([40.6 if i < 300 else 40.9, 40.755]), 0.004),
            rng.gauss(-73.995, 0.004) + rng.choice([0] * 19 + [rng.random()]),
        )
        for i in range(900)
    ]


def compute_hotspots(points):
    """Return (latitude, longitude, cell, hotspot) for the decay-weighted centroid of each hotspot cell."""
    latest_day = max(day for day, _, _ in points)
    weighted_sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for day, latitude, longitude in points:
        weight = 2 ** (-DECAY * (latest_day - day).days)
        for index, value in enumerate((latitude, longitude, 1)):
            weighted_sums[get_grid_cell(latitude, longitude)][index] += weight * value
    centroids = {
        cell: (lat_sum / weight, lon_sum / weight, weight)
        for cell, (lat_sum, lon_sum, weight) in weighted_sums.items()
    }
    return [
        (*centroids[cell][:2], cell, hotspot)
        for cell, (hotspot, _) in brute_force_hotspots(centroids.values()).items()
    ]


def replay_points(points):
    labels, hotspot_counts, known_points, centroids = [], [], 0, []
    for arrival_no, (_, *position) in enumerate(points, start=1):
        if arrival_no in (50, 100) or arrival_no % RECLUSTER_INTERVAL == 0:
            known_points, centroids = arrival_no, compute_hotspots(points[:arrival_no])
            hotspot_counts.append(
                (known_points, len({hotspot for *_, hotspot in centroids}))
            )
        candidates = [
            (math.dist(position, centroid), cell, hotspot)
            for *centroid, cell, hotspot in centroids
        ]
        distance, _, hotspot = min(candidates, default=(math.inf, None, None))
        labels.append((arrival_no, known_points, hotspot if distance <= 0.02 else None))
    return labels, hotspot_counts


def test_early_refreshes_double_up_to_the_regular_interval():
    assert RefreshSchedule(RECLUSTER_INTERVAL).early == [50, 100]


@pytest.mark.parametrize("cuts", [(0, 900), (0, 0, 20, 400, 450, 900)])
def test_labels_and_hotspot_counts_are_independent_of_micro_batch_boundaries(
    spark, data_dir, out_dir, cuts
):
    points = generate_drifting_clusters()
    messages = [
        make_message(i, str(day), latitude=lat, longitude=lon)
        for i, (day, lat, lon) in enumerate(points)
    ]
    for start, end in zip(cuts, cuts[1:], strict=False):
        append_table_file(
            data_dir,
            "ticket_messages",
            [
                make_message(-1, "2020-01-01", latitude="nan"),
                *reversed(messages[start:end]),
            ],
        )
        labelled_df = stream_label_on_arrival(
            spark, data_dir, out_dir, every=RECLUSTER_INTERVAL, decay=DECAY
        )

    expected_labels, expected_counts = replay_points(points)
    assert len({hotspot for *_, hotspot in expected_labels}) > 3
    assert (
        sorted(labelled_df.select("arrival_no", "known_points", "hotspot").collect())
        == expected_labels
    )
    counts_df = spark.read.parquet(f"{out_dir}/label_on_arrival/hotspot_counts").drop(
        "batch"
    )
    assert sorted(counts_df.collect()) == expected_counts
