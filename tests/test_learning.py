"""Models beat their trivial baselines on held-out rows; neighbour search recall."""

from __future__ import annotations

import numpy as np

from tracksmith.plans import learning as ML
from tracksmith.plans.pipeline import LibraryPipeline


def test_genre_model_beats_majority_class(spark, small):
    acc, base = ML.genre_model_holdout(spark, small)
    assert acc > base


def test_rating_model_beats_the_mean(spark, small):
    mae, base = ML.rating_model_holdout(spark, small)
    assert mae < base


def test_spectrum_neighbours_recall_and_distances(spark, small):
    points = ML.valid_spectra(LibraryPipeline(spark, small).file_tags)
    got = ML.spectrum_neighbours(points).collect()
    rows = points.collect()
    by_lib = {}
    for r in rows:
        by_lib.setdefault(r.library_id, []).append(r)
    found, total = 0, 0
    listed = {}
    for g in got:
        listed.setdefault((g.library_id, g.file_path), set()).add(g.neighbor_path)
    for lib, members in by_lib.items():
        x = np.array([m.bands for m in members])
        d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
        np.fill_diagonal(d, np.inf)
        for i, m in enumerate(members):
            order = sorted(range(len(members)), key=lambda j: (d[i, j], members[j].file_path))[: min(10, len(members) - 1)]
            exact = {members[j].file_path for j in order}
            found += len(exact & listed.get((lib, m.file_path), set()))
            total += len(exact)
    assert found / total >= 0.9
    sample = {(r.library_id, r.file_path): r.bands for r in rows}
    for g in got[:200]:
        a, b = np.array(sample[(g.library_id, g.file_path)]), np.array(sample[(g.library_id, g.neighbor_path)])
        assert abs(np.linalg.norm(a - b) - g.distance) < 1e-9


def test_neighbours_beside_a_large_library(spark):
    """One library of 6,000 files and 40 of 30: every file's ten nearest, whatever the size of its library."""
    draw = np.random.default_rng(3)
    sizes = {0: 6000, **dict.fromkeys(range(1, 41), 30)}
    spectra = {lib: draw.normal(0, 1, (n, ML.BANDS)).round(1) for lib, n in sizes.items()}
    rows = [(lib, f"{i:05}", x.tolist()) for lib, xs in spectra.items() for i, x in enumerate(xs)]
    points = spark.createDataFrame(rows, "library_id long, file_path string, bands array<double>")
    got = {}
    for r in ML.spectrum_neighbours(points, block=2500).orderBy("rank").collect():
        got.setdefault((r.library_id, r.file_path), []).append(r.distance)
    for lib, xs in spectra.items():
        for i in range(0, len(xs), 29):
            exact = np.sort(np.sqrt(((xs - xs[i]) ** 2).sum(-1)))[1:11]
            assert np.allclose(got[lib, f"{i:05}"], exact)
