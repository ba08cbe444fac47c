"""Model jobs over the stored tables: what is promised of their results, checked from outside."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from quarry.operators import cnn
from quarry.plans import digits, specimens


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("job", [specimens.species_naive_bayes, specimens.species_svm, specimens.species_tree])
def test_held_out_accuracy(spark, root, job):
    rows = job(spark, root).collect()
    test = specimens.specimen_split(spark, root).where("is_test")
    assert Counter(r.specimen_id for r in rows) == Counter(r.specimen_id for r in test.collect())
    assert np.mean([r.species == r.prediction for r in rows]) >= 0.9


def test_misclassified_are_the_wrong_ones(spark, root):
    wrong = [(r.specimen_id, r.species, r.prediction) for r in specimens.species_naive_bayes(spark, root).collect() if not r.correct]
    assert sorted(map(tuple, specimens.naive_bayes_misclassified(spark, root).collect())) == sorted(wrong)


def test_som_map(spark, root):
    units = sorted(specimens.specimen_som_map(spark, root).collect())
    assert [u.unit for u in units] == list(range(36))
    w = np.array([u.weights for u in units])
    pts = specimens.cluster_points(spark, root).collect()
    x = np.array([p.x for p in pts])
    d2 = ((x[:, None, :] - w[None, :, :]) ** 2).sum(axis=2)
    won = d2.argmin(axis=1)
    assert d2.min(axis=1).sum() <= 0.15 * ((x - x.mean(axis=0)) ** 2).sum()
    for u in units:
        species = Counter(p.species for p, unit in zip(pts, won) if unit == u.unit)
        assert u.points == sum(species.values())
        species.pop(None, None)
        assert u.species == min(species, key=lambda s: (-species[s], s), default=None)
    apart = np.linalg.norm(w[:, None, :] - w[None, :, :], axis=2)
    beside = [apart[a, b] for a in range(36) for b in range(a) if abs(a // 6 - b // 6) + abs(a % 6 - b % 6) == 1]
    assert np.mean(beside) <= 0.6 * apart[np.triu_indices(36, 1)].mean()


def test_grid_follows_the_boosted_model(spark, root):
    _, model = specimens._boost(spark, root)
    rows = specimens.species_decision_grid(spark, root).collect()
    at = np.array([[np.searchsorted(model.edges[0], r.x), np.searchsorted(model.edges[1], r.y)] for r in rows])
    assert (model.predict_bins(at) == [r.prediction for r in rows]).all()
    assert len({(r.ix, r.iy) for r in rows}) == len(rows) == (1 + max(r.ix for r in rows)) * (1 + max(r.iy for r in rows))


def test_digit_confusion(spark, root):
    train, queries = digits._split(spark, root)
    train, queries = sorted(train.collect(), key=lambda r: r.id), queries.collect()
    x = np.array([r.x for r in train])
    want, plurality = Counter(), {r.image_id: r.prediction for r in digits.digit_knn(spark, root).collect()}
    for q in queries:
        nearest = np.argsort(((x - np.array(q.x)) ** 2).sum(axis=1), kind="stable")[:20]
        digit, votes = Counter(train[i].label for i in nearest).most_common(1)[0]
        want[q.digit, digit if votes > 10 else None] += 1
        assert votes <= 10 or plurality[q.id] == digit
    table = digits.digit_confusion(spark, root)
    assert not table.inputFiles()  # counted once, for the reported accuracy and the caller
    assert {(r.digit, r.prediction): r.images for r in table.collect()} == want


def test_digit_cnn_picks_its_images_once(spark, root, monkeypatch):
    monkeypatch.setattr(digits, "_train_cnn", lambda *_: (cnn.init_params(), None))
    head = digits.digit_eval_head(spark, root)
    scored = digits.digit_cnn(spark, root)
    assert head.inputFiles() and not scored.inputFiles()
    assert {(r.image_id, r.digit) for r in scored.collect()} == {(r.image_id, r.digit) for r in head.collect()}
    assert all(len(r.scores) == 10 and r.prediction == r.scores.index(max(r.scores)) for r in scored.collect())
