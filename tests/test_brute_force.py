"""Queries without a SQL statement, checked against brute-force computations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tests.compare import duck_rows
from tests.conftest import data_folder
from touchpoint.plans import core, extended
from touchpoint.plans.reference import reference_sql

FOLDER = "sf0.01"


def _paths(folder):
    """(path string, visitors, converted) from the reference path counts."""
    _, rows = duck_rows(folder, reference_sql("channel_path_counts"))
    return rows


def _markov(rows, removed=None):
    counts = {}
    for path, visitors, converted in rows:
        states = ["start", *path.split(" > ")]
        ends = [("conv", converted), ("null", visitors - converted)]
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + visitors
        for end, n in ends:
            if n:
                counts[(states[-1], end)] = counts.get((states[-1], end), 0) + n
    out = {}
    for (a, _), n in counts.items():
        out[a] = out.get(a, 0) + n
    transient = sorted({a for a, _ in counts} - {removed})
    ix = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(ix), len(ix)))
    r = np.zeros(len(ix))
    for (a, b), n in counts.items():
        if a not in ix:
            continue
        p = n / out[a]
        if b == "conv":
            r[ix[a]] += p
        elif b in ix:
            q[ix[a], ix[b]] += p
    return float(np.linalg.solve(np.eye(len(ix)) - q, r)[ix["start"]])


def test_approx_distinct_visitors_within_bounds(spark):
    folder = data_folder(FOLDER)
    _, exact = duck_rows(folder, """
        SELECT CAST(visit_date AS DATE) AS d, source, count(DISTINCT visitor_id) AS v, count(*) AS n
        FROM sessions GROUP BY 1, 2""")
    truth = {(d, s): (v, n) for d, s, v, n in exact}
    ours = extended.approx_distinct_visitors(spark, folder).collect()
    assert len(ours) == len(truth)
    for r in ours:
        v, n = truth[(r["visit_day"], r["source"])]
        assert r["visits"] == n
        if v < 100:
            assert r["visitors"] == v
        else:
            assert abs(r["visitors"] - v) <= 0.05 * v


def test_approx_lag_quantiles_rank_bounds(spark):
    folder = data_folder(FOLDER)
    lags = sorted(
        (r["created_at"] - r["visit_date"]).total_seconds() for r in core.won_lead_lag(spark, folder).collect()
    )
    n = len(lags)
    for r in extended.approx_lead_lag_quantiles(spark, folder).collect():
        q, v = r["q"], r["lag_seconds"]
        ranks = [i + 1 for i, x in enumerate(lags) if x == v]
        assert ranks, "the value must come from the data"
        assert any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks)
