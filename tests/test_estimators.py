"""Tests for the distributed estimators on synthetic data, including cases where no estimate exists."""

import math
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from fleetmart.stats import results, tails
from fleetmart.stats.bootstrap import compute_bootstrap_totals
from fleetmart.stats.design import Model, prepare
from fleetmart.stats.glm import LEAST_SQUARES, LOGISTIC, fit_glm
from fleetmart.stats.rank_sum import mann_whitney
from tests import textbook
from tests.comparing import to_records

MODEL = Model(
    "test", "y", "treated", flags=("treated",), covariates=("x",), factors=("site",)
)
COUNT_MODEL = Model(
    "test",
    "y",
    "treated",
    flags=("treated",),
    covariates=("x",),
    factors=("site",),
    offset="size",
)


@pytest.fixture
def rng():
    return np.random.default_rng(11)


@pytest.fixture
def rows(rng):
    size = 600
    columns = {
        "treated": rng.random(size) < 0.4,
        "x": rng.normal(size=size),
        "site": rng.choice([2, 10, 33], size),
    }
    return pd.DataFrame(columns | {"size": rng.normal(size=size) / 2})


def make_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False)
    ).coalesce(3)


def dense(rows, *factors):
    return textbook.build_design_matrix(rows, ["treated", "x"], ["site", *factors])


def assert_effect(fit, expected, rel=1e-6):
    assert {name: fit.effect()[name] for name in expected} == approx(expected, rel=rel)


def test_iterative_fit_scans_input_once(cluster_like, rows, rng):
    rows["y"] = rng.random(len(rows)) < textbook.expit(rows.treated + rows.x / 2)
    source_df = make_df(cluster_like, rows)
    rows_read = cluster_like.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sample = prepare(source_df.mapInArrow(count_rows, source_df.schema), MODEL)
    rows_read_before_fit = rows_read.value
    assert_effect(
        fit_glm(sample, LOGISTIC),
        textbook.fit_logistic(dense(rows), rows.y).of("treated", scale=math.exp),
    )
    assert rows_read.value - rows_read_before_fit == len(rows)


def test_logistic_fit_matches_reference_for_large_effect(cluster_like, rows, rng):
    rows["y"] = rng.random(len(rows)) < textbook.expit(
        -4 + 7 * rows.treated + rows.x / 2
    )
    fit = fit_glm(prepare(make_df(cluster_like, rows), MODEL), LOGISTIC)
    expected = textbook.fit_logistic(dense(rows), rows.y)
    assert_effect(fit, expected.of("treated", scale=math.exp))
    risk = textbook.standardized_risk_difference(dense(rows), expected, "treated")
    difference = risk["risk_difference"]
    margin = textbook.Z_CRITICAL_95 * risk["risk_difference_se"]
    ci_bounds = {
        "risk_difference_ci_low": difference - margin,
        "risk_difference_ci_high": difference + margin,
    }
    assert fit.extras == approx(risk | ci_bounds)
    assert fit.condition_number == approx(np.linalg.cond(dense(rows)))


def test_row_with_leverage_one_adds_no_variance(cluster_like, rows, rng):
    rows["y"] = 1e5 * (rows.treated + rng.normal(size=len(rows)))
    rows.loc[0, "site"] = 77
    fit = fit_glm(prepare(make_df(cluster_like, rows), MODEL), LEAST_SQUARES)
    assert_effect(fit, textbook.fit_ols(dense(rows), rows.y).of("treated"))


@pytest.mark.parametrize(
    "outcome",
    [
        "treated",
        "noise & (site != 2)",
        "x > 0.3",
        "(treated & (site == 10)) | (noise & (treated != (site == 10)))",
    ],
    ids=["by a flag", "by the lowest level", "by a covariate", "by two terms together"],
)
def test_separation_returns_no_estimates(spark, rows, rng, outcome):
    rows["y"] = rows.assign(noise=rng.random(len(rows)) < 0.5).eval(outcome)
    fit = fit_glm(prepare(make_df(spark, rows), MODEL), LOGISTIC)
    assert fit.problem == results.SEPARATION
    assert set(fit.effect().values()) == {None}


@pytest.mark.parametrize(
    "change",
    [
        {"treated": True},
        {"treated": False},
        {"x": lambda rows: 3.0 * (rows.site == 10) - 1},
    ],
)
def test_collinear_terms_return_no_estimates(spark, rows, rng, change):
    rows = rows.assign(y=rng.random(len(rows)) < 0.5, **change)
    fit = fit_glm(prepare(make_df(spark, rows), MODEL), LOGISTIC)
    assert (fit.problem, fit.condition_number) == (results.DEPENDENT_TERMS, None)


def test_high_cardinality_factor_stays_index_encoded_and_matches_one_hot_fit(
    cluster_like, rows, rng
):
    rows = rows.assign(
        site=np.arange(len(rows)) % 30, kind=rng.choice(["a", "b", "c"], len(rows))
    )
    rows["y"] = rng.random(len(rows)) < textbook.expit(rows.x / 2)
    sample = prepare(
        make_df(cluster_like, rows), replace(MODEL, factors=("site", "kind"))
    )
    assert sample.design.encode(
        sample.rows.toArrow().combine_chunks().to_batches()[0]
    ).x.dense.shape == (600, 5)
    fit = fit_glm(sample, LOGISTIC)
    reference_fit = textbook.fit_logistic(dense(rows, "kind"), rows.y)
    for term in fit.terms:
        expected = reference_fit.of(term.replace("[", "_").rstrip("]"), scale=math.exp)
        std_error = (
            math.log(expected["ci_high"] / expected["estimate"])
            / textbook.Z_CRITICAL_95
        )
        assert fit.effect(term) == approx(expected | {"std_error": std_error})
    assert fit.condition_number == approx(np.linalg.cond(dense(rows, "kind")))


def test_mann_whitney_matches_pairwise_count(cluster_like, rng):
    rows = pd.DataFrame(
        {"value": rng.integers(0, 12, 200), "flag": rng.random(200) < 0.3}
    )
    expected_u = sum(
        (a > b) + (a == b) / 2
        for a in rows.value[rows.flag]
        for b in rows.value[~rows.flag]
    )
    assert (
        mann_whitney(make_df(cluster_like, rows), "value", "flag").first().u_statistic
        == expected_u
    )
    all_tied = mann_whitney(
        make_df(cluster_like, rows.assign(value=1)), "value", "flag"
    ).first()
    assert (all_tied.superiority, all_tied.z_score) == (0.5, None)


def test_bootstrap_preserves_stratum_sizes(cluster_like):
    df = cluster_like.range(1000).selectExpr(
        "int(id < 3) AS stratum", "id AS row_id", "0L AS label", "1.00 AS amount"
    )
    totals = to_records(compute_bootstrap_totals(df, replicates=50, block_rows=64))
    assert len(totals) == 100
    assert {(row["stratum"], row["total"]) for row in totals} == {
        (0, Decimal(997)),
        (1, Decimal(3)),
    }


def test_bootstrap_matches_theoretical_moments_and_ignores_row_order(cluster_like):
    amounts = np.where(np.arange(900) % 3, 0, np.arange(900))
    df = cluster_like.range(900).selectExpr(
        "0 AS stratum", "id AS row_id", "0L AS label", "if(id % 3 = 0, id, 0) AS amount"
    )

    def collect_totals(input_df, seed=42):
        totals_df = compute_bootstrap_totals(
            input_df, replicates=2000, seed=seed, block_rows=50
        ).orderBy("replicate")
        return np.array([float(row["total"]) for row in to_records(totals_df)])

    totals = collect_totals(df)
    assert totals.mean() == approx(amounts.sum(), rel=0.01)
    assert totals.std() == approx(amounts.std() * 30, rel=0.06)
    assert (collect_totals(df.orderBy(-df.row_id).repartition(7)) == totals).all()
    assert (collect_totals(df, seed=1) != totals).any()


@pytest.mark.parametrize(
    "table",
    [
        (3, 1, 1, 3),
        (6, 200, 1095, 48699),
        (0, 18, 40, 900),
        (5, 5, 5, 5),
        (0, 0, 4, 9),
        (40, 0, 0, 40),
    ],
)
def test_fisher_matches_exact_arithmetic(table):
    assert tails.fisher_exact_two_sided(*table) == approx(
        textbook.fisher_exact(*table), rel=1e-9
    )


def test_fisher_matches_normal_approximation_for_large_counts():
    expected_count, shift = 10**9, 30_000
    z_score = (shift - 0.5) / math.sqrt(expected_count / 4)
    p_value = tails.fisher_exact_two_sided(
        expected_count + shift,
        expected_count - shift,
        expected_count - shift,
        expected_count + shift,
    )
    assert p_value == approx(tails.normal_two_sided_p_value(z_score), rel=1e-5)


def test_tail_probabilities_match_closed_forms():
    assert tails.chi_square_sf(1.96**2, 1) == approx(
        tails.normal_two_sided_p_value(1.96)
    )
    assert tails.chi_square_sf(5, 2) == approx(math.exp(-2.5))
    assert tails.chi_square_sf(7.814727903251179, 3) == approx(0.05)
    assert tails.f_sf(0, 3, 10) == 1
    for statistic, dof in [(0.2, 7), (3.5, 40), (60, 1000)]:
        closed_form = (1 + 2 * statistic / dof) ** (-dof / 2)
        assert tails.f_sf(statistic, 2, dof) == approx(closed_form, rel=1e-10)
    assert tails.f_sf(3, 1, 1) == approx(1 / 3)
    assert tails.f_sf(1, 200_000, 200_000) == approx(0.5)
    assert tails.f_sf(1.3, 151, 10**8) == approx(
        tails.chi_square_sf(1.3 * 151, 151), rel=1e-4
    )
