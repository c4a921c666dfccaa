"""Test the models against reference computations, simple baselines and synthetic data with known parameters."""

import math
from datetime import date, timedelta
from itertools import product
from statistics import NormalDist, fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import naive
from tests.support import as_dicts, assert_same_rows, make_df, run_sql
from tickyard.functions.black76 import erfc, implied_vol, time_value
from tickyard.market import sql
from tickyard.models import direction, factors, garch, queries, surface, unusual, volume
from tickyard.models.queries import SPLIT_DATE
from tickyard.schema import CONTRACT_DAY
from tickyard.sources.catalog import read_tables


def black76(
    option_type: str, future: float, strike: float, years: float, vol: float
) -> float:
    d1 = (math.log(future / strike) + vol**2 * years / 2) / (vol * math.sqrt(years))
    call = future * NormalDist().cdf(d1) - strike * NormalDist().cdf(
        d1 - vol * math.sqrt(years)
    )
    return call if option_type == "C" else call - future + strike


def test_implied_volatility_reprices_options(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES}, daily AS (SELECT {sql.CONTRACT_DAY}, {sql.VWAP} AS option_price FROM trades GROUP BY ALL)
            SELECT o.*, f.option_price AS future_price, (expiry_date - o.trade_date)::INTEGER AS days_left
            FROM daily o JOIN daily f USING (comm, mth_code, contract_year, trade_date)
            JOIN expiries USING (comm, mth_code, contract_year)
            WHERE o.contract_type IN ('C', 'P') AND isfinite(o.strike) AND o.strike > 0
              AND f.contract_type = 'F' AND f.strike = 0 AND expiry_date > o.trade_date""",
    )
    rows = as_dicts(queries.implied_volatility(spark, data_dir))
    assert any(row["implied_vol"] for row in rows)
    for row in rows:
        vol = row.pop("implied_vol")
        price = row["option_price"]
        future = row["future_price"]
        option = (row["contract_type"], future, row["strike"], row["days_left"] / 365)
        intrinsic = max(
            0, (future - row["strike"]) * (1 if row["contract_type"] == "C" else -1)
        )
        if price - intrinsic > future / 1e6 and black76(
            *option, 0.01
        ) <= price <= black76(*option, 5):
            assert black76(*option, vol) == pytest.approx(price, rel=1e-8)
        else:
            assert vol is None
    assert_same_rows(rows, expected)


def test_erfc_is_accurate_in_both_tails():
    points = np.append(np.linspace(-8, 26, 5001), [0, 1e-12, 2 * math.pi])
    assert erfc(points) == pytest.approx(
        [math.erfc(x) for x in points], rel=1e-12, abs=0
    )


def test_solver_recovers_volatilities_across_moneyness():
    grid = product(
        np.geomspace(40, 250, 15), (1 / 365, 0.1, 3), np.geomspace(0.011, 4.9, 15)
    )
    strike, years, vol = np.array(list(grid)).T
    future = np.full(len(vol), 100.0)
    value = time_value(future, strike, years, vol)
    assert implied_vol(future, strike, years, value)[value > 1e-4] == pytest.approx(
        vol[value > 1e-4], rel=1e-8
    )


def test_surfaces_fit_observed_volatilities_and_flag_extrapolation(spark, sample_dir):
    slice_keys = ("comm", "trade_date", "mth_code", "contract_year")
    smiles = naive.group_rows(
        as_dicts(queries.volatility_surface(spark, sample_dir)), *slice_keys
    )
    solved_options = as_dicts(
        queries.implied_volatility(spark, sample_dir).where("implied_vol IS NOT NULL")
    )
    errors = []
    for key, options in naive.group_rows(solved_options, *slice_keys).items():
        fit = smiles[key][0]
        log_moneyness = [
            math.log(row["strike"] / row["future_price"]) for row in options
        ]
        variances = surface.total_variance(
            np.array(log_moneyness), fit["theta"], fit["rho"], fit["eta"]
        )
        errors += list(
            abs(
                np.sqrt(variances * 365 / fit["days_left"])
                - [row["implied_vol"] for row in options]
            )
        )
        for point in smiles[key]:
            assert point["converged"]
            assert point["is_extrapolated"] != (
                min(log_moneyness) <= point["log_moneyness"] <= max(log_moneyness)
            )
    assert median(errors) < 0.01


def test_surfaces_are_arbitrage_free(spark, data_dir):
    points = as_dicts(queries.volatility_surface(spark, data_dir))
    solved_df = queries.implied_volatility(spark, data_dir).where(
        "implied_vol IS NOT NULL"
    )
    slices = naive.group_rows(points, "comm", "trade_date", "mth_code", "contract_year")
    assert (
        slices.keys()
        == naive.group_rows(
            as_dicts(solved_df), "comm", "trade_date", "mth_code", "contract_year"
        ).keys()
    )
    for smile in slices.values():
        smile.sort(key=lambda point: point["strike"])
        assert len(smile) == len(surface.LOG_MONEYNESS)
        calls = [
            black76(
                "C",
                p["future_price"],
                p["strike"],
                p["days_left"] / 365,
                p["fitted_vol"],
            )
            for p in smile
        ]
        slopes = np.diff(calls) / np.diff([point["strike"] for point in smile])
        assert (
            (slopes <= 1e-9).all()
            and (slopes >= -1 - 1e-9).all()
            and (np.diff(slopes) >= -1e-9).all()
        )
    for term_structure in naive.group_rows(
        points, "comm", "trade_date", "log_moneyness"
    ).values():
        variances = [
            p["fitted_vol"] ** 2 * p["days_left"]
            for p in sorted(term_structure, key=lambda p: p["days_left"])
        ]
        assert (np.diff(variances) >= -1e-9).all()


def test_surface_fit_is_robust_to_outlier_quote():
    k, years = (
        np.array(axis)
        for axis in zip(*product(np.linspace(-0.2, 0.2, 9), (0.1, 0.3, 0.8)))
    )
    true_vols = np.sqrt(surface.total_variance(k, 0.09 * years, -0.4, 0.6) / years)
    quoted_vols = np.where(np.arange(len(k)) == 4, 3.0, true_vols)
    rho, eta, theta, *_ = surface.fit_surface(k, years, quoted_vols)
    assert np.sqrt(surface.total_variance(k, theta, rho, eta) / years) == pytest.approx(
        true_vols, abs=0.01
    )


def garch_likelihood(
    returns: list[float], omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    variance = fmean(r * r for r in returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood += math.log(NormalDist(0, math.sqrt(variance)).pdf(value))
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_fit_is_no_worse_than_grid_search(spark, data_dir):
    daily_returns = run_sql(
        data_dir, f"{sql.DAILY_RETURNS} ORDER BY d.trade_date"
    ).to_pylist()
    series = {
        comm: [row["daily_return"] for row in rows]
        for (comm,), rows in naive.group_rows(daily_returns, "comm").items()
    }
    fits = as_dicts(queries.garch_volatility(spark, data_dir))
    eligible_comms = {
        comm for comm, returns in series.items() if len(returns) >= 10 and any(returns)
    }
    assert {fit["comm"] for fit in fits} == eligible_comms
    for fit in fits:
        returns, omega, alpha, beta = (
            series[fit["comm"]],
            fit["omega"],
            fit["alpha"],
            fit["beta"],
        )
        assert (
            fit["n_returns"] == len(returns)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        assert (fit["log_likelihood"], fit["next_vol"]) == pytest.approx(
            garch_likelihood(returns, omega, alpha, beta)
        )
        for a, b in product((0, 0.05, 0.1, 0.15), (0, 0.4, 0.8)):
            grid_log_likelihood = garch_likelihood(
                returns, fmean(r * r for r in returns) * (1 - a - b), a, b
            )[0]
            assert fit["log_likelihood"] >= grid_log_likelihood - 1e-6


def test_garch_recovers_parameters_from_simulated_returns():
    rng = np.random.default_rng(1)
    variance = 1e-4
    returns = []
    for _ in range(4000):
        returns.append(rng.normal(0, math.sqrt(variance)))
        variance = 1e-5 + 0.15 * returns[-1] ** 2 + 0.75 * variance
    assert garch.fit_garch(np.array(returns))[1:3] == pytest.approx(
        (0.15, 0.75), abs=0.06
    )


def test_factors_match_leading_eigenvectors(spark, data_dir):
    daily_returns = run_sql(data_dir, sql.DAILY_RETURNS).to_pandas()
    wide_returns = daily_returns.pivot(
        index="trade_date", columns="comm", values="daily_return"
    )
    wide_returns = (
        wide_returns.loc[:, wide_returns.count() >= 10].dropna(how="all").fillna(0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(wide_returns.cov())
    actual = naive.group_rows(
        as_dicts(queries.return_factors(spark, data_dir)), "comm", "factor_no"
    )
    assert len(actual) == 3 * len(wide_returns.columns)
    for factor_no in (1, 2, 3):
        eigenvector = eigenvectors[:, -factor_no] * np.sign(
            max(eigenvectors[:, -factor_no], key=abs)
        )
        for comm, loading in zip(wide_returns.columns, eigenvector):
            [row] = actual[comm, factor_no]
            assert row["loading"] == pytest.approx(loading, abs=1e-9)
            assert row["variance_share"] == pytest.approx(
                eigenvalues[-factor_no] / sum(eigenvalues), abs=1e-9
            )


@pytest.mark.parametrize(
    ("n_comms", "n_days", "rank"),
    [(9000, 12, 12), (150, 300, 150), (3, 12, 1), (2, 12, 0)],
)
def test_factors_handle_wide_tall_and_low_rank_matrices(spark, n_comms, n_days, rank):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(n_comms, rank)) @ rng.normal(size=(rank, n_days))
    rows = [
        (f"{c:04}", date(2025, 1, 1) + timedelta(days=d), value)
        for (c, d), value in np.ndenumerate(matrix)
    ]
    actual = factors.return_factors(
        make_df(spark, rows, "comm string, trade_date date, daily_return double")
    ).toPandas()
    loadings = actual.pivot(
        index="comm", columns="factor_no", values="loading"
    ).to_numpy()
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    variances = np.linalg.svd(centred, compute_uv=False)[:3] ** 2
    assert loadings.T @ loadings == pytest.approx(np.eye(len(variances)), abs=1e-8)
    assert centred @ (centred.T @ loadings) == pytest.approx(
        loadings * variances, abs=1e-8 * (1 + variances[0])
    )


def test_direction_model_is_no_worse_than_last_change_baseline(spark, data_dir):
    examples = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES}
            SELECT {sql.CONTRACT_DAY}, log_time, lead(top) OVER w > top AS went_up,
                   sign(top - lag(top) OVER w) AS change
            FROM (SELECT {sql.CONTRACT_DAY}, log_time, max(price) AS top
                  FROM trades WHERE contract_type = 'F' GROUP BY ALL)
            WINDOW w AS (PARTITION BY {sql.CONTRACT_DAY} ORDER BY log_time)
            QUALIFY change IS NOT NULL AND lead(top) OVER w <> top""",
    ).to_pylist()
    train_groups = naive.group_rows(
        (row for row in examples if row["trade_date"] < SPLIT_DATE), "change"
    )
    baseline = {
        change: fmean(row["went_up"] for row in rows)
        for (change,), rows in train_groups.items()
    }
    test_rows = [row for row in examples if row["trade_date"] >= SPLIT_DATE]
    baseline_error = fmean(
        (baseline[row.pop("change")] - row["went_up"]) ** 2 for row in test_rows
    )

    predictions = as_dicts(queries.price_direction_model(spark, data_dir))
    assert all(0 <= row["p_up"] <= 1 for row in predictions)
    model_error = fmean((row.pop("p_up") - row["went_up"]) ** 2 for row in predictions)
    assert_same_rows(predictions, test_rows)
    if min(len(test_rows), len(examples) - len(test_rows)) >= 1000:
        assert model_error <= baseline_error + 0.002


def test_volume_forecast_beats_previous_day_baseline(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES}
            SELECT comm, trade_date, sum(volume)::BIGINT AS actual_volume,
                   lag(actual_volume) OVER (PARTITION BY comm ORDER BY trade_date) AS previous_volume
            FROM trades JOIN commodities USING (comm) WHERE isodow(trade_date) < 6 GROUP BY comm, trade_date
            QUALIFY previous_volume IS NOT NULL AND trade_date >= DATE '{SPLIT_DATE}'""",
    )
    rows = as_dicts(queries.volume_forecast(spark, data_dir))
    model_error = fmean(
        math.log(row.pop("predicted_volume") / row["actual_volume"]) ** 2
        for row in rows
    )
    assert model_error < fmean(
        math.log(row["previous_volume"] / row["actual_volume"]) ** 2 for row in rows
    )
    assert_same_rows(rows, expected)


def test_predictions_have_no_lookahead_bias(spark, awkward_dir, tmp_path):
    ticks_df, commodities_df = read_tables(spark, awkward_dir, "ticks", "commodities")
    cutoff_date = date(2025, 3, 25)
    after_cutoff = (col("trade_date") > cutoff_date) | (
        col("trade_date") == cutoff_date
    ) & (col("log_time") > 90000)
    perturbed_df = ticks_df.withColumns(
        {
            n: when(after_cutoff, col(n) % 7 + 1).otherwise(col(n))
            for n in ("price", "volume")
        }
    )
    scores, forecasts = [], []
    for i, input_df in enumerate((ticks_df, perturbed_df)):
        predictions_df = direction.backtest(
            input_df, SPLIT_DATE, str(tmp_path / f"direction{i}")
        ).where(~after_cutoff)
        rows_by_second = naive.group_rows(
            as_dicts(predictions_df), *CONTRACT_DAY, "log_time"
        )
        scores.append({key: row["p_up"] for key, [row] in rows_by_second.items()})
        forecast_df = volume.backtest(
            input_df, commodities_df, SPLIT_DATE, str(tmp_path / f"volume{i}")
        )
        forecasts.append(
            forecast_df.where(col("trade_date") <= cutoff_date).drop("actual_volume")
        )
    common_keys = scores[0].keys() & scores[1].keys()
    assert common_keys and all(
        scores[0][key] == pytest.approx(scores[1][key]) for key in common_keys
    )
    assert_same_rows(*forecasts)


def test_models_handle_empty_training_set(spark, awkward_dir, tmp_path):
    ticks_df, commodities_df = read_tables(spark, awkward_dir, "ticks", "commodities")
    predictions_df = direction.backtest(
        ticks_df, date(1900, 1, 1), str(tmp_path / "direction")
    )
    assert [row.p_up for row in predictions_df.select("p_up").distinct().collect()] == [
        pytest.approx(0.5)
    ]
    forecast_df = volume.backtest(
        ticks_df, commodities_df, date(1900, 1, 1), str(tmp_path / "volume")
    )
    assert all(1 <= row["predicted_volume"] < math.inf for row in as_dicts(forecast_df))


def test_shape_clusters_converge_and_beat_quarter_day_baseline(spark, data_dir):
    hourly_rows = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES} SELECT comm, trade_date, log_time // 10000 AS hour, sum(volume)::BIGINT AS lots
            FROM trades JOIN commodities USING (comm) GROUP BY ALL""",
    ).to_pylist()
    days = naive.group_rows(hourly_rows, "comm", "trade_date")
    rows = as_dicts(queries.intraday_shape_clusters(spark, data_dir))
    assert sorted(days) == sorted((row["comm"], row["trade_date"]) for row in rows)
    lots = np.zeros((len(rows), 24))
    for i, row in enumerate(rows):
        for hourly_row in days[row["comm"], row["trade_date"]]:
            lots[i, hourly_row["hour"]] = hourly_row["lots"]
    shapes = lots / lots.sum(axis=1, keepdims=True)

    def compute_distances(labels):
        to_centroid = {
            label: ((shapes - shapes[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in set(labels)
        }
        return np.array(
            [to_centroid[label][n] for n, label in enumerate(labels)]
        ), np.min(list(to_centroid.values()), axis=0)

    assigned_dist, nearest_dist = compute_distances(
        np.array([row["cluster_no"] for row in rows])
    )
    assert {row["cluster_no"] for row in rows} == {0, 1, 2, 3}
    assert [row["peak_hour"] for row in rows] == list(lots.argmax(axis=1))
    assert [row["distance"] for row in rows] == pytest.approx(assigned_dist)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.95
    assert (
        assigned_dist.sum()
        <= compute_distances(lots.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1))[0].sum()
        + 1e-9
    )


def test_unusual_days_ranks_every_trading_day_of_each_listed_commodity(spark, data_dir):
    trading_days = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES} SELECT comm, trade_date, count(*) AS n_messages FROM sound JOIN commodities USING (comm)
            WHERE msg_code IN ('T', 'B', 'A') AND isodow(trade_date) < 6
              AND trade_date NOT IN (SELECT holiday_date FROM holidays) GROUP BY ALL""",
    )
    rows = as_dicts(queries.unusual_trading_days(spark, data_dir))
    assert_same_rows(
        [{name: row[name] for name in trading_days.column_names} for row in rows],
        trading_days,
    )
    assert all(row["is_thin"] for row in rows if row["trade_date"].year == 1970)
    for days in naive.group_rows(rows, "comm").values():
        days.sort(key=lambda row: row["day_rank"])
        assert [row["day_rank"] for row in days] == list(range(1, len(days) + 1))
        scores = [row["score"] or 0 for row in days]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_injected_anomalies_rank_first(spark):
    rng = np.random.default_rng(3)
    baseline = {
        "volume": 1000.0,
        "spread": 2.0,
        "volatility": 0.01,
        "trade_share": 0.4,
        "bid_share": 0.5,
    }
    days = [
        {
            "comm": "AA",
            "trade_date": date(2025, 1, 1) + timedelta(days=n),
            "n_messages": 500,
        }
        | {name: value * rng.uniform(0.9, 1.1) for name, value in baseline.items()}
        for n in range(40)
    ]
    days[5]["volume"], days[9]["spread"], days[20]["volatility"] = 90_000.0, 9.0, None
    schema = "comm string, trade_date date, n_messages bigint, " + ", ".join(
        f"{name} double" for name in baseline
    )
    top_days = (
        unusual.rank_unusual_days(make_df(spark, days, schema))
        .orderBy("day_rank")
        .take(2)
    )
    assert [(row.trade_date.day, row.main_measure) for row in top_days] == [
        (6, "volume"),
        (10, "spread"),
    ]
