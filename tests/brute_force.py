"""Brute-force reference implementations of the library's computations."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.made_up import SPLIT_TIME


def load_finite_readings(data_dir) -> pd.DataFrame:
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").astype(
        {"traffic": float}
    )
    return readings[np.isfinite(readings.traffic)]


def load_hourly_series(data_dir) -> dict[int, pd.Series]:
    readings = load_finite_readings(data_dir)
    means = readings.groupby(["square_id", readings.ts.dt.floor("h")]).traffic.mean()
    return {square: series.droplevel(0) for square, series in means.groupby(level=0)}


def split_train_test(series: pd.Series, test_end=None) -> tuple[np.ndarray, pd.Series]:
    return series[series.index < SPLIT_TIME].to_numpy(), series[SPLIT_TIME:test_end]


def status(train: np.ndarray, min_train: int) -> str:
    return (
        "too_short" if len(train) < min_train else "ok" if np.ptp(train) else "constant"
    )


def partial_autocorrelations(values: np.ndarray) -> list[float]:
    n, centered = len(values), values - values.mean()
    acf = np.array([centered[k:] @ centered[: n - k] for k in range(min(73, n))]) / (
        centered @ centered
    )
    orders = [k for k in range(1, 73) if k < n / 2]
    return [1.0] + [
        np.linalg.solve(
            acf[abs(np.subtract.outer(range(k), range(k)))], acf[1 : k + 1]
        )[-1]
        for k in orders
    ]


def dickey_fuller(y: np.ndarray) -> tuple | None:
    """Return the ADF test's ``used_lag, n_obs, statistic, p_value``, using one least-squares fit per lag order."""

    def fit_ols(lags, start):
        times = np.arange(start + 1, len(y))
        lagged_diffs = [y[times - j] - y[times - j - 1] for j in range(1, lags + 1)]
        design = np.column_stack([np.ones(len(times)), y[times - 1], *lagged_diffs])
        target = y[times] - y[times - 1]
        if np.linalg.matrix_rank(np.column_stack([design, target])) <= design.shape[1]:
            return None
        coefs, (rss,), *_ = np.linalg.lstsq(design, target)
        variance = (
            rss
            / (len(times) - design.shape[1])
            * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(times) * math.log(rss / len(times)) + 2 * lags,
            len(times),
            coefs[1] / math.sqrt(variance),
        )

    max_lag = math.ceil(12 * (len(y) / 100) ** 0.25)
    fits = [fit_ols(lags, max_lag) for lags in range(max_lag + 1)]
    if None in fits:
        return None
    used_lag = fits.index(min(fits))
    _, n_obs, t = fit_ols(used_lag, used_lag)
    z = (
        2.1659 + 1.4412 * t + 0.038269 * t**2
        if t <= -1.61
        else 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    )
    return (
        used_lag,
        n_obs,
        t,
        0.0 if t < -18.83 else 1.0 if t > 2.74 else NormalDist().cdf(z),
    )


def arma_residuals(series: np.ndarray, ar, ma, constant: float = 0.0) -> np.ndarray:
    residuals = [0.0] * len(ma)
    for t in range(len(ar), len(series)):
        ar_prediction = constant + sum(w * series[t - 1 - j] for j, w in enumerate(ar))
        residuals.append(
            series[t]
            - ar_prediction
            - sum(w * residuals[-1 - j] for j, w in enumerate(ma))
        )
    return np.array(residuals[len(ma) :])


def grid_search_arima_mse(values: np.ndarray, d: int, burn_in: int) -> float:
    """Return the minimum MSE of ARIMA(1, d, 1) over a grid of AR and MA coefficients, using the optimal constant."""
    series, (ar, ma) = np.diff(values, d), np.meshgrid(
        *[np.linspace(-0.99, 0.99, 100)] * 2
    )
    error = 0
    step_response = 0
    sums = np.zeros((3, *ar.shape))
    for previous, value in zip(series[burn_in - 1 :], series[burn_in:]):
        error = value - ar * previous - ma * error
        step_response = 1 - ma * step_response
        sums += [error * error, error * step_response, step_response * step_response]
    return (sums[0] - (d == 0) * sums[1] ** 2 / sums[2]).min() / (len(series) - burn_in)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def lstm_layer(weights: np.ndarray, inputs) -> list[np.ndarray]:
    cell, outputs = 0, [np.zeros(len(weights) // 4)]
    for x in inputs:
        output_gate, input_gate, forget_gate, candidate = np.split(
            weights @ [*x, 1, *outputs[-1]], 4
        )
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        outputs.append(sigmoid(output_gate) * np.tanh(cell))
    return outputs[1:]


def gru_layer(weights: np.ndarray, inputs) -> list[np.ndarray]:
    *gate_weights, candidate_weights = np.split(weights, 3)
    outputs = [np.zeros(len(candidate_weights))]
    for x in inputs:
        update, reset = (sigmoid(gate @ [*x, 1, *outputs[-1]]) for gate in gate_weights)
        candidate = np.tanh(candidate_weights @ [*x, 1, *(reset * outputs[-1])])
        outputs.append(update * outputs[-1] + (1 - update) * candidate)
    return outputs[1:]


def regions(squares, width: int) -> dict[int, int]:
    labels, unvisited = {}, set(squares)
    for seed in sorted(squares):
        frontier = [seed]
        while frontier:
            if (square := frontier.pop()) in unvisited:
                unvisited.remove(square)
                labels[square] = seed
                row_neighbors = [
                    neighbor
                    for neighbor in (square - 1, square + 1)
                    if neighbor // width == square // width
                ]
                frontier += [square - width, square + width, *row_neighbors]
    return labels


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
