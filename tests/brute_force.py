"""Brute-force reference implementations of the textbook formulas, independent of the library."""

import math
import re
from collections.abc import Callable, Iterator
from itertools import count, product
from typing import NamedTuple

import numpy as np

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
CUTOFF = 1e6 * 2.0**-52


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_valid(vector: list | None, dim: int) -> bool:
    return vector is not None and len(vector) == dim and all(map(is_finite, vector))


def numbers(fields: list[str]) -> list[float] | None:
    fields = [field.strip(" \t\r") for field in fields]
    if all(
        NUMBER_PATTERN.fullmatch(field) and is_finite(float(field)) for field in fields
    ):
        return [float(field) for field in fields]
    return None


def parse_line(text: str | None) -> tuple[str, int, list[float] | None]:
    """Parse a line expected to contain three numbers into (status, field count, vector)."""
    text = (text or "").strip(" \t\r")
    if not text:
        return "blank", 0, None
    fields = text.split(",") if "," in text else re.split("[ \t\r]+", text)
    if (vector := numbers(fields)) is None:
        return "bad_number", len(fields), None
    return (
        ("ok", 3, vector) if len(vector) == 3 else ("wrong_length", len(fields), None)
    )


def truncated_eigh(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the cutoff, ascending, and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(cov)
    above_cutoff = eigenvalues > CUTOFF * np.abs(eigenvalues).max()
    return eigenvalues[above_cutoff], eigenvectors[:, above_cutoff]


def precision(cov: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = truncated_eigh(cov)
    return eigenvectors @ np.diag(1 / eigenvalues) @ eigenvectors.T


def log_pdet(cov: np.ndarray) -> float:
    return float(np.log(truncated_eigh(cov)[0]).sum())


def entropy(cov: np.ndarray) -> float:
    return (len(cov) * (math.log(2 * math.pi) + 1) + log_pdet(cov)) / 2


def distance_sq(x: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = truncated_eigh(cov)
    return (((x - mean) @ eigenvectors) ** 2 / eigenvalues).sum(axis=1)


def logpdf(x: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    return (
        -(len(mean) * math.log(2 * math.pi) + log_pdet(cov) + distance_sq(x, mean, cov))
        / 2
    )


def mean_and_cov(
    x: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.ones(len(x)) if weights is None else weights
    origin = x[weights.argmax()]
    shift = weights @ (x - origin) / weights.sum()
    centred = x - origin - shift
    return origin + shift, (centred.T * weights) @ centred / weights.sum()


def normalise(log_joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    log_density = np.logaddexp.reduce(log_joint, axis=1)
    return log_density, np.exp(log_joint - log_density[:, None])


class Model(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Model":
        return cls(*(np.array(row[name], dtype=float) for name in cls._fields))

    @classmethod
    def at(cls, means: list) -> "Model":
        k, dim = np.shape(means)
        return cls(
            np.ones(k) / k, np.array(means, dtype=float), np.array([np.eye(dim)] * k)
        )

    def log_joint(self, x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.column_stack(
                [np.log(w) + logpdf(x, m, c) for w, m, c in zip(*self)]
            )

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return normalise(self.log_joint(x))[0]

    def responsibilities(self, x: np.ndarray) -> np.ndarray:
        return normalise(self.log_joint(x))[1]

    def clusters(self, x: np.ndarray) -> np.ndarray:
        return self.log_joint(x).argmax(axis=1)

    def cluster_distances(self, x: np.ndarray) -> np.ndarray:
        sq_distances = np.column_stack([distance_sq(x, m, c) for _, m, c in zip(*self)])
        return sq_distances[np.arange(len(x)), self.clusters(x)]

    def maximise(
        self,
        x: np.ndarray,
        responsibilities: np.ndarray,
        reg: float = 0,
        shape: str = "full",
        floor: float = 0,
    ) -> "Model":
        weights = np.zeros(len(self.weights))
        means = self.means.copy()
        covs = self.covs.copy()
        identity = np.eye(x.shape[1])
        for j, resp in enumerate(responsibilities.T):
            if resp.sum() > 0 and resp.sum() >= floor:
                weights[j] = resp.mean()
                means[j], cov = mean_and_cov(x, resp)
                cov_by_shape = {
                    "diagonal": cov * identity,
                    "scalar": cov.diagonal().mean() * identity,
                }
                covs[j] = cov_by_shape.get(shape, cov) + reg * identity
        return Model(weights, means, covs)

    def update(self, x: np.ndarray, **options: object) -> "Model":
        return self.maximise(x, self.responsibilities(x), **options)

    def cells(self) -> Iterator[tuple]:
        k, dim = self.means.shape
        for c, i, j in product(range(k), range(dim), range(dim)):
            yield c, i, j, self.weights[c], self.means[c, i], self.covs[c, i, j]


class FitHistory(NamedTuple):
    models: list
    totals: list[float]

    @property
    def final(self) -> Model:
        return self.models[-1]

    @property
    def outcome(self) -> tuple[int, float]:
        return len(self.totals) - 1, self.totals[-1]


def iterate_until_converged(
    start: object, update: Callable, objective: Callable, order: int, limit: int | None
) -> FitHistory:
    models, scores = [start], [objective(start)]
    for iteration in count(1):
        models.append(update(models[-1]))
        scores.append(objective(models[-1]))
        if (
            scores[-1] - scores[-2] <= (scores[1] - scores[0]) * 10.0**-order
            or iteration == limit
        ):
            return FitHistory(models, scores)


def run_em(
    x: np.ndarray,
    start: Model,
    order: int = 6,
    limit: int | None = None,
    **options: object,
) -> FitHistory:
    return iterate_until_converged(
        start,
        lambda m: m.update(x, **options),
        lambda m: m.log_density(x).sum(),
        order,
        limit,
    )


def impute_by_component(
    model: Model, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each component's marginal log joint, imputed vector and conditional covariance."""
    observed = np.isfinite(vector)
    log_joints, imputed, conditional_covs = [], [], []
    for weight, mean, cov in zip(*model):
        observed_cov = cov[np.ix_(observed, observed)]
        coefs = cov[:, observed] @ np.linalg.inv(observed_cov)
        log_joints.append(
            math.log(weight)
            + logpdf(vector[None, observed], mean[observed], observed_cov)[0]
        )
        imputed.append(
            np.where(
                observed, vector, mean + coefs @ (vector[observed] - mean[observed])
            )
        )
        conditional_covs.append(cov - coefs @ cov[observed])
    return np.array(log_joints), np.array(imputed), np.array(conditional_covs)


def expand_spec(spec: dict) -> tuple[str, int, np.ndarray | None, np.ndarray | None]:
    """Validate a Gaussian spec and return its status, dimension, mean and covariance."""
    mean, matrix, diagonal = spec["mean"], spec["cov_matrix"], spec["cov_diag"]
    dim = next(
        (len(param) for param in (mean, matrix, diagonal) if param is not None), 1
    )
    if matrix is None:
        scalar = 1.0 if spec["cov_scalar"] is None else spec["cov_scalar"]
        matrix = np.diag(
            np.array([scalar] * dim if diagonal is None else diagonal, dtype=float)
        )
    if (
        dim == 0
        or len(matrix) != dim
        or any(row is None or len(row) != dim for row in matrix)
    ):
        return "bad_shape", dim, None, None
    mean = np.zeros(dim) if mean is None else np.array(mean, dtype=float)
    matrix = np.array(matrix, dtype=float)
    if not (np.isfinite(mean).all() and np.isfinite(matrix).all()):
        return "not_finite", dim, None, None
    cov = np.tril(matrix) + np.tril(matrix, -1).T
    eigenvalues = np.linalg.eigvalsh(cov)
    if eigenvalues.min() < -1e6 * 2.0**-52 * np.abs(eigenvalues).max():
        return "not_psd", dim, None, None
    return "ok", dim, mean, cov


class Report(NamedTuple):
    model: Model
    points: np.ndarray
    labels: list[int]
    n_bad_lines: int


def parse_report(lines: dict[int, str | None]) -> Report | None:
    """Parse a report from lines keyed by line number. Return None if its model is malformed."""
    parsed = {
        line_no: numbers((text or "").split(",")) for line_no, text in lines.items()
    }
    if not parsed.get(1) or not parsed.get(2):
        return None
    k, dim = len(parsed[1]), len(parsed[2])
    header_end = 1 + k * (1 + dim)
    if not all(
        is_valid(parsed.get(line_no), dim) for line_no in range(2, header_end + 1)
    ):
        return None
    params = np.array(
        [parsed[line_no] for line_no in range(2, header_end + 1)]
    ).reshape(k, 1 + dim, dim)
    point_lines = [
        parsed[line_no] for line_no in sorted(parsed) if line_no > header_end
    ]
    valid_lines = [
        line for line in point_lines if is_valid(line, dim + 1) and line[-1] in range(k)
    ]
    return Report(
        Model(np.array(parsed[1]), params[:, 0], params[:, 1:]),
        np.array([line[:-1] for line in valid_lines]).reshape(-1, dim),
        [int(line[-1]) for line in valid_lines],
        len(point_lines) - len(valid_lines),
    )
