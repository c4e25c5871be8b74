"""Ridge logistic regression that fits many models at once using Newton's method.

Each pass over the training data is shared by all themes or folds, and a few passes are enough to
converge, whereas separate fits would take dozens of passes each. A model only has terms for the
levels present in its own rows, so no model depends on another model's data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct
from pyspark.sql.types import StructType

from furrow.files import read_json, write_json
from furrow.models.newton import (
    MARGIN_INDEX,
    MAX_PASSES,
    NewtonSystem,
    Weights,
    build_sparse_entries,
    sigmoid,
    sum_systems,
)
from furrow.session import clone_session
from furrow.workspace import scratch_path, scratch_scope

SINGLE_MODEL = "all"
INTERCEPT = 0

# A term ID is its predictor's 1-based position, followed by this many bits identifying the term.
_TERM_BITS = 48
# Fit at most this many models at a time to bound the size of the aggregates returned per pass.
_MODELS_PER_PASS = 2_000
_BLOCK_SCHEMA = "is_training boolean, block binary, carried binary, witnesses binary"
# Up to this many levels, one matrix product sums rows by level faster than gathering them.
_LOW_CARDINALITY_THRESHOLD = 48
# Each block holds thousands of rows, so limit writers and readers to buffering a few blocks.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_BLOCK_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 4,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
}


@dataclass(frozen=True)
class FeatureEncoding:
    """Defines how predictors are encoded as model terms.

    ``plain`` columns are used unchanged. ``measures`` are asinh-transformed to limit the impact of
    unit errors, and get an extra indicator term for non-finite values. ``categories`` are one-hot
    encoded, including null, with each term identified by a hash of its level. Levels not seen in
    training contribute 0.
    """

    plain: Sequence[str] = ()
    measures: Sequence[str] = ()
    categories: Sequence[str] = ()

    @property
    def predictors(self) -> list[str]:
        return [*self.plain, *self.measures, *self.categories]

    def first_terms(self, names: Sequence[str]) -> np.ndarray:
        return (
            np.array([self.predictors.index(name) + 1 for name in names], int)
            << _TERM_BITS
        )

    def dense_terms(self) -> np.ndarray:
        """Return the IDs of the terms present in every row, in the same order as :meth:`dense`."""
        measure_terms = self.first_terms(self.measures)
        return np.r_[
            INTERCEPT, self.first_terms(self.plain), measure_terms, measure_terms + 1
        ]

    def inputs(self) -> list[str]:
        """Return the SQL expressions that produce the input columns for the methods below."""
        numeric_exprs = [
            f"double({name}) AS {name}" for name in (*self.plain, *self.measures)
        ]
        return numeric_exprs + [
            f"{offset} + pmod(xxhash64(string({name})), {2**_TERM_BITS}) AS {name}"
            for name, offset in zip(self.categories, self.first_terms(self.categories))
        ]

    def dense(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the value of each dense term for each row of ``batch``."""
        measures = _stack_columns(batch, self.measures, float)
        is_finite = np.isfinite(measures)
        plain = _stack_columns(batch, self.plain, float)
        transformed = np.arcsinh(np.where(is_finite, measures, 0))
        return np.vstack([np.ones(len(batch)), plain, transformed, ~is_finite])

    def levels(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the term ID of each categorical predictor for each row of ``batch``."""
        return _stack_columns(batch, self.categories, int)

    def encoded(
        self, batch: pa.RecordBatch, keep: Sequence[str] = ()
    ) -> pa.RecordBatch:
        """Return the ``keep`` columns, categorical columns and dense terms, in that order."""
        passthrough = {name: batch[name] for name in (*keep, *self.categories)}
        dense = {f"_term{i}": values for i, values in enumerate(self.dense(batch))}
        return pa.record_batch(passthrough | dense)

    def parts(self, batch: pa.RecordBatch, weights: Weights) -> np.ndarray:
        """Return each predictor's log-odds contribution per row of an :meth:`encoded` batch."""
        terms = self.dense_terms()
        dense = _stack_columns(batch, batch.column_names[-len(terms) :], float)
        weighted = (weights.of(terms)[:, None] * dense)[1:]
        numeric, non_finite = np.split(weighted, [len(self.plain) + len(self.measures)])
        numeric[len(self.plain) :] += non_finite
        return np.vstack([numeric, weights.of(self.levels(batch))])


def _stack_columns(
    batch: pa.RecordBatch, names: Sequence[str], dtype: type
) -> np.ndarray:
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
    return np.array(columns, dtype).reshape(len(names), len(batch))


@dataclass(frozen=True)
class EncodedRows:
    """Encoded rows persisted by :func:`encode_rows` for training and scoring."""

    blocks: DataFrame
    encoding: FeatureEncoding
    carried: StructType

    def witnesses(self) -> DataFrame:
        """Return a sample of each block's training rows for detecting constant predictors.

        A predictor varies in the sample if and only if it varies in the full training data.
        """

        def deserialize_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _deserialize_batch(block)
                for batch in batches
                for block in batch["witnesses"]
            )

        names = self.encoding.predictors
        categories = self.encoding.categories
        schema = ", ".join(
            f"{name} {'bigint' if name in categories else 'double'}" for name in names
        )
        return (
            self.blocks.where("is_training")
            .select("witnesses")
            .mapInArrow(deserialize_samples, schema)
        )

    def derive(
        self, compute_columns: Callable[[pa.RecordBatch], list], schema: str
    ) -> DataFrame:
        """Return the passthrough columns plus the columns computed from each encoded batch."""
        output_schema = StructType(
            [*self.carried, *StructType.fromDDL(schema)]
        ).toNullable()
        names = output_schema.names

        def append_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, passthrough in zip(*batch.columns):
                    columns = [
                        *_deserialize_batch(passthrough).columns,
                        *compute_columns(_deserialize_batch(block)),
                    ]
                    yield pa.record_batch(columns, names)

        return self.blocks.select("block", "carried").mapInArrow(
            append_columns, output_schema
        )


@dataclass(frozen=True)
class LogisticModels:
    """A collection of named models that share one feature encoding.

    ``means`` holds each term's mean over the training rows. It is set by fitting and is not saved.
    """

    encoding: FeatureEncoding
    coefficients: Mapping[str, Weights]
    means: Mapping[str, Weights] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        serialized = {
            name: [array.tolist() for array in weights]
            for name, weights in self.coefficients.items()
        }
        write_json(
            spark, path, {"encoding": asdict(self.encoding), "coefficients": serialized}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModels:
        payload = read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"No model is stored at {path}.")
        coefficients = {
            name: Weights(np.array(terms, int), np.array(values, float))
            for name, (terms, values) in payload["coefficients"].items()
        }
        return cls(FeatureEncoding(**payload["encoding"]), coefficients)

    def probability(self, model: Column | None = None) -> Column:
        """Predict each row's probability with the model named by ``model``, or null if unknown."""
        encoding = self.encoding
        coefficients = self.coefficients

        @arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(rows)
            probabilities = np.full(len(rows), np.nan)
            for name, indices in _rows_by_model(batch, coefficients):
                encoded = encoding.encoded(batch.take(indices))
                probabilities[indices] = _predict_probabilities(
                    encoded, encoding, coefficients[name]
                )
            return pa.array(probabilities, from_pandas=True)

        return score(struct(_model_name(model), *map(expr, encoding.inputs())))

    def score(self, rows: EncodedRows, name: str = SINGLE_MODEL) -> DataFrame:
        """Score encoded rows with one model, returning passthrough columns and ``probability``."""
        encoding = self.encoding
        weights = self.coefficients[name]
        return rows.derive(
            lambda batch: [_predict_probabilities(batch, encoding, weights)],
            "probability double",
        )

    def mean_parts(
        self, predictors: Sequence[str], name: str = SINGLE_MODEL
    ) -> np.ndarray:
        """Return the mean log-odds contribution of each of ``predictors`` in the training data."""
        (terms, values), all_predictors = (
            self.coefficients[name],
            self.encoding.predictors,
        )
        sums = np.bincount(
            terms >> _TERM_BITS,
            values * self.means[name].of(terms),
            len(all_predictors) + 1,
        )
        return sums[self.encoding.first_terms(predictors) >> _TERM_BITS]

    def explain(
        self, rows: EncodedRows, predictors: Sequence[str], name: str = SINGLE_MODEL
    ) -> DataFrame:
        """Return each row's passthrough columns, ``log_odds`` and per-predictor contributions.

        ``baseline`` is the mean log odds in training, and ``contributions`` holds what each of
        ``predictors`` adds to it. ``top_driver`` is the predictor with the largest contribution,
        with ties resolved by predictor order.
        """
        encoding = self.encoding
        weights = self.coefficients[name]
        indices = [encoding.predictors.index(predictor) for predictor in predictors]
        means = self.mean_parts(predictors, name)
        baseline = float(weights.of(INTERCEPT) + means.sum())

        def decompose_log_odds(batch: pa.RecordBatch) -> list:
            contributions = encoding.parts(batch, weights)[indices] - means[:, None]
            baselines = np.full(len(batch), baseline)
            offsets = np.arange(len(batch) + 1)
            contribution_lists = pa.ListArray.from_arrays(
                offsets * len(indices), contributions.T.ravel()
            )
            top_drivers = pa.array(predictors).take(contributions.argmax(axis=0))
            return [
                sum(contributions, baselines),
                baselines,
                contribution_lists,
                top_drivers,
            ]

        return rows.derive(
            decompose_log_odds,
            "log_odds double, baseline double, contributions array<double>, top_driver string",
        )


def _predict_probabilities(
    encoded: pa.RecordBatch, encoding: FeatureEncoding, weights: Weights
) -> np.ndarray:
    # Round so that identical rows get identical scores regardless of their position in a batch.
    return sigmoid(
        weights.of(INTERCEPT) + encoding.parts(encoded, weights).sum(axis=0)
    ).round(12)


def _model_name(model: Column | None) -> Column:
    return (lit(SINGLE_MODEL) if model is None else model.cast("string")).alias(
        "_model"
    )


def _rows_by_model(
    batch: pa.RecordBatch, known_models: Mapping
) -> Iterator[tuple[str, np.ndarray]]:
    names = batch["_model"].dictionary_encode()
    codes = names.indices.fill_null(-1).to_numpy()
    for code, name in enumerate(names.dictionary.to_pylist()):
        if name in known_models:
            yield name, np.flatnonzero(codes == code)


class _OptimizerState:
    """Newton optimizer state for a single model."""

    def __init__(
        self,
        encoding: FeatureEncoding,
        penalties: tuple[float, float],
        excluded_predictors: Sequence[str],
    ):
        self.weights = self.means = self._accepted = Weights()
        self._standardized = encoding.first_terms(encoding.measures)
        self._left_out = encoding.first_terms(excluded_predictors) >> _TERM_BITS
        self._intercept_penalty, self._common_penalty = penalties
        self._penalty: Weights | None = None
        self._objective = np.inf

    def advance(self, system: NewtonSystem) -> float:
        """Take a Newton step using ``system``, evaluated at the current weights.

        Return the largest absolute coefficient change. If the objective increased, halve the
        previous step instead and return infinity.
        """
        if self._penalty is None:
            self.means = _term_means(system)
            self._penalty = Weights(system.terms, self._penalties(system))
        weights = self.weights.of(system.terms)
        penalty = self._penalty.of(system.terms)
        objective = system.loss + penalty @ weights**2 / 2
        if objective > self._objective * (1 + 1e-9):
            self.weights = Weights(
                system.terms, (weights + self._accepted.of(system.terms)) / 2
            )
            return np.inf

        term_mask = ~np.isin(system.terms >> _TERM_BITS, self._left_out)
        pair_mask = term_mask[system.rows] & term_mask[system.columns]
        system = system._replace(
            gradient=system.gradient * term_mask, values=system.values * pair_mask
        )
        step = system.step(weights, penalty)
        self._objective, self._accepted = objective, self.weights
        self.weights = Weights(system.terms, weights + step)
        return np.abs(step).max()

    def _penalties(self, system: NewtonSystem) -> np.ndarray:
        variance = system.diagonal / system.diagonal[0] - self.means.values**2
        scale = np.where(
            np.isin(system.terms, self._standardized), variance.clip(1e-6), 1
        )
        return np.r_[self._intercept_penalty, self._common_penalty * scale[1:]]


def _term_means(system: NewtonSystem) -> Weights:
    """Derive term means from the zero-weight Hessian, which is proportional to second moments."""
    rows = system.rows
    columns = system.columns
    size = len(system.terms)
    sums = np.bincount(columns, (rows == INTERCEPT) * system.values, size)
    sums += np.bincount(rows, (columns == INTERCEPT) * system.values, size)
    return Weights(system.terms, np.r_[1, sums[1:] / system.diagonal[0]])


def fit_logistic(
    rows: DataFrame | EncodedRows,
    label: Column | None = None,
    encoding: FeatureEncoding | None = None,
    model: Column | None = None,
    names: Sequence[str] = (SINGLE_MODEL,),
    excluded_predictors: Mapping[str, Sequence[str]] | None = None,
    penalty: float = 10.0,
    intercept_penalty: float = 0.1,
    tolerance: float = 0.02,
) -> LogisticModels:
    """Fit one model per entry in ``names``, using the rows whose ``model`` matches that name.

    Minimises the total logistic loss plus ``penalty`` times half the sum of squared coefficients,
    with measure coefficients penalised on a standardized scale. ``excluded_predictors`` maps a
    model name to the predictors it must not use. Each model stops independently once no
    coefficient changes by more than ``tolerance``; the remaining error is roughly its square.

    ``rows`` is read once and stored as encoded blocks that all passes reuse. If it is already
    encoded, the ``label``, ``encoding`` and ``model`` arguments are ignored.
    """
    is_encoded = isinstance(rows, EncodedRows)
    encoding, penalties = rows.encoding if is_encoded else encoding, (
        intercept_penalty,
        penalty,
    )
    states = {
        name: _OptimizerState(
            encoding, penalties, (excluded_predictors or {}).get(name, ())
        )
        for name in names
    }
    with scratch_scope((rows.blocks if is_encoded else rows).sparkSession):
        encoded = rows if is_encoded else encode_rows(rows, label, encoding, model)
        blocks = encoded.blocks.where("is_training").select("block")
        for start in range(0, len(names), _MODELS_PER_PASS):
            group = {
                name: states[name] for name in names[start : start + _MODELS_PER_PASS]
            }
            _run_newton_passes(blocks, encoding, group, tolerance)
    means = {name: state.means for name, state in states.items()}
    return LogisticModels(
        encoding, {name: state.weights for name, state in states.items()}, means
    )


def encode_rows(
    df: DataFrame,
    label: Column,
    encoding: FeatureEncoding,
    model: Column | None = None,
    passthrough_columns: Sequence[str] = (),
) -> EncodedRows:
    """Encode ``df`` and persist it as compressed Arrow blocks, along with ``passthrough_columns``.

    Later passes read whole columns, avoiding Spark's cell-by-cell conversion to rows and back.
    Rows with a null ``model`` are used only for scoring and are stored in separate blocks.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_masks = (batch["_model"].is_valid(), batch["_model"].is_null())
            for split in filter(len, map(batch.filter, split_masks)):
                payloads = (
                    encoding.encoded(split, keep=("_model", "_label")),
                    split.select(passthrough_aliases),
                    _sample_varying_rows(split.select(encoding.predictors)),
                )
                values = [split["_model"][0].is_valid, *map(_serialize_batch, payloads)]
                yield pa.record_batch([[value] for value in values], schema.names)

    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    passthrough_aliases = [f"_carried{i}" for i in range(len(passthrough_columns))]
    input_df = df.select(
        _model_name(model),
        label.cast("double").alias("_label"),
        *map(expr, encoding.inputs()),
        *(
            col(name).alias(alias)
            for name, alias in zip(passthrough_columns, passthrough_aliases)
        ),
    )
    path = scratch_path(df.sparkSession, "blocks")
    input_df.mapInArrow(encode_blocks, schema).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(path)
    blocks = (
        clone_session(df.sparkSession, _BLOCK_READ_CONF)
        .read.schema(schema)
        .parquet(path)
    )
    return EncodedRows(blocks, encoding, df.select(*passthrough_columns).schema)


def _sample_varying_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first row and, per column, the first that differs. Null and NaN are distinct."""
    indices = {0}
    for column in batch.columns:
        values, is_null = (
            array.to_numpy(zero_copy_only=False) for array in (column, column.is_null())
        )
        is_equal = np.isnan(values) if np.isnan(values[0]) else values == values[0]
        indices.add(int(np.argmin(is_equal & (is_null == is_null[0]))))
    return batch.take(sorted(indices))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(block: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_py(), options=options).read_next_batch()


def _run_newton_passes(
    blocks: DataFrame,
    encoding: FeatureEncoding,
    unconverged: Mapping[str, _OptimizerState],
    tolerance: float,
) -> None:
    for _ in range(MAX_PASSES):
        systems = _compute_newton_systems(
            blocks,
            encoding,
            {name: state.weights for name, state in unconverged.items()},
        )
        changes = {
            name: unconverged[name].advance(system) for name, system in systems.items()
        }
        unconverged = {
            name: unconverged[name]
            for name, change in changes.items()
            if change > tolerance
        }
        if not unconverged:
            return
    raise ArithmeticError(
        f"The models {list(unconverged)} did not converge in {MAX_PASSES} passes."
    )


def _compute_newton_systems(
    blocks: DataFrame, encoding: FeatureEncoding, weights: Mapping[str, Weights]
) -> dict[str, NewtonSystem]:
    """Compute the loss, gradient and Hessian of each model that has training rows."""
    model_ids = {name: model_id for model_id, name in enumerate(weights)}

    def compute_entries(serialized: pa.RecordBatch) -> Iterator[pa.Table]:
        for batch in map(_deserialize_batch, serialized["block"]):
            for name, indices in _rows_by_model(batch, weights):
                model_batch = (
                    batch if len(indices) == len(batch) else batch.take(indices)
                )
                yield from _compute_system_entries(
                    model_ids[name], model_batch, encoding, weights[name]
                )

    systems = sum_systems(blocks, compute_entries)
    return {
        name: systems[model_id]
        for name, model_id in model_ids.items()
        if model_id in systems
    }


def _compute_system_entries(
    model_id: int, batch: pa.RecordBatch, encoding: FeatureEncoding, weights: Weights
) -> Iterator[pa.Table]:
    terms, levels = encoding.dense_terms(), encoding.levels(batch)
    columns = [column.to_numpy() for column in batch.columns[-len(terms) :]]
    nonzero_indices = [i for i, column in enumerate(columns) if column.any()]
    terms, dense = terms[nonzero_indices], np.array(
        [columns[i] for i in nonzero_indices]
    )
    labels = batch["_label"].to_numpy()
    log_odds = weights.of(terms) @ dense
    factorized = [_factorize(category) for category in levels]
    for level_terms, codes in factorized:
        log_odds += weights.of(level_terms)[codes]
    gradients = sigmoid(log_odds) - labels
    hessians = sigmoid(log_odds) * sigmoid(-log_odds)
    # Scaling both factors by the square root lets the product be computed as one symmetric half.
    sqrt_hessians = np.sqrt(hessians)
    scaled_dense = np.multiply(dense.T, sqrt_hessians[:, None], order="C")

    yield build_sparse_entries(
        model_id,
        MARGIN_INDEX,
        MARGIN_INDEX,
        np.logaddexp(0, log_odds).sum() - labels @ log_odds,
    )
    yield build_sparse_entries(model_id, terms, MARGIN_INDEX, dense @ gradients)
    yield build_sparse_entries(
        model_id, terms[:, None], terms, np.triu(scaled_dense.T @ scaled_dense)
    )
    pair_entries = []
    for position, (level_terms, codes) in enumerate(factorized):
        yield build_sparse_entries(
            model_id, level_terms, MARGIN_INDEX, np.bincount(codes, gradients)
        )
        yield build_sparse_entries(
            model_id,
            level_terms[:, None],
            terms,
            _sums_by_level(scaled_dense, sqrt_hessians, codes),
        )
        for other_terms, other_codes in factorized[position:]:
            pairs = codes * len(other_terms) + other_codes
            num_pairs = len(level_terms) * len(other_terms)
            unique_pairs, pair_codes = (
                (np.arange(num_pairs), pairs)
                if num_pairs <= len(pairs)
                else _factorize(pairs)
            )
            level_indices, other_indices = np.divmod(unique_pairs, len(other_terms))
            sums = np.bincount(pair_codes, hessians, len(unique_pairs))
            pair_entries.append(
                (level_terms[level_indices], other_terms[other_indices], sums)
            )
    if pair_entries:
        yield build_sparse_entries(model_id, *map(np.concatenate, zip(*pair_entries)))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(int)


def _sums_by_level(
    matrix: np.ndarray, weights: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the rows of ``matrix``, grouped by code."""
    counts = np.bincount(codes)
    if len(counts) <= _LOW_CARDINALITY_THRESHOLD:
        weighted_one_hot = np.zeros((len(counts), len(codes)))
        weighted_one_hot[codes, np.arange(len(codes))] = weights
        return weighted_one_hot @ matrix
    order = np.argsort(codes.astype(np.min_scalar_type(len(counts))), kind="stable")
    indices_by_level = np.split(order, np.cumsum(counts)[:-1])
    return np.array(
        [_masked_weighted_sum(matrix, weights, indices) for indices in indices_by_level]
    )


def _masked_weighted_sum(
    matrix: np.ndarray, weights: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the selected rows. For many rows, masking beats copying."""
    if len(indices) < len(matrix) / 3:
        return weights[indices] @ matrix[indices]
    return np.bincount(indices, weights[indices], len(matrix)) @ matrix
