"""Models trained on migration mismatches to predict at-risk rows and detect systematic errors."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from copyproof.functions.canonical import as_date, get_type_family
from copyproof.functions.sql import exprs, string_literal, quote_identifier
from copyproof.model import Table, TablePair
from copyproof.operators.matching import cells_of, matched_rows
from copyproof.operators.rows import row_diff

_NUM_FEATURES = 2**16
_MAX_CODE_LENGTH = 12
# Regularization: roughly how many rows must support a feature before its weight moves far from 0.
_PRIOR_STRENGTH = 3.0
# Train until the relative improvement in loss falls below this value, with no iteration limit.
_TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1


def with_features(
    table: Table, interactions: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Return each row's key columns, ``row_key`` and risk model feature tokens (``traits``).

    Features cover common causes of migration errors: months and days, magnitudes, codes, lengths
    and non-ASCII text. ``interactions`` lists column pairs that may matter only in combination.
    """
    features = {field.name: _feature_exprs(field) for field in table.fields}
    tokens = [
        token
        for f in table.fields
        if f not in table.key_fields
        for token in features[f.name]
    ]
    for names in interactions:
        tokens.append(
            f"concat({', '.join(features[table.field(name).name][0] for name in names)})"
        )
    return table.rows.selectExpr(
        *map(table.column, table.keys),
        f"{table.row_key} AS row_key",
        f"array({', '.join(tokens)}) AS traits",
    )


def with_mismatch_labels(rows: DataFrame, pair: TablePair) -> DataFrame:
    """Add a ``damaged`` label that is true if the ``row_key`` has any kind of mismatch."""
    mismatches = row_diff([pair]).selectExpr("row_key", "true AS damaged")
    return rows.join(mismatches, "row_key", "left").fillna(False, ["damaged"])


def fit_risk_model(labelled_rows: DataFrame, row_count: int) -> LogisticRegressionModel:
    """Fit a model that predicts ``damaged`` from ``traits``. ``row_count`` must be at least 1."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_STRENGTH / row_count,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_NO_LIMIT,
    )
    training_rows = _hash_features(
        labelled_rows.selectExpr("traits", "CAST(damaged AS DOUBLE) AS label")
    )
    return estimator.fit(training_rows)


def with_risk(rows: DataFrame, model_path: str) -> DataFrame:
    """Score ``traits`` with a saved model and add the mismatch probability as ``risk``."""
    model = LogisticRegressionModel.load(model_path)
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_hash_features(rows)).select(
        *map(quote_identifier, rows.columns), risk
    )


def learn_amount_scaling(
    pair: TablePair, amount_col: str, currency_col: str, date_col: str
) -> DataFrame:
    """Fit target amount = ``factor`` * source amount by least squares, per currency and month.

    A factor far from 1 with ``explained`` near 1 indicates a systematic unit error.
    """
    amount_cell, currency_cell, date_cell = cells = cells_of(
        pair, [amount_col, currency_col, date_col]
    )
    points = matched_rows(
        pair,
        cells,
        f"rtrim({currency_cell.value('source')}) AS currency",
        f"trunc({as_date(date_cell.value('source'), date_cell.source.dataType)}, 'MONTH') AS month",
        f"CAST({amount_cell.value('source')} AS DOUBLE) AS x",
        f"CAST({amount_cell.value('target')} AS DOUBLE) AS y",
    )
    regression_aggs = exprs(
        "count(1) AS row_count",
        "sum(x * y) / sum(x * x) AS factor",
        "try_divide(sum(x * y) * sum(x * y), sum(x * x) * sum(y * y)) AS explained",
    )
    return (
        points.filter("x != 0 AND y IS NOT NULL")
        .groupBy("currency", "month")
        .agg(*regression_aggs)
    )


def _feature_exprs(field: StructField) -> list[str]:
    """Return SQL expressions for a column's feature tokens, coarsest first."""
    value = quote_identifier(field.name)
    type_family = get_type_family(field.dataType)
    if type_family == "time":
        day = as_date(value, field.dataType)
        features = [f"trunc({day}, 'MONTH')", day]
    elif type_family == "number":
        features = [f"rint(signum({value}) * log2(abs(CAST({value} AS DOUBLE)) + 1))"]
    elif type_family == "string":
        text = f"rtrim({value})"
        features = [
            f"if(length({text}) > {_MAX_CODE_LENGTH}, '', {text})",
            f"floor(log2(length({text}) + 1))",
            f"octet_length({text}) > length({text})",
        ]
    else:
        features = [f"{value} IS NULL"]
    return [
        f"concat_ws('=', {string_literal(f'{field.name}/{index}')}, CAST({feature} AS STRING))"
        for index, feature in enumerate(features)
    ]


def _hash_features(rows: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(rows)
