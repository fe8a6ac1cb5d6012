"""Train a model to predict which source rows mismatch after migration, and score a holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.model import TablePair
from copyproof.operators import learning
from copyproof.scratch import Saved
from copyproof.sources.filesystem import staged_overwrite

# Hold out 25% of the keys by hash, so the split is deterministic across runs.
_HOLDOUT_CONDITION = "left(md5(row_key), 1) < '4'"


def learn_mismatch_risk(
    pair: TablePair, output_dir: str, combine: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Train a model, save it as ``risk_model``, then reload it to score the holdout rows.

    Returns the holdout keys with the true label ``damaged`` and the predicted ``risk``.
    """
    source = pair.side("source")
    examples = Saved(
        learning.with_mismatch_labels(learning.with_features(source, combine), pair),
        f"count_if(NOT {_HOLDOUT_CONDITION}) AS training_rows",
    )
    holdout_df = examples.rows.filter(_HOLDOUT_CONDITION)
    if training_count := examples.measures["training_rows"]:
        model = learning.fit_risk_model(
            examples.rows.filter(f"NOT {_HOLDOUT_CONDITION}"), training_count
        )
        with staged_overwrite(
            pair.source.sparkSession, output_dir, "risk_model"
        ) as staging_dir:
            model.save(staging_dir)
        scored_df = learning.with_risk(holdout_df, f"{output_dir}/risk_model")
    else:
        scored_df = holdout_df.selectExpr("*", "0D AS risk")
    result = Saved(
        scored_df.selectExpr(*map(source.column, pair.keys), "damaged", "risk")
    )
    examples.discard()
    return result.rows
