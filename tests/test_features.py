"""Feature vector tests. All values are synthetic."""

import math

from tests.support import assert_same_rows
from tickertone.models.features import Scaler, feature_array
from tickertone.sources.schemas import BOOLEAN, DOUBLE, schema
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import materialize


def test_feature_vectors_use_whole_stage_codegen(spark):
    feature_schema = schema(rsi=DOUBLE, existing_news=BOOLEAN)
    df = materialize(
        create_local_dataframe(
            spark, [(6.0, True), (math.inf, False), (math.nan, None)], feature_schema
        ),
        "rows",
    )
    scaler = Scaler(
        tuple(feature_schema.names),
        means=(2.0, 1.0),
        deviations=(2.0, 0.0),
        train_rows=2,
    )
    vectors_df = df.select(
        feature_array(feature_schema.names).alias("raw"),
        scaler.z_array().alias("scaled"),
    )
    assert_same_rows(
        [(*row.raw, *row.scaled) for row in vectors_df.collect()],
        [(6.0, 1.0, 2.0, 0.0), (0.0, 0.0, -1.0, -1.0), (0.0, 0.0, -1.0, -1.0)],
    )
    assert (
        vectors_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .startswith("*(1) Project")
    )
