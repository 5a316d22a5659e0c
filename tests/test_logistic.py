"""Tests that logistic regression scoring with native column expressions matches the MLlib pipeline."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from promolift.models.learners import LogisticClassifier, with_probability
from promolift.models.task import TrainingTask
from tests.support import get_query_plan


@pytest.mark.parametrize("label", ["id % 7 < id / 20", "true", "false"])
def test_probabilities_match_mllib_without_udf(spark, label):
    df = spark.range(0, 120, 1, 1).selectExpr(
        "id", "id / 3 AS x", "id % 2 = 0 AS flag", f"{label} AS outcome"
    )
    model = LogisticClassifier().fit(df, TrainingTask("outcome", ["x", "flag"], ["id"]))
    scored_df = with_probability(model, df)
    assert "UDF" not in get_query_plan(scored_df)
    probability_pairs = (
        model.transform(scored_df)
        .select("probability", vector_to_array(col("chances"))[1])
        .toPandas()
        .to_numpy()
    )
    np.testing.assert_allclose(*probability_pairs.T, rtol=0, atol=1e-14)
    for missing_value in ("NULL", "'nan'"):
        with pytest.raises(PySparkException, match="missing features"):
            with_probability(
                model,
                df.selectExpr(f"IF(id = 5, double({missing_value}), x) AS x", "flag"),
            ).collect()
