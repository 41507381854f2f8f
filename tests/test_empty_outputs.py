"""Jobs on stored model outputs return no rows where there is nothing to report."""

import os

from labelscope.plans import evaluation


def test_no_model_outputs(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "model_outputs.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    spark.read.parquet(f"{sf0001}/model_outputs.parquet").limit(0).write.parquet(str(tmp_path / "model_outputs.parquet"))
    for job in (evaluation.write_error_files, evaluation.prediction_table, evaluation.classification_report, evaluation.evaluate_model_outputs):
        table = job(spark, str(tmp_path))
        assert table.columns == job(spark, sf0001).columns and table.count() == 0
