"""The shared work folder and releasing a forecast run's kept intermediates."""

from __future__ import annotations

import os
from pricelink.session import run_folder, shared_work_dir


def test_work_folder_follows_the_checkpoint_setting(spark):
    folder = shared_work_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    expected = configured or spark.sparkContext.getCheckpointDir()
    assert folder == expected.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and os.path.dirname(first) == os.path.join(folder, "job")
