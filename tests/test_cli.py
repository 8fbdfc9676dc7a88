import os
import tempfile

import pytest

from shelfcast.__main__ import main
from shelfcast.sources.lake import read_layer
from tests.conftest import data_root


def test_etl_twice_on_one_lake_loads_each_version_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lake = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake")
    main(["etl", "--input", folder, "--lake", lake])
    first = spark.read.parquet(f"{lake}/load_log").count()
    gold = read_layer(spark, f"{lake}/gold").count()
    main(["etl", "--input", folder, "--lake", lake])
    assert spark.read.parquet(f"{lake}/load_log").count() == first
    assert read_layer(spark, f"{lake}/gold").count() == gold > 0


def test_score_with_a_bad_explicit_model_path_raises(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lake = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake")
    main(["etl", "--input", folder, "--lake", lake])
    with pytest.raises(Exception, match="no-such-model"):
        main(["score", "--input", folder, "--lake", lake, "--model-path", f"{lake}/no-such-model"])
