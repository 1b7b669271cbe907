import json
import os

from landfall.__main__ import main
from tests.support import data_folder


def _write(path, config):
    with open(path, "w") as f:
        json.dump(config, f)
    return path


def test_cli_lands_and_refuses(spark, scratch):
    base = {"application_name": "cli-job", "input_format": "json", "output_format": "parquet",
            "sample": '{"authorization": "", "skuid": 0}',
            "output_path": os.path.join(scratch, "out"), "checkpoint_path": os.path.join(scratch, "cp")}
    good = dict(base, source={"format": "archive", "path": os.path.join(data_folder("sf0.001"), "log_records.parquet")})
    assert main([_write(os.path.join(scratch, "good.json"), good), "--available-now"]) == 0
    landed = spark.read.parquet(os.path.join(scratch, "out"))
    assert set(landed.columns) == {"authorization", "skuid", "year", "month", "day"}
    assert landed.count() > 0
    bad = dict(base, output_format="ORC", output_path=os.path.join(scratch, "out2"))
    assert main([_write(os.path.join(scratch, "bad.json"), bad)]) == 2
    assert not os.path.exists(os.path.join(scratch, "out2"))
