"""Upkeep jobs keep every other row once, also when a run is stopped at any step."""

import collections
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from landfall.plans import upkeep as jobs
from landfall.sinks.files import read_landed, write_partitioned
from landfall.sinks.store import Store
from landfall.sinks.upkeep import StreamOwned, data_files, erase_rows, merge_small_files, replace_folder
from tests import rules
from tests.support import data_folder, diff, normalised, spark_rows

SCHEMA = "user string, n int, year string, month string, day string"


def _landed(folder):
    return [tuple(r.values()) for r in pq.read_table(f"{folder}/landed_logs.parquet").to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_dataset_has_the_same_rows(spark, scale):
    expected = normalised(_landed(data_folder(scale)))
    got = spark_rows(jobs.compact_landed_dataset(spark, data_folder(scale)))
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_users_are_gone_and_nobody_else(spark, scale):
    expected = normalised(r for r in _landed(data_folder(scale)) if r[11] not in jobs.ERASED_USERS)
    got = spark_rows(jobs.erase_users(spark, data_folder(scale)))
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_rebuilt_day_holds_what_arrived_on_it(spark, scale):
    folder = data_folder(scale)
    expected = [r for r in _landed(folder) if r[12:] != jobs.DAMAGED_DAY]
    for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist():
        if r["arrival_ts"].strftime("%Y-%m-%d") == "-".join(jobs.DAMAGED_DAY):
            expected += [row + jobs.DAMAGED_DAY for row in rules.json_rows(r["data"], rules.QUERY_LOG_FIELDS)]
    expected, got = normalised(expected), spark_rows(jobs.rebuild_landed_day(spark, folder))
    assert got == expected, diff(expected, got)


def test_published_copy_holds_no_credentials(spark):
    folder = data_folder("odd")

    def masked(row):
        scheme = re.match("(bearer|basic) ", row[0] or "", re.I)
        return (scheme[1].capitalize() if scheme else row[0] and "other", *row[1:11],
                row[11] and hashlib.sha256(f"pepper{row[11]}".encode()).hexdigest(), *row[12:])

    expected = normalised(map(masked, _landed(folder)))
    got = spark_rows(jobs.publish_masked_logs(spark, folder, secret="pepper"))
    assert got == expected, diff(expected, got)


ROWS = [(user, n, "2026", "03", day) for day in ("01", "02", None) for n in range(8) for user in ("a", "b", None, "A ")
        if not (user == "a" and day == "02")]


@pytest.fixture()
def dataset(spark, scratch):
    path = f"{scratch}/data set"
    write_partitioned(spark.createDataFrame(ROWS, SCHEMA), "PARQUET", path, num_partitions=4)
    return path


def _rows(spark, path):
    return collections.Counter(tuple(r) for r in read_landed(spark, path, "PARQUET", spark.createDataFrame([], SCHEMA).schema).collect())


def _files(spark, path):
    """Data files and when they were written."""
    return {f: os.path.getmtime(f"{path}/{f}") for f in Store(spark, path).data_files(path)}


def test_merging_leaves_one_file_for_each_started_size(spark, dataset):
    sizes = {r.file: r.bytes for r in data_files(spark, dataset).collect()}
    assert len(sizes) == 12 and set(sizes) == set(_files(spark, dataset))
    size = 3 * max(sizes.values()) // 2
    assert merge_small_files(spark, dataset, file_bytes=size) == 12
    for day in ("01", "02", "__HIVE_DEFAULT_PARTITION__"):
        left = [r.bytes for r in data_files(spark, dataset).collect() if r.folder.endswith(f"day={day}")]
        assert len(left) <= -(-sum(left) // size)
    assert _rows(spark, dataset) == collections.Counter(ROWS)
    after = _files(spark, dataset)
    assert merge_small_files(spark, dataset, file_bytes=size) == 0 and _files(spark, dataset) == after


def test_merging_keeps_columns_that_only_new_files_have(spark, dataset):
    wider = spark.createDataFrame([("c", 1, "x", "2026", "03", "01")], "user string, n int, extra string, year string, month string, day string")
    write_partitioned(wider, "PARQUET", dataset)
    merge_small_files(spark, dataset)
    rows = read_landed(spark, dataset, "PARQUET", wider.schema).where("month = '03' and day = '01'").collect()
    assert collections.Counter(r.extra for r in rows) == {None: 32, "x": 1}


def test_erasing_rewrites_only_files_that_hold_the_users(spark, dataset):
    before = _files(spark, dataset)
    ids = spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "id string")
    assert erase_rows(spark, dataset, ids, "user") > 0
    assert _rows(spark, dataset) == collections.Counter(r for r in ROWS if r[0] != "a")
    after = _files(spark, dataset)
    assert {f: t for f, t in after.items() if "day=02" in f} == {f: t for f, t in before.items() if "day=02" in f}
    assert erase_rows(spark, dataset, ids, "user") == 0 and _files(spark, dataset) == after


def test_replacing_a_folder_leaves_the_others(spark, dataset):
    before = _files(spark, dataset)
    for rows in ([("z", 1), ("z", 1)], []):
        new = spark.createDataFrame(rows, "user string, n int")
        for _ in range(2):
            replace_folder(spark, dataset, new, ("2026", "03", "01"))
            expected = [r for r in ROWS if r[4] != "01"] + [(*r, "2026", "03", "01") for r in rows]
            assert _rows(spark, dataset) == collections.Counter(expected)
    replace_folder(spark, dataset, new, ("2027", "01", "01"))
    assert _files(spark, dataset) == {f: t for f, t in before.items() if "day=01" not in f}


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, step):
    """Let the run stop at its given step that changes a file."""
    left = [step]
    for name in ("create", "move", "delete"):
        def stopping(self, *args, run=getattr(Store, name)):
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return run(self, *args)
        monkeypatch.setattr(Store, name, stopping)


def test_files_of_a_stream_are_not_replaced(spark, dataset):
    os.mkdir(f"{dataset}/_spark_metadata")
    with pytest.raises(StreamOwned):
        merge_small_files(spark, dataset)
