"""Landing into folders that others write to as well, with and without a quarantine."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from landfall.operators.schema import infer_schema
from landfall.plans import landing
from landfall.plans.samples import QUERY_LOG_SAMPLE, WIDER_QUERY_LOG_SAMPLE
from landfall.sinks.upkeep import merge_small_files
from landfall.streaming.job import parsed_records, prepare, read_output, start_landing_shared
from landfall.streaming.spec import LandingSpec
from tests import rules
from tests.support import data_folder, diff, normalised, spark_rows

DATE = ("2026", "03", "31")
COLUMNS = ("shard_id", "sequence_number", "arrival_ts", "data")


def _split(folder, table="log_records"):
    """(landed rows, deliveries put aside) by the plain rules."""
    json = table == "log_records"
    landed, aside = [], []
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        rows = (rules.json_rows if json else rules.csv_rows)(
            r["data"], rules.QUERY_LOG_FIELDS if json else rules.FLAT_QUERY_LOG_FIELDS)
        usable = [row for row in rows if any(v is not None for v in row)]
        landed += [row + DATE for row in usable]
        if not rows or len(usable) < len(rows):
            aside.append((*(r[c] for c in COLUMNS), "null_row" if rows else "no_row"))
    return normalised(landed), normalised(aside)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_holds_every_unusable_delivery(spark, scale):
    _, expected = _split(data_folder(scale))
    got = spark_rows(landing.land_with_quarantine(spark, data_folder(scale)))
    assert got == expected, diff(expected, got)
    assert {row[4] for row in got} == {"no_row", "null_row"}


def test_a_batch_holds_bytes_of_unusable_deliveries_only(spark, scratch):
    job = prepare(spark, LandingSpec(application_name="held", input_format="JSON", output_format="PARQUET",
                                     output_path=f"{scratch}/out", sample='{"a": "", "b": ""}'))
    payloads = {"good": '{"a": "x"}', "blank": " ", "mixed": '[{"a": "x"}, {"c": 1}]'}
    records = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in payloads.items()], "key string, data binary")
    parsed = parsed_records(records, job)
    assert parsed.columns == ["_rows", "_aside"]
    aside = {len(r._rows): r._aside and (r._aside.key, bytes(r._aside.data).decode(), r._aside.reason) for r in parsed.collect()}
    assert aside == {1: None, 0: ("blank", " ", "no_row"), 2: ("mixed", payloads["mixed"], "null_row")}
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_a_repeated_batch_lands_once_and_its_files_can_be_merged(spark, scratch):
    folder = data_folder("sf0.001")
    spec = LandingSpec(application_name="repeated", input_format="JSON", output_format="PARQUET", sample=QUERY_LOG_SAMPLE,
                       output_path=f"{scratch}/out", checkpoint_path=f"{scratch}/checkpoint", num_partitions=3,
                       clock=landing.RUN_CLOCK)
    records = spark.readStream.schema(spark.read.parquet(f"{folder}/log_records.parquet").schema).option(
        "pathGlobFilter", "log_records.parquet").parquet(folder)
    start_landing_shared(spark, spec, records, available_now=True).awaitTermination()
    expected = spark_rows(read_output(spark, spec))
    assert merge_small_files(spark, spec.output_path) == 3
    # Forget that the batch was finished, so that the restarted query runs it again.
    for name in os.listdir(f"{scratch}/checkpoint/commits"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    start_landing_shared(spark, spec, records, available_now=True).awaitTermination()
    assert spark_rows(read_output(spark, spec)) == expected


def test_old_and_new_rows_after_a_wider_sample(spark):
    folder = data_folder("odd")
    table = landing.land_after_sample_change(spark, folder)
    names = infer_schema(spark, sample=WIDER_QUERY_LOG_SAMPLE).names
    assert table.columns == [*sorted(names), "year", "month", "day"] and {"geo", "tags"} < set(names)
    expected = [tuple(r.values()) for r in pq.read_table(f"{folder}/landed_logs.parquet").to_pylist()]
    for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist():
        expected += [row + DATE for row in rules.json_rows(r["data"], rules.QUERY_LOG_FIELDS)]
    got = spark_rows(table.drop("geo", "tags"))
    assert got == normalised(expected), diff(normalised(expected), got)
    filled = collections.Counter((r.day == "31", r.geo is not None, r.tags is not None) for r in table.collect())
    assert filled[True, True, False] + filled[True, True, True] and not any(filled[False, g, t] for g, t in ((1, 0), (0, 1), (1, 1)))
