"""Tests for reading, landing and registering uploads. All files are synthetic; some are intentionally malformed."""

import csv
import gzip
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import write_raw_csv, collect_sorted_rows, week
from tillworks.datasets import STORES
from tillworks.functions.csv_text import split_fields
from tillworks.intake.compaction import compact
from tillworks.intake.folder_audit import audit_failed_runs
from tillworks.intake.inspection import check_upload_headers, crawl_column_types
from tillworks.intake.registration import crawl_raw_area, build_folder_inventory
from tillworks.sources.uploads import Uploads


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = Random(3)
    lines = [
        "".join(rng.choices('ab,,"" \\', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'long, ""quoted"" ' * 20_000 + '",end')
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    fields_by_line = dict(df.select("line", split_fields(col("line"))).collect())
    csv.field_size_limit(10**6)
    assert fields_by_line == {line: next(csv.reader([line])) for line in lines}


def test_compaction_writes_one_file_per_small_load_and_is_idempotent(
    spark, lake, tmp_path
):
    for i in range(12):
        write_raw_csv(
            tmp_path,
            "stores",
            week(i % 2),
            f"S{i},Hall,Lund,East,North",
            name=f"{i}.csv",
        )
    uploads = Uploads.from_folders(spark, lake.raw)
    for _ in range(2):
        assert (
            compact(lake, uploads)[STORES]
            .select("file_path", "record_no")
            .distinct()
            .count()
            == 12
        )
    assert len(list((tmp_path / "compacted" / "stores").rglob("*.parquet"))) == 2
