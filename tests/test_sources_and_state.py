"""Request validation, CSV round trips and snapshot upserts on small rows built here."""

from __future__ import annotations

import csv
import datetime
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_helpers import listings_df
from staysight.plans import snapshots
from staysight.plans.sql_access import query_listings
from staysight.plans.snapshots import SnapshotTable, upsert_scrapes
from staysight.sources.csv import csv_records, load_delivery, read_deliveries, read_listings_csv, write_listings_csv
from staysight.sources.publish import publish_table
from staysight.sources.schemas import LISTINGS_SCHEMA, REQUEST_SCHEMAS


def _requests(spark, table, rows):
    schema = REQUEST_SCHEMAS[table]
    full = []
    for i, r in enumerate(rows):
        d = {f.name: None for f in schema.fields}
        d.update({"request_id": i + 1, "requested_at": datetime.datetime(2024, 10, 1)})
        d.update(r)
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_csv_round_trip_keeps_quotes_line_breaks_and_spaces(spark, scratch):
    # Made-up listing text with quotes, a line break, padding and missing-value tokens.
    rows = [
        {"id": 1, "name": 'Loft "Blue"\nby the "quay"', "amenities": '["Wifi", "Hair dryer"]'},
        {"id": 2, "name": "  padded  ", "host_since": "N/A", "host_response_time": ""},
        {"id": 700000784015369492, "name": None, "price": None, "host_is_superhost": "null"},
    ]
    src = listings_df(spark, rows)
    path = os.path.join(scratch, "csv")
    write_listings_csv(src, path)
    got = {r["id"]: r for r in read_listings_csv(spark, path).collect()}
    assert len(got) == 3
    assert got[1]["name"] == 'Loft "Blue"\nby the "quay"' and got[1]["amenities"] == '["Wifi", "Hair dryer"]'
    assert got[2]["name"] == "  padded  " and got[2]["host_since"] is None and got[2]["host_response_time"] is None
    assert got[700000784015369492]["name"] is None and got[700000784015369492]["host_is_superhost"] is None
    assert got[1]["ingested_at"] == datetime.datetime(2024, 1, 2)


def test_csv_reads_decimal_text_in_integer_columns(spark, scratch):
    path = os.path.join(scratch, "ints.csv")
    header = [f.name for f in listings_df(spark, [{}]).schema.fields]
    values = {c: "" for c in header}
    values.update({"id": "5", "scrape_id": "20240101000000", "accommodates": "2.0", "availability_30": "30"})
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(values[c] for c in header) + "\n")
    row = read_listings_csv(spark, path).first()
    assert row["accommodates"] == 2 and row["availability_30"] == 30 and row["id"] == 5


def test_snapshot_upserts_converge_under_replay_and_reordering(spark, scratch):
    rows = [
        {"id": 1, "scrape_id": 1, "price": 10.0}, {"id": 2, "scrape_id": 1, "price": 20.0},
        {"id": 1, "scrape_id": 2, "price": 11.0}, {"id": 1, "scrape_id": 2, "price": 11.0},
        {"id": 3, "scrape_id": 2, "price": 30.0},
    ]
    raw = listings_df(spark, rows)
    first = sorted((r["id"], r["price"]) for r in upsert_scrapes(spark, raw, os.path.join(scratch, "a")).collect())
    assert first == [(1, 11.0), (2, 20.0), (3, 30.0)]
    table = SnapshotTable(spark, os.path.join(scratch, "b"))
    table.apply(raw.where("scrape_id = 2"), 2)
    table.apply(raw.where("scrape_id = 1"), 1)  # an older batch arriving late never wins
    assert not table.apply(raw.where("scrape_id = 2"), 2)  # recorded, so skipped
    again = sorted((r["id"], r["price"]) for r in table.current().collect())
    assert again == first


def test_snapshot_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = SnapshotTable(spark, scratch, buckets=8)
    table.apply(listings_df(spark, [{"id": i, "scrape_id": 1} for i in range(40)]), "first")
    before = table.files()
    table.apply(listings_df(spark, [{"id": 7, "scrape_id": 2}, {"id": None, "scrape_id": 2}]), "second")
    after = table.files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert sorted((r["id"], r["scrape_id"]) for r in table.current().collect()) == [(i, 1 + (i == 7)) for i in range(40)]
    assert table.apply(listings_df(spark, []), "empty") and table.files() == after


def test_csv_numbers_that_are_missing_or_not_whole(spark, scratch):
    folder = os.path.join(scratch, "csv")
    rows = listings_df(spark, [{"id": 1}, {"id": 2}, {"id": 3}])
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    odd = F.element_at(F.array(F.lit("2.7"), F.lit("2.0"), F.lit("NaN")), F.col("id").cast("int"))
    write_listings_csv(text.withColumn("price", odd).withColumn("accommodates", odd), folder)
    got = {r["id"]: (r["price"], r["accommodates"]) for r in read_listings_csv(spark, folder).collect()}
    assert got == {1: (2.7, None), 2: (2.0, 2), 3: (None, None)}


def test_csv_files_bind_columns_by_their_own_header(spark, scratch):
    rows = listings_df(spark, [{"id": 1, "latitude": 5.0, "longitude": 6.0}]).coalesce(1)
    write_listings_csv(rows, f"{scratch}/a")
    write_listings_csv(rows.select(*reversed(rows.columns)).drop("price").withColumn("note", F.lit("x")), f"{scratch}/b")
    got = read_listings_csv(spark, f"{scratch}/*").orderBy("price").collect()
    assert [(r["id"], r["latitude"], r["longitude"], r["price"]) for r in got] == [(1, 5.0, 6.0, None), (1, 5.0, 6.0, 100.0)]
    with open(f"{scratch}/other.csv", "w") as fh:
        fh.write("1,2,3\n4,5,6\n")
    with pytest.raises(ValueError, match="header"):
        read_listings_csv(spark, f"{scratch}/other.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_csv_file_is_read_by_many_tasks(spark, scratch, line_end):
    # Made-up texts: line breaks, quotes and separators in quoted fields, some longer than several blocks of the file.
    parts = ["plain", 'say ""hi""', "a,b", "first\nsecond", "\n\n", '""\n""', "long\n" * 900, "", "x" * 700, '""']
    picked = random.Random(5)
    texts = ["".join(picked.choices(parts, k=picked.randint(0, 3))) for _ in range(200)]
    path = os.path.join(scratch, "one.csv")
    with open(path, "w", newline="") as fh:
        fh.write(line_end + f'"id","name"{line_end}' + "".join(f'{i},"{text}"{line_end}' for i, text in enumerate(texts)))
    with open(path, newline="") as fh:
        expected = sorted((int(i), text or None) for i, text in list(csv.reader(fh))[2:])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        found = read_listings_csv(spark, path, StructType([LISTINGS_SCHEMA["id"], LISTINGS_SCHEMA["name"]])).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["id"], r["name"]) for r in found) == expected


def test_only_csv_records_that_span_lines_are_shuffled(spark, scratch):
    write_listings_csv(listings_df(spark, [{"id": 1}, {"id": 2, "name": "two\nlines"}]), scratch)
    assert all(name.endswith(".gz") for name in os.listdir(scratch) if name.startswith("part-"))
    records = csv_records(spark, scratch)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"windowspecdefinition\(file#\w+, block#\w+, ", plan) and "SortMergeJoin" not in plan
    assert records.where("NOT is_header").count() == 2


def test_deliveries_load_in_any_order_and_again(spark, scratch):
    first = listings_df(spark, [{"id": 1}, {"id": 1}, {"id": 2}])
    write_listings_csv(first.drop("price"), f"{scratch}/csv/1")
    write_listings_csv(first.select(*reversed(first.columns)), f"{scratch}/csv/2")
    for delivery in ["2", "1", "2"]:
        load_delivery(spark, f"{scratch}/csv/{delivery}", f"{scratch}/table", delivery)
    got = read_deliveries(spark, f"{scratch}/table", ["1", "2", "never loaded"])
    assert sorted((r["id"], r["price"] or 0) for r in got.collect()) == [(1, 0)] * 2 + [(1, 100.0)] * 2 + [(2, 0), (2, 100.0)]
    assert got.columns == first.columns and read_deliveries(spark, scratch, []).count() == 0


def test_caller_sql_leaves_the_callers_views_alone(spark, scratch):
    publish_table(listings_df(spark, [{"id": 1, "name": "O'Hara's"}, {"id": 2}]), scratch)
    spark.range(7).createOrReplaceTempView("listings")
    found = query_listings(spark, scratch, "SELECT id FROM listings WHERE name = :name", {"name": "O'Hara's"})
    assert [r["id"] for r in found.collect()] == [1] and spark.table("listings").count() == 7
    spark.catalog.dropTempView("listings")
    with pytest.raises(ValueError):
        query_listings(spark, f"{scratch}/none", "SELECT 1")


def test_snapshot_buckets_grow_in_number_with_the_scrapes(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_BUCKET", 5)
    raw = listings_df(spark, [{"id": i, "scrape_id": scrape} for scrape in (1, 2) for i in range(50)])
    table = snapshots.upsert_scrapes(spark, raw, f"{scratch}/snapshots")
    assert len(snapshots.SnapshotTable(spark, f"{scratch}/snapshots").files()) == 20
    assert sorted((r.id, r.scrape_id) for r in table.collect()) == [(i, 2) for i in range(50)]
