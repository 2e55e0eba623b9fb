"""Ingest, audited loads, safe refresh, deliveries and streams.

Extract lines and table rows built here are made up for the test, including
deliberately malformed lines.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokehouse.plans import deliveries, loads
from spokehouse.plans.silver import silver_crm_cust_info, silver_crm_sales_details
from spokehouse.schemas import BRONZE_DDL
from spokehouse.sources.extract import bronze_from_lines, read_extract_files, rejects_from_lines
from spokehouse.sources.raw_tables import RawTables, read_raw, table_path
from spokehouse.sources.warehouse import TableWriteError, Warehouse
from spokehouse.streaming import (
    stream_daily_sales,
    stream_ingest_deliveries,
    stream_latest_customers,
    stream_silver_sales,
)
from spokehouse.streaming.sources import raw_table_stream

BOM = "﻿"
# A made-up delivery: CRLF endings, blank lines, quotes, a comma inside a name,
# junk in integer and date fields and a byte-order mark before the ERP header.
DELIVERY = {
    "d1/source_crm/cust_info.csv": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,AW1,Ann,Lee,S,F,2020-01-02\r",
        "2,\"AW2\", Bo ,Roy ,m,M,2020-02-30",
        "",
        "3,AW3,Cy,Doe, Jr,M,F,2020-01-01",
        "4x,AW4,Di,Fox,S,F,2020-01-01",
        "-5,AW5,,,,,",
        "1,AW1,Ann,Lee,S,F,2020-01-02",
    ],
    "d1/source_crm/prd_info.csv": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,CY-RD-BK-1,Bike,100,R,2020-01-01,",
        "11,CY-RD-BK-1,Bike,120,R,2020-06-01 12:30:00,2021-01-01 00:00:00",
        "12,CY-RD-BK-2,Bike,abc,R,2020-01-01,",
        "13,CY-RD-BK-3,Bike,5,R,2020-01-01 25:00:00,",
        "14,CY-RD-BK-4,Bike,99999999999,R,,",
    ],
    "d1/source_crm/sales_details.csv": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,BK-1,1,20200105,20200112,20200117,100,1,100",
        "SO1,BK-1,1,20200105,20200112,20200117,100,1,100\r",
        "SO2,BK-2,2,0,20200112,20200117,,2,50",
        "SO3,BK-1,2,20200105,20200112,20200117,100,1",
        "\r",
    ],
    "d1/source_erp/cust_az12.csv": [BOM + "CID,BDATE,GEN", "NASAW1,1980-01-01,F", "AW2,1990-13-01,M"],
    "d1/source_erp/loc_a101.csv": [BOM + "CID,CNTRY", "AW-1,DE\r", "AW-2"],
    "d1/source_erp/px_cat_g1v2.csv": [BOM + "ID,CAT,SUBCAT,MAINTENANCE", "CY_RD,Cycles,Road,Yes", "X,\"Y\",Z,"],
}


def lines_df(spark, delivery=DELIVERY):
    rows = [(name, i + 1, text) for name, texts in delivery.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parsing_rules(spark):
    lines = lines_df(spark)
    customers = sorted(tuple(r) for r in bronze_from_lines(lines, "crm_cust_info").collect())
    assert customers == [
        (-5, "AW5", None, None, None, None, None),
        (1, "AW1", "Ann", "Lee", "S", "F", date(2020, 1, 2)),
        (1, "AW1", "Ann", "Lee", "S", "F", date(2020, 1, 2)),
    ]
    products = {r["prd_id"]: r for r in bronze_from_lines(lines, "crm_prd_info").collect()}
    assert sorted(products) == [10, 11]
    assert str(products[11]["prd_start_dt"]) == "2020-06-01 12:30:00"
    sales = bronze_from_lines(lines, "crm_sales_details").collect()
    assert len(sales) == 3 and sum(r["sls_sales"] is None for r in sales) == 1
    assert [tuple(r) for r in bronze_from_lines(lines, "erp_px_cat_g1v2").collect()] == [
        ("CY_RD", "Cycles", "Road", "Yes"), ("X", '"Y"', "Z", None)]
    rejects = {(r["file_name"], r["line_no"]): r["reason"] for r in rejects_from_lines(lines).collect()}
    assert rejects == {
        ("d1/source_crm/cust_info.csv", 3): "bad date in cst_create_date",
        ("d1/source_crm/cust_info.csv", 5): "wrong field count (expected 7, got 8)",
        ("d1/source_crm/cust_info.csv", 6): "bad bigint in cst_id",
        ("d1/source_crm/prd_info.csv", 4): "bad int in prd_cost",
        ("d1/source_crm/prd_info.csv", 5): "bad timestamp_ntz in prd_start_dt",
        ("d1/source_crm/prd_info.csv", 6): "bad int in prd_cost",
        ("d1/source_crm/sales_details.csv", 5): "wrong field count (expected 9, got 8)",
        ("d1/source_erp/cust_az12.csv", 3): "bad date in bdate",
        ("d1/source_erp/loc_a101.csv", 3): "wrong field count (expected 2, got 1)",
    }


def test_every_line_is_a_row_or_a_reject(spark, sf_small):
    lines = spark.read.parquet(table_path(sf_small, "extract_lines"))
    content = lines.where((F.col("line_no") != 1) & (F.regexp_replace("line", r"\r\z", "") != ""))
    from spokehouse.schemas import RAW_TABLES
    accepted = sum(bronze_from_lines(lines, t).count() for t in RAW_TABLES)
    assert accepted + rejects_from_lines(lines).count() == content.count()


def test_csv_files_round_trip(spark, tmp_path):
    folder = tmp_path / "delivery"
    for name, texts in DELIVERY.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(texts) + "\n").encode("utf-8"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # split every file into several parts
    try:
        got = read_extract_files(spark, str(folder) + "/*/*/*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = Counter()
    for r in got:
        suffix = r["file_name"].split("/delivery/")[1]
        # the text reader drops a byte-order mark at the start of a file; headers are skipped anyway
        assert DELIVERY[suffix][r["line_no"] - 1].removeprefix(BOM) == r["line"]
        by_file[suffix] += 1
    assert by_file == {name: len(texts) for name, texts in DELIVERY.items()}


def write_delivery(folder, skip=()):
    for name, texts in DELIVERY.items():
        if name in skip:
            continue
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(texts) + "\n").encode("utf-8"))


def test_bronze_from_files_matches_bronze_from_lines(spark, tmp_path):
    folder = tmp_path / "deliveries"
    write_delivery(folder)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    audit = {r["table_name"]: r["row_count"] for r in loads.load_bronze_from_files(warehouse, str(folder)).collect()}
    lines = lines_df(spark)
    for table, count in audit.items():
        expected = bronze_from_lines(lines, table)
        assert count == expected.count()
        assert Counter(map(tuple, warehouse.read("bronze", table).collect())) == \
            Counter(map(tuple, expected.collect()))
    partial = tmp_path / "partial"
    write_delivery(partial, skip={"d1/source_erp/loc_a101.csv"})
    with pytest.raises(TableWriteError):
        loads.load_bronze_from_files(Warehouse(spark, str(tmp_path / "wh2")), str(partial))


def test_failed_refresh_keeps_previous_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create_layers()
    good = spark.createDataFrame([(1,), (2,)], "x int")
    assert warehouse.publish(good, "bronze", "t") == 2
    bad = good.select(F.when(F.col("x") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    with pytest.raises(TableWriteError):
        warehouse.run_stage("bronze", {"t": lambda: warehouse.publish(bad, "bronze", "t")})
    assert sorted(r["x"] for r in warehouse.read("bronze", "t").collect()) == [1, 2]
    audit = warehouse.audit_log().where("table_name = 't'").select("status").collect()
    assert [r["status"] for r in audit] == ["failed"]


def test_refresh_warehouse_counts_match_jobs(spark, sf_small, tmp_path):
    lines = spark.read.parquet(table_path(sf_small, "extract_lines"))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in loads.refresh_warehouse(warehouse, lines).collect()}
    from spokehouse.schemas import RAW_TABLES
    for t in RAW_TABLES:
        assert first[("bronze", t)] == bronze_from_lines(lines, t).count()
        assert first[("silver", t)] == warehouse.read("silver", t).count()
    gold = warehouse.read_set("gold")
    assert first[("gold", "fact_sales")] == gold["fact_sales"].count()
    assert first[("report", "report_customers")] == spark.table("report_customers").count()
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in loads.refresh_warehouse(warehouse, lines).collect()}
    assert again == first


def test_customer_delivery_merge_is_idempotent(spark, sf_small, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, sf_small, "crm_cust_info")
    lines = spark.read.parquet(table_path(sf_small, "extract_lines"))
    once = deliveries.merge_customer_delivery(warehouse, raw, lines).drop("dwh_create_date")
    first = Counter(tuple(r) for r in once.collect())
    twice = deliveries.merge_customer_delivery(warehouse, raw, lines).drop("dwh_create_date")
    assert Counter(tuple(r) for r in twice.collect()) == first
    expected = silver_crm_cust_info(raw.unionByName(bronze_from_lines(lines, "crm_cust_info"))).drop("dwh_create_date")
    assert Counter(tuple(r) for r in expected.collect()) == first


def test_deliveries_reach_the_star_schema(spark, sf_small, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    raw = RawTables.from_folder(spark, sf_small)
    lines = spark.read.parquet(table_path(sf_small, "extract_lines"))
    loads.load_silver(warehouse, raw)
    loads.build_gold(warehouse)
    before = {name: rows.count() for name, rows in warehouse.read_set("gold").items()}
    customers, sales = spark.table("silver.crm_cust_info").count(), spark.table("silver.crm_sales_details").count()
    for _ in range(2):  # the second time adds nothing
        merged = deliveries.merge_customer_delivery(warehouse, raw.crm_cust_info, lines).count()
        appended = deliveries.append_sales_delivery(warehouse, raw.crm_sales_details, lines).count()
        assert spark.table("silver.crm_cust_info").count() == merged > customers
        assert spark.table("silver.crm_sales_details").count() == appended > sales
        loads.build_gold(warehouse)
        after = {name: rows.count() for name, rows in warehouse.read_set("gold").items()}
        assert after["dim_customers"] - before["dim_customers"] == merged - customers
        assert after["fact_sales"] - before["fact_sales"] == appended - sales
    # a full refresh starts anew, and the deliveries can be loaded again
    loads.load_silver(warehouse, raw)
    assert spark.table("silver.crm_sales_details").count() == sales
    assert deliveries.append_sales_delivery(warehouse, raw.crm_sales_details, lines).count() == appended


def test_refresh_with_other_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.publish(spark.createDataFrame([(1, "a")], "x int, y string"), "bronze", "changing")
    warehouse.publish(spark.createDataFrame([("b", 2.5)], "y string, z double"), "bronze", "changing")
    assert [r.asDict() for r in spark.table("bronze.changing").collect()] == [{"y": "b", "z": 2.5}]


def test_views_of_a_set_switch_with_its_commit(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))

    def tables(n: int) -> dict:
        return {name: spark.createDataFrame([(n,)], "load_no int") for name in ("one", "two")}

    def shown() -> list[int]:
        return [spark.table(f"gold.{name}").first()[0] for name in ("one", "two")]

    warehouse.publish_set("gold", tables(1))
    failing = tables(2) | {"two": tables(2)["two"].select(F.raise_error(F.lit("stopped")).alias("load_no"))}
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish_set("gold", failing)
    assert shown() == [1, 1]
    # the committed row alone switches both views
    monkeypatch.setattr(warehouse, "_name_view", lambda *_: None)
    warehouse.publish_set("gold", tables(3))
    assert shown() == [3, 3] and warehouse.read_set("gold")["one"].first()[0] == 3


def test_sales_delivery_appends_once(spark, sf_small, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, sf_small, "crm_sales_details")
    lines = spark.read.parquet(table_path(sf_small, "extract_lines"))
    n1 = deliveries.append_sales_delivery(warehouse, raw, lines).count()
    n2 = deliveries.append_sales_delivery(warehouse, raw, lines).count()
    assert n1 == n2 == raw.count() + bronze_from_lines(lines, "crm_sales_details").count()


SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def test_number_followed_by_a_carriage_return_is_rejected(spark):
    lines = lines_df(spark, {"d/source_crm/sales_details.csv": [
        SALES_HEADER, "SO1,P,5,20240101,20240102,20240103,10,1,10", "SO2,P,5\r,20240101,20240102,20240103,10,1,10"]})
    assert [r["sls_ord_num"] for r in bronze_from_lines(lines, "crm_sales_details").collect()] == ["SO1"]
    assert [r["line_no"] for r in rejects_from_lines(lines).collect()] == [3]


def test_sales_deliveries_with_similar_names_after_a_stopped_first_load(spark, tmp_path):
    raw = spark.createDataFrame([("SO0", "P", 5, 20240101, 20240102, 20240103, 10, 1, 10)], BRONZE_DDL["crm_sales_details"])
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    # what a stopped write leaves
    (tmp_path / "wh/silver/crm_sales_details/v0/_part=refreshed/_temporary").mkdir(parents=True)
    lines = lines_df(spark, {f"{day}/source_crm/sales_details.csv": [
        SALES_HEADER, f"{order},P,5,20240101,20240102,20240103,10,1,10"] for day, order in (("day 1", "SO1"), ("day_1", "SO2"))})
    for _ in range(2):
        loaded = deliveries.append_sales_delivery(warehouse, raw, lines)
        assert sorted(r["sls_ord_num"] for r in loaded.collect()) == ["SO0", "SO1", "SO2"]


def _write_parts(spark, df, folder, name, parts):
    """Split a table into several files, as if they arrived one by one."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/_tmp_{name}_{i}")
        src = next(p for p in (folder / f"_tmp_{name}_{i}").iterdir() if p.suffix == ".parquet")
        src.rename(folder / f"{name}_part{i:02d}.parquet")


def test_streams_match_batch_jobs(spark, sf_small, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    sales = read_raw(spark, sf_small, "crm_sales_details")
    customers = read_raw(spark, sf_small, "crm_cust_info")
    _write_parts(spark, sales, source, "crm_sales_details", 3)
    _write_parts(spark, customers, source, "crm_cust_info", 3)
    out = tmp_path / "out"
    warehouse = Warehouse(spark, str(out / "wh"))

    def stream(table):
        return raw_table_stream(spark, str(source), table, f"{table}_part*.parquet", files_per_batch=1)

    streamed = stream_silver_sales(stream("crm_sales_details"), warehouse, str(out / "ck1"))
    batch = silver_crm_sales_details(sales).drop("dwh_create_date")
    assert Counter(tuple(r) for r in streamed.drop("dwh_create_date").collect()) == \
        Counter(tuple(r) for r in batch.collect())

    latest = stream_latest_customers(stream("crm_cust_info"), warehouse, str(out / "ck2"))
    expected = silver_crm_cust_info(customers).drop("dwh_create_date")
    assert Counter(tuple(r) for r in latest.drop("dwh_create_date").collect()) == \
        Counter(tuple(r) for r in expected.collect())

    daily = stream_daily_sales(stream("crm_sales_details"), warehouse, str(out / "ck3"))
    brute = batch.where("sls_order_dt IS NOT NULL").groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"))
    assert Counter(tuple(r) for r in daily.collect()) == Counter(tuple(r) for r in brute.collect())

    # a restart with one more file processes only that file
    extra = spark.createDataFrame([("SO9", "X", 1, 20200101, 0, 0, 5, 1, 5)], BRONZE_DDL["crm_sales_details"])
    _write_parts(spark, extra, source, "crm_sales_details_late", 1)
    (source / "crm_sales_details_late_part00.parquet").rename(source / "crm_sales_details_part99.parquet")
    again = stream_silver_sales(stream("crm_sales_details"), warehouse, str(out / "ck1"))
    assert again.count() == sales.count() + 1
    assert spark.table("silver.crm_sales_details").count() == sales.count() + 1
    late = stream_daily_sales(stream("crm_sales_details"), warehouse, str(out / "ck3")).where("order_date = '2020-01-01'")
    on_day = again.where("sls_order_dt = '2020-01-01'").agg(F.count(F.lit(1)), F.count_distinct("sls_ord_num")).first()
    assert tuple(late.select("order_lines", "orders").first()) == tuple(on_day)


def test_stream_ingest_counts_each_file_once(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    lines_df(spark).coalesce(1).write.parquet(str(source / "batch"))
    part = next(p for p in (source / "batch").iterdir() if p.suffix == ".parquet")
    part.rename(source / "extract_lines.parquet")
    from spokehouse.streaming.sources import file_stream
    out = tmp_path / "out"
    warehouse = Warehouse(spark, str(out))
    first = {r["table_name"]: (r["row_count"], r["rejected_lines"]) for r in stream_ingest_deliveries(
        file_stream(spark, str(source), "extract_lines.parquet"), warehouse, str(out / "ck")).collect()}
    assert first["crm_cust_info"] == (3, 3)
    assert first["crm_sales_details"] == (3, 1)
    # the same file arriving again under another name is skipped by the loaded-files log
    lines_df(spark).coalesce(1).write.parquet(str(source / "again"))
    part = next(p for p in (source / "again").iterdir() if p.suffix == ".parquet")
    part.rename(source / "extract_lines_2.parquet")
    second = {r["table_name"]: (r["row_count"], r["rejected_lines"]) for r in stream_ingest_deliveries(
        file_stream(spark, str(source), "extract_lines*.parquet"), warehouse, str(out / "ck")).collect()}
    assert second == first
    # a new file is appended to the raw tables
    lines_df(spark, {"d2/source_erp/loc_a101.csv": ["cid,cntry", "AW-9,DE", "one field"]}).coalesce(1) \
        .write.parquet(str(source / "new"))
    part = next(p for p in (source / "new").iterdir() if p.suffix == ".parquet")
    part.rename(source / "extract_lines_3.parquet")
    third = {r["table_name"]: (r["row_count"], r["rejected_lines"]) for r in stream_ingest_deliveries(
        file_stream(spark, str(source), "extract_lines*.parquet"), warehouse, str(out / "ck")).collect()}
    rows, rejected = first["erp_loc_a101"]
    assert third == first | {"erp_loc_a101": (rows + 1, rejected + 1)}
    assert spark.table("bronze.erp_loc_a101").count() == rows + 1


def test_quality_results_and_history_are_written(spark, sf_small, tmp_path):
    from spokehouse.jobs import Load
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create_layers()
    summary = {r["check_name"]: r["offending_rows"] for r in
               loads.run_quality_checks(warehouse, Load(spark, sf_small)).collect()}
    assert len(summary) == 18
    for name, count in summary.items():
        assert warehouse.read("quality", name).count() == count
    loads.run_quality_checks(warehouse, Load(spark, sf_small))
    history = spark.read.parquet(str(tmp_path / "wh" / "quality" / "history"))
    assert history.count() == 36 and history.select("run_id").distinct().count() == 2


def test_missing_extract_file_fails_its_table(spark, tmp_path):
    lines = lines_df(spark).where(~F.col("file_name").endswith("loc_a101.csv"))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(TableWriteError):
        loads.load_bronze(warehouse, lines)
    audit = {r["table_name"]: r["status"] for r in warehouse.audit_log().collect()}
    assert audit["erp_loc_a101"] == "failed" and audit["erp_cust_az12"] == "ok"
