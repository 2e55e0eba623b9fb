"""Branch-by-branch tests of the cleansing and reporting rules on literal rows
(all values made up for the test)."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.functions import (
    COUNTRY_NAMES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    calendar_months,
    decode,
    match_key,
    parse_yyyymmdd,
    standardize_country,
)
from spokehouse.plans import quality, reports, silver
from spokehouse.schemas import BRONZE_DDL, columns_of

D = date.fromisoformat

# (raw sales, quantity, price) -> (sales, price) after repair
AMOUNT_CASES = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((0, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((60, 2, 25), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((60, 2, -25), (50, 30)),
    ((50, 2, 0), (0, 25)),
    ((51, 2, None), (51, 25)),
    ((None, 2, -25), (50, None)),
    ((None, 2, None), (None, None)),
    ((-7, 2, None), (None, -3)),
    ((50, 0, None), (50, None)),
    ((50, 0, 25), (0, 25)),
    ((50, None, 25), (50, 25)),
]


def sales_rows(spark, triples, dates=(20230228, 20230228, 20230228)):
    rows = [("SO1", "P1", 1, *dates, s, q, p) for s, q, p in triples]
    return spark.createDataFrame(rows, BRONZE_DDL["crm_sales_details"])


def test_date_check_stays_short_enough_to_be_compiled(spark, capsys):
    """Java interprets methods over 8000 bytes, which makes each row many times slower."""
    raw = spark.range(9).select(*[F.col("id").cast(kind).alias(n) for n, kind in columns_of(BRONZE_DDL["crm_sales_details"])])
    quality.check_sales_date_order(silver.silver_crm_sales_details(raw)).explain("codegen")
    sizes = [int(part.split(";")[0]) for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]]
    assert sizes and max(sizes) < 8000


def test_amount_repair(spark):
    raw = sales_rows(spark, [c[0] for c in AMOUNT_CASES])
    out = silver.silver_crm_sales_details(raw).select("sls_sales", "sls_quantity", "sls_price").collect()
    got = [((r[0], r[2]), r[1]) for r in out]
    expected = [(c[1], c[0][1]) for c in AMOUNT_CASES]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("raw,expected", [
    (20230228, D("2023-02-28")), (0, None), (5489, None), (202302281, None), (None, None),
    (20230230, None), (-2023022, None), (20230431, None), (19000101, D("1900-01-01")),
])
def test_integer_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d int")
    assert df.select(parse_yyyymmdd("d")).first()[0] == expected


def test_gender_codes(spark):
    values = [" f", "Female", "", None, "X", "m ", " male "]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    crm = [r[0] for r in df.select(decode("g", CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(decode("g", ERP_GENDER_CODES)).collect()]
    assert crm == ["Female", "n/a", "n/a", "n/a", "n/a", "Male", "n/a"]
    assert erp == ["Female", "Female", "n/a", "n/a", "n/a", "Male", "Male"]


def test_countries(spark):
    values = [" de ", "US", "usa", "  ", None, " France", "Deutschland"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(standardize_country("c")).collect()]
    assert got == ["Germany", "United States", "United States", "n/a", "n/a", "France", "Deutschland"]
    assert set(COUNTRY_NAMES.values()) == {"Germany", "United States"}


def test_key_conforming(spark):
    products = spark.createDataFrame([(1, "AC-HE-HL-U509", "n", 1, "M", None, None)], BRONZE_DDL["crm_prd_info"])
    row = silver.silver_crm_prd_info(products).first()
    assert (row["cat_id"], row["prd_key"]) == ("AC_HE", "HL-U509")
    ids = spark.createDataFrame([(c, None, None) for c in ["NASAW1", "nasAW1", "NASNAS1", "AW1"]],
                                BRONZE_DDL["erp_cust_az12"])
    assert [r["cid"] for r in silver.silver_erp_cust_az12(ids).collect()] == ["AW1", "AW1", "NAS1", "AW1"]
    locs = spark.createDataFrame([("A-W-1", "DE")], BRONZE_DDL["erp_loc_a101"])
    assert silver.silver_erp_loc_a101(locs).first()["cid"] == "AW1"


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("aw1  ",), (" AW1",), ("AW1",)], "k string")
    assert [r[0] for r in df.select(match_key("k")).collect()] == ["AW1", " AW1", "AW1"]


@pytest.mark.parametrize("a,b,months", [
    ("2023-01-31", "2023-02-01", 1), ("2023-01-01", "2023-01-31", 0), ("2022-12-31", "2023-01-01", 1),
    ("2020-05-10", "2019-05-10", -12),
])
def test_calendar_months(spark, a, b, months):
    df = spark.createDataFrame([(D(a), D(b))], "a date, b date")
    assert df.select(calendar_months("a", "b")).first()[0] == months


def test_age_groups(spark):
    ages = [19, 20, 29, 30, 39, 40, 49, 50, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(reports.age_group("age")).collect()]
    assert got == ["Under 20", "20-29", "20-29", "30-39", "30-39", "40-49", "40-49", "50 and above", "50 and above"]


def test_segments(spark):
    df = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9999), (12, None), (None, 9999)], "l int, s bigint")
    got = [r[0] for r in df.select(reports.spending_segment("l", "s", "NEW")).collect()]
    assert got == ["VIP", "Regular", "NEW", "NEW", "NEW"]


def test_product_segments_and_price(spark):
    fact = spark.createDataFrame([
        ("O1", 1, 1, D("2020-01-01"), None, None, 50001, 1, 1),
        ("O2", 2, 1, D("2020-01-01"), None, None, 50000, 1, 1),
        ("O3", 3, 1, D("2020-01-01"), None, None, 10000, 3, 1),
        ("O4", 4, 1, D("2020-01-01"), None, None, 9999, 0, 1),
        ("O5", 5, 1, D("2020-01-01"), None, None, None, 2, 1),
    ], "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
       "due_date date, sales_amount int, quantity int, price int")
    products = spark.createDataFrame([(k, f"p{k}", None, None, 1) for k in range(1, 6)],
                                     "product_key bigint, product_name string, category string, "
                                     "subcategory string, cost int")
    report = {r["product_key"]: r for r in reports.report_products(fact, products, D("2020-06-01")).collect()}
    assert [report[k]["product_segment"] for k in range(1, 6)] == [
        "High-Performer", "MID-Range", "MID-Range", "Low-Performer", "Low-Performer"]
    assert report[3]["avg_selling_price"] == 3333.3
    assert report[4]["avg_selling_price"] is None  # zero quantity is skipped
    assert report[5]["avg_selling_price"] is None


def test_mean_price_that_is_a_tie_rounds_up(spark):
    # unit prices 16 1/3, 26, 90 and 56 2/3: their mean is 47.25
    fact = spark.createDataFrame(
        [(f"O{i}", 1, 1, date(2024, 1, 1), amount, n) for i, (amount, n) in enumerate([(147, 9), (78, 3), (180, 2), (170, 3)])],
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "p", "c", "s", 1)],
                                     "product_key bigint, product_name string, category string, subcategory string, cost int")
    assert reports.report_products(fact, products).first()["avg_selling_price"] == 47.3


def test_duplicate_erp_ids_repeat_customers(spark):
    from spokehouse.plans import gold
    customers = silver.silver_crm_cust_info(spark.createDataFrame(
        [(1, "AW1", "A", "B", "S", "F", D("2020-01-01"))], BRONZE_DDL["crm_cust_info"]))
    demographics = silver.silver_erp_cust_az12(spark.createDataFrame(
        [("AW1", D("1990-01-01"), "F"), ("aw1 ", D("1990-01-01"), "M")], BRONZE_DDL["erp_cust_az12"]))
    locations = silver.silver_erp_loc_a101(spark.createDataFrame([("AW-1", "DE")], BRONZE_DDL["erp_loc_a101"]))
    dim, n = gold.dim_customers(customers, demographics, locations)
    assert n == 2 and sorted(r["customer_key"] for r in dim.collect()) == [1, 2]
    assert quality.check_customer_key_unique(dim).count() == 0
    assert [tuple(r) for r in quality.check_customer_id_unique_gold(dim).collect()] == [(1, 2)]


def test_newest_customer_wins_and_ties_are_stable(spark):
    rows = [
        (7, "AW7", "Undated", "X", "S", "F", None),
        (7, "AW7", "Newest", "X", "S", "F", D("2021-01-01")),
        (7, "AW7", "Alpha", "X", "M", "M", D("2020-01-01")),
        (8, "AW8", "b", "X", "S", "F", D("2020-01-01")),
        (8, "AW8", "a", "X", "S", "F", D("2020-01-01")),
        (8, "AW8", None, "X", "S", "F", D("2020-01-01")),
        (9, "AW9", "only", "X", None, None, None),
    ]
    raw = spark.createDataFrame(rows, BRONZE_DDL["crm_cust_info"])
    for parts in (1, 3):
        got = {r["cst_id"]: r["cst_firstname"] for r in silver.silver_crm_cust_info(raw.repartition(parts)).collect()}
        assert got == {7: "Newest", 8: None, 9: "only"}


def test_checks_fire_on_bad_rows(spark):
    customers = spark.createDataFrame([(1, " AW1", "a", "b", "S", "F", None), (1, "AW1 ", "a", "b", "S", "F", None),
                                       (None, "AW2", "a", "b", "S", "F", None)],
                                      BRONZE_DDL["crm_cust_info"]).withColumn("dwh_create_date", F.lit(None))
    pk = sorted((r["cst_id"] or 0, r["row_count"]) for r in quality.check_customer_pk(customers).collect())
    assert pk == [(0, 1), (1, 2)]
    assert quality.check_customer_key_spaces(customers).count() == 2
    due = spark.createDataFrame([(0,), (-5,), (2023011,), (20500102,), (18991231,), (None,), (20230101,)],
                                "sls_due_dt int")
    assert sorted((r[0] or 0) for r in quality.check_raw_due_dates(due).collect()) == [
        -5, 0, 2023011, 18991231, 20500102]


def test_left_lookup_repeats_and_keeps_rows(spark):
    from collections import Counter

    from spokehouse.operators import broadcast_if_small, left_lookup
    # one hot key with most rows, repeated lookup keys and rows, an unknown key and NULL keys
    left = spark.createDataFrame([(k, i) for i, k in enumerate([7] * 40 + [1, 2, 2, 3, None, None, 9])],
                                 "k bigint, i int")
    lookup = spark.createDataFrame([(7, "seven"), (1, "one"), (2, "two"), (2, "deux"), (3, "three")]
                                   + [(3, "copy")] * 15 + [(None, "none")], "lk bigint, v string")
    expected = left.join(lookup, left["k"] == lookup["lk"], "left").select("k", "i", "v")
    for side in (lookup, broadcast_if_small(lookup), broadcast_if_small(lookup, max_bytes=1)):
        for unique in (False, True):
            got = left_lookup(left, "k", side, "lk", ["v"], unique=unique).select("k", "i", "v")
            assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_rows_are_repeated_in_bounded_steps(spark):
    from spokehouse.operators.lookup import repeat_rows
    df = spark.createDataFrame([("a", 1), ("b", 250_001), ("c", 100_000)], "x string, n bigint")
    got = repeat_rows(df, "n", number="i").groupBy("x").agg(F.count("*"), F.count_distinct("i"), F.max("i"))
    assert sorted(map(tuple, got.collect())) == [("a", 1, 1, 0), ("b", 250_001, 250_001, 250_000),
                                                 ("c", 100_000, 100_000, 99_999)]


def test_validity_end_matches_a_window(spark, sf_odd):
    from collections import Counter

    from spokehouse.operators import add_validity_end
    from spokehouse.plans.silver import PRODUCT_TIEBREAK
    from spokehouse.sources import read_raw
    raw = read_raw(spark, sf_odd, "crm_prd_info")
    # made-up extra versions: many rows under one key and under the NULL key
    extra = spark.createDataFrame([(900 + i, key, "n", i, "M", None, None) for i in range(30)
                                   for key in ("HOT-XX-KEY", None)], BRONZE_DDL["crm_prd_info"]) \
        .withColumn("prd_start_dt", F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, prd_cost % 7)"))
    products = raw.unionByName(extra)
    versions = Window.partitionBy("prd_key").orderBy(*(F.col(c).asc_nulls_first() for c in ("prd_start_dt", *PRODUCT_TIEBREAK)))
    window = products.withColumn("end", F.date_sub(F.lead("prd_start_dt").over(versions).cast("date"), 1))
    numbered = add_validity_end(products, "prd_key", "prd_start_dt", PRODUCT_TIEBREAK, "end")
    assert Counter(map(tuple, numbered.collect())) == Counter(map(tuple, window.collect()))


def test_number_rows_with_many_copies(spark):
    from spokehouse.operators import number_rows
    rows = [(5, "b")] * 50 + [(1, "a"), (9, None), (None, "z"), (5, "a")]
    df = spark.createDataFrame(rows, "x int, y string")
    keyed, n = number_rows(df, [F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first()], "k", num_partitions=4)
    got = sorted((r["k"], r["x"], r["y"]) for r in keyed.collect())
    assert n == len(rows) and [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    expected = [(None, "z"), (1, "a"), (5, "a")] + [(5, "b")] * 50 + [(9, None)]
    assert [(x, y) for _, x, y in got] == expected
