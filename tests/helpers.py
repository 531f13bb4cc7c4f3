"""Small helpers shared by the tests."""

import datetime as dt
import os

import duckdb

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


CASE_SCHEMA = ("case_no long, create_timestamp timestamp, last_modified_timestamp timestamp, "
               "created_employee_key long, call_center_id string, status string, category string, "
               "sub_category string, communication_mode string, country_cd string, product_code long, "
               "row_insertion_dttm timestamp, feed string")
SURVEY_SCHEMA = ("survey_id string, case_no long, survey_timestamp timestamp, q1 string, q2 string, q3 string, "
                 "q4 string, q5 string, row_insertion_dttm timestamp, feed string")


def write_dimensions(spark, folder: str) -> None:
    """Minimal dimensions (made up for the tests)."""
    write_table(spark, folder, "priorities", [("P1", "Urgent", "Critical", "2"), ("P2", "High", "Major", "8")],
                "priority_key string, priority string, severity string, sla string")
    write_table(spark, folder, "categories", [("C1", "S1", "Cat one", "Sub one", "P1"),
                                              ("C1", "S2", "Cat one", "Sub two", "P2"),
                                              ("C2", "S3", "Cat two", "Sub three", "P9")],
                "category_key string, sub_category_key string, category_description string, "
                "sub_category_description string, priority string")
    write_table(spark, folder, "employees", [(1, "Ann", "Lee", "a@x.invalid", "F", "u1", dt.date(2020, 1, 1), None)],
                "emp_key long, first_name string, last_name string, email string, gender string, ldap string, "
                "hire_date date, manager long")
    write_table(spark, folder, "call_centers", [("CC1", "Vendor", "Town", "Land")],
                "call_center_id string, call_center_vendor string, location string, country string")
    write_table(spark, folder, "products", [(10, "Dept", "Brand", "Thing", "Small")],
                "product_id long, department string, brand string, commodity_desc string, sub_commodity_desc string")
    write_table(spark, folder, "countries", [(1, "Landia", "la", "lan")],
                "id long, name string, alpha_2 string, alpha_3 string")


def case_row(case_no, status, lmt, landed, feed="daily", category="C1", sub="S1", employee=1, centre="CC1",
             product=10, country="LA"):
    return (case_no, ts("2024-01-01 00:00:00"), ts(lmt), employee, centre, status, category, sub, "Chat",
            country, product, ts(landed), feed)
