"""Column layouts of the landing, fact, wide and KPI tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a case version, in file and message order.
CASE_COLUMNS = [
    "case_no", "create_timestamp", "last_modified_timestamp", "created_employee_key",
    "call_center_id", "status", "category", "sub_category", "communication_mode",
    "country_cd", "product_code",
]

CASE_TYPES = {
    "case_no": T.LongType(), "create_timestamp": T.TimestampType(),
    "last_modified_timestamp": T.TimestampType(), "created_employee_key": T.LongType(),
    "call_center_id": T.StringType(), "status": T.StringType(), "category": T.StringType(),
    "sub_category": T.StringType(), "communication_mode": T.StringType(),
    "country_cd": T.StringType(), "product_code": T.LongType(),
}

# A stored case version is identified by these three columns.
CASE_VERSION_KEY = ["case_no", "status", "last_modified_timestamp"]

# The eight columns of a survey response, in file order.
SURVEY_COLUMNS = ["survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5"]

SURVEY_TYPES = {
    "survey_id": T.StringType(), "case_no": T.LongType(), "survey_timestamp": T.TimestampType(),
    "q1": T.StringType(), "q2": T.StringType(), "q3": T.StringType(), "q4": T.StringType(),
    "q5": T.StringType(),
}

# Answers that take part in choosing the best survey of a case (q4 does not).
SCORED_ANSWERS = ["q1", "q2", "q3", "q5"]

LANDED_CASE_COLUMNS = CASE_COLUMNS + ["row_insertion_dttm", "feed"]
LANDED_SURVEY_COLUMNS = SURVEY_COLUMNS + ["row_insertion_dttm", "feed"]
FACT_CASE_COLUMNS = CASE_COLUMNS + ["row_insertion_dttm"]
FACT_SURVEY_COLUMNS = SURVEY_COLUMNS + ["row_insertion_dttm"]

# Stored fact rows also keep ``landed_at``: the landing time of the row their
# content came from, so period KPIs can read the stored facts directly.
FACT_CASE_SCHEMA = T.StructType([T.StructField(c, CASE_TYPES[c]) for c in CASE_COLUMNS]
                                + [T.StructField("row_insertion_dttm", T.TimestampType()),
                                   T.StructField("landed_at", T.TimestampType())])
FACT_SURVEY_SCHEMA = T.StructType([T.StructField(c, SURVEY_TYPES[c]) for c in SURVEY_COLUMNS]
                                  + [T.StructField("row_insertion_dttm", T.TimestampType()),
                                     T.StructField("landed_at", T.TimestampType())])

# The wide reporting table, in table order; case_create_date is the partition.
WIDE_COLUMNS = [
    "case_no", "create_timestamp", "last_modified_timestamp", "created_employee_key",
    "call_center_id", "status", "case_category", "case_sub_category", "communication_mode",
    "country_cd", "product_code", "product_department", "product_brand", "commodity_desc",
    "sub_commodity_desc", "country_name", "country_alpha_2", "country_alpha_3",
    "category_description", "sub_category_description", "case_priority_key", "case_priority",
    "case_severity", "call_center_vendor", "call_center_location", "call_center_country",
    "first_name", "last_name", "emp_email", "emp_gender", "ldap", "emp_hire_date", "manager_id",
    "survey_id", "q1", "q2", "q3", "q4", "q5", "survey_timestamp", "case_create_date",
]

# Raw topic messages, as a message log or a Kafka source exposes them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CASE_TOPIC = "crm.cases"
SURVEY_TOPIC = "crm.surveys"
