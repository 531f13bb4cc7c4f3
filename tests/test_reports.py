"""Reports that have no exact SQL statement: checked against exact counts."""

import os

from pyspark.sql import functions as F

from caseflow.plans import reports
from caseflow.plans.common import Tables


def test_distinct_case_estimate_within_five_percent(spark, data_root):
    for sf in ("odd", "sf0.01"):
        folder = os.path.join(data_root, sf)
        est = {r["change_date"]: r["distinct_cases"] for r in reports.approx_distinct_cases_by_day(spark, folder).collect()}
        exact = {r["d"]: r["n"] for r in Tables(spark, folder)["case_versions"]
                 .groupBy(F.to_date("last_modified_timestamp").alias("d"))
                 .agg(F.countDistinct("case_no").alias("n")).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
