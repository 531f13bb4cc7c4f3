"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is an independent, plain-SQL statement of a job's result over the
source tables registered as views under their own names. The tests run them
in DuckDB and compare with the Spark jobs; they are never used by the jobs.
Timestamps are compared as naive UTC values. Run times default as in the jobs:
the latest landing time of the tables read (dimension loads: today's UTC
midnight).
"""

from __future__ import annotations


def _u(c: str) -> str:
    return f"(CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


CASE_COLS = ("case_no, create_timestamp, last_modified_timestamp, created_employee_key, call_center_id, "
             "status, category, sub_category, communication_mode, country_cd, product_code")
SURVEY_COLS = "survey_id, case_no, survey_timestamp, q1, q2, q3, q4, q5"

# Source views with naive UTC timestamps.
CV = (f"cv AS (SELECT case_no, {_u('create_timestamp')} AS create_timestamp, "
      f"{_u('last_modified_timestamp')} AS last_modified_timestamp, created_employee_key, call_center_id, "
      f"status, category, sub_category, communication_mode, country_cd, product_code, "
      f"{_u('row_insertion_dttm')} AS row_insertion_dttm, feed FROM case_versions)")
SR = (f"sr AS (SELECT survey_id, case_no, {_u('survey_timestamp')} AS survey_timestamp, q1, q2, q3, q4, q5, "
      f"{_u('row_insertion_dttm')} AS row_insertion_dttm, feed FROM survey_responses)")
TM = (f"tm AS (SELECT topic, partition_no, offset_no, {_u('msg_ts')} AS msg_ts, msg_key, value "
      f"FROM topic_messages)")
CASE_ASOF = "runat AS (SELECT max(row_insertion_dttm) AS a FROM cv)"
SURVEY_ASOF = "runat AS (SELECT max(row_insertion_dttm) AS a FROM sr)"
BOTH_ASOF = ("runat AS (SELECT greatest((SELECT max(row_insertion_dttm) FROM cv), "
             "(SELECT max(row_insertion_dttm) FROM sr)) AS a)")
TODAY = "CAST(date_trunc('day', current_timestamp AT TIME ZONE 'UTC') AS TIMESTAMP)"

REF_OK = """(created_employee_key IS NULL OR created_employee_key IN (SELECT emp_key FROM employees))
 AND (call_center_id IS NULL OR call_center_id IN (SELECT call_center_id FROM call_centers))
 AND (category IS NULL OR category IN (SELECT category_key FROM categories))
 AND (product_code IS NULL OR product_code IN (SELECT product_id FROM products))"""

# Versions of rows landed by the run time; content of the earliest-landed row.
FV = f"""fvall AS (SELECT * FROM (SELECT cv.*, row_number() OVER (
   PARTITION BY case_no, status, last_modified_timestamp
   ORDER BY row_insertion_dttm, CASE WHEN feed = 'realtime' THEN 1 ELSE 0 END) AS rn
  FROM cv, runat WHERE row_insertion_dttm <= runat.a) WHERE rn = 1),
fv AS (SELECT {CASE_COLS}, row_insertion_dttm AS t FROM fvall WHERE {REF_OK})"""

def survey_selection(out: str = "fs", src_where: str = "FROM sr, runat WHERE row_insertion_dttm <= runat.a") -> str:
    """Survey selection of the landed rows ``src_where`` picks, as CTE ``out``."""
    return f"""{out}_sl AS (SELECT sr.* {src_where}),
{out}_pf AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY feed, survey_id, case_no
   ORDER BY row_insertion_dttm DESC) AS rn FROM {out}_sl x) WHERE rn = 1),
{out}_ea AS (SELECT p.* FROM {out}_pf p JOIN (SELECT case_no, min(survey_timestamp) AS m FROM {out}_pf
   WHERE survey_timestamp IS NOT NULL GROUP BY case_no) x ON p.case_no = x.case_no AND p.survey_timestamp = x.m),
{out} AS (SELECT e.*, e.row_insertion_dttm AS t FROM {out}_ea e JOIN (SELECT case_no, max(q1) m1, max(q2) m2,
   max(q3) m3, max(q5) m5 FROM {out}_ea GROUP BY case_no) y ON e.case_no = y.case_no AND e.q1 = y.m1
   AND e.q2 = y.m2 AND e.q3 = y.m3 AND e.q5 = y.m5)"""


# Survey selection of rows landed by the run time.
FS = survey_selection()

LOOKUP = """lk AS (SELECT c.category_key, c.sub_category_key, p.priority, p.severity
  FROM categories c JOIN priorities p ON c.priority = p.priority_key)"""


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _band(c: str, a: int, b: int, d: int) -> str:
    n = _num(c)
    return (f"(CASE WHEN {n} BETWEEN 1 AND {a} THEN 'negative' WHEN {n} BETWEEN {a + 1} AND {b} THEN 'neutral' "
            f"WHEN {n} BETWEEN {b + 1} AND {d} THEN 'positive' ELSE '' END)")


BANDS = {
    "band_q1": _band("q1", 4, 7, 10), "band_q2": _band("q2", 5, 8, 10), "band_q3": _band("q3", 4, 7, 10),
    "band_q4": "(CASE WHEN q4 = 'N' THEN 'negative' ELSE 'positive' END)", "band_q5": _band("q5", 5, 8, 10),
}


def _votes(label: str) -> str:
    return "(" + " + ".join(f"(CASE WHEN {b} = '{label}' THEN 1 ELSE 0 END)" for b in BANDS.values()) + ")"


SENTIMENT = (f"(CASE WHEN {_votes('positive')} > {_votes('negative')} AND {_votes('positive')} >= {_votes('neutral')} "
             f"THEN 'positive' WHEN {_votes('negative')} > {_votes('positive')} AND {_votes('negative')} >= "
             f"{_votes('neutral')} THEN 'negative' ELSE 'neutral' END)")


def _packed(expr: str) -> str:
    return f"coalesce(list_sort(list({expr}) FILTER (WHERE {expr} IS NOT NULL)), []::VARCHAR[])"


PERIOD_START = {
    "hour": "date_trunc('second', runat.a) - INTERVAL 1 HOUR",
    "day": "date_trunc('day', runat.a) - INTERVAL 1 DAY",
    "week": "date_trunc('day', runat.a) - INTERVAL 7 DAY",
    "month": "date_trunc('day', runat.a) - INTERVAL 1 MONTH",
}

CURRENT = """cl AS (SELECT cv.* FROM cv, runat WHERE row_insertion_dttm <= runat.a),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT cl.*, row_number() OVER (PARTITION BY case_no
   ORDER BY last_modified_timestamp DESC, row_insertion_dttm DESC,
   CASE WHEN feed = 'realtime' THEN 1 ELSE 0 END DESC) AS rn FROM cl) WHERE rn = 1),
vc AS (SELECT case_no, count(*) AS version_count FROM (SELECT DISTINCT case_no, status, last_modified_timestamp FROM cl)
   GROUP BY case_no)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def case_kpi(period: str) -> str:
    return _with(CV, CASE_ASOF, FV, LOOKUP) + f"""
SELECT (SELECT count(*) FROM fv) AS all_cases,
 (SELECT {_packed("priority || ',' || n")} FROM (SELECT lk.priority, count(*) AS n FROM fv
   JOIN lk ON fv.category = lk.category_key AND fv.sub_category = lk.sub_category_key GROUP BY lk.priority))
   AS priority_wise_case_count,
 (SELECT {_packed("status || ':' || n")} FROM (SELECT status, count(*) AS n FROM fv, runat
   WHERE t > {PERIOD_START[period]} AND t <= runat.a GROUP BY status)) AS case_by_status,
 (SELECT a FROM runat) AS ts"""


def survey_kpi(period: str) -> str:
    return _with(SR, SURVEY_ASOF, FS) + f"""
SELECT (SELECT count(*) FROM fs) AS total_survey,
 (SELECT {_packed("sentiment || ':' || n")} FROM (SELECT {SENTIMENT} AS sentiment, count(*) AS n FROM fs, runat
   WHERE t > {PERIOD_START[period]} AND t <= runat.a GROUP BY 1)) AS survey_resp_type_count,
 (SELECT a FROM runat) AS ts"""


def _unique_key(table: str, key: str) -> str:
    return f"{key} IS NOT NULL AND {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) = 1)"


def dimension_load(table: str, key: str, extra: str = "") -> str:
    cond = _unique_key(table, key) + (f" AND {extra}" if extra else "")
    return f"SELECT *, {TODAY} AS row_insertion_dttm FROM {table} WHERE {cond}"


WIDE_COLS = """v.case_no, v.create_timestamp, v.last_modified_timestamp, v.created_employee_key, v.call_center_id,
 v.status, v.category AS case_category, v.sub_category AS case_sub_category, v.communication_mode, v.country_cd,
 v.product_code,
 pr.department AS product_department, pr.brand AS product_brand, pr.commodity_desc, pr.sub_commodity_desc,
 co.name AS country_name, co.alpha_2 AS country_alpha_2, co.alpha_3 AS country_alpha_3,
 ca.category_description, ca.sub_category_description, ca.priority AS case_priority_key,
 pi.priority AS case_priority, pi.severity AS case_severity, cc.call_center_vendor,
 cc.location AS call_center_location, cc.country AS call_center_country, em.first_name, em.last_name,
 em.email AS emp_email, em.gender AS emp_gender, em.ldap, em.hire_date AS emp_hire_date, em.manager AS manager_id,
 coalesce(s.survey_id, 'na') AS survey_id, coalesce(s.q1, 'na') AS q1, coalesce(s.q2, 'na') AS q2,
 coalesce(s.q3, 'na') AS q3, coalesce(s.q4, 'na') AS q4, coalesce(s.q5, 'na') AS q5,
 coalesce(strftime(s.survey_timestamp, '%Y-%m-%d %H:%M:%S'), 'na') AS survey_timestamp,
 CAST(v.create_timestamp AS DATE) AS case_create_date"""


def wide_from(versions: str, surveys: str, extra_on: str = "") -> str:
    return f"""FROM {versions} v
 JOIN products pr ON v.product_code = pr.product_id
 JOIN categories ca ON v.category = ca.category_key AND v.sub_category = ca.sub_category_key
 JOIN priorities pi ON ca.priority = pi.priority_key
 JOIN call_centers cc ON v.call_center_id = cc.call_center_id
 JOIN employees em ON v.created_employee_key = em.emp_key
 LEFT JOIN countries co ON lower(v.country_cd) = co.alpha_2
 LEFT JOIN {surveys} s ON v.case_no = s.case_no {extra_on}"""


def _wide_select(cols: str, versions: str = "fv", surveys: str = "fs", extra_on: str = "") -> str:
    return f"SELECT {cols} {wide_from(versions, surveys, extra_on)}"


WIDE_CHECK = ("v.case_no, v.status, v.last_modified_timestamp, coalesce(s.survey_id, 'na') AS survey_id, "
              "pi.priority AS case_priority, co.name AS country_name, CAST(v.create_timestamp AS DATE) AS case_create_date")

# Daily schedule: first run the midnight after the first landing day; last run the
# first midnight at or after the last landing.
SCHEDULE = """sched AS (SELECT date_trunc('day', min(row_insertion_dttm)) + INTERVAL 1 DAY AS first_run,
   CASE WHEN date_trunc('day', max(row_insertion_dttm)) = max(row_insertion_dttm) THEN max(row_insertion_dttm)
        ELSE date_trunc('day', max(row_insertion_dttm)) + INTERVAL 1 DAY END AS last_run FROM {src})"""


def _run(col: str) -> str:
    nxt = (f"(CASE WHEN date_trunc('day', {col}) = {col} THEN {col} "
           f"ELSE date_trunc('day', {col}) + INTERVAL 1 DAY END)")
    return f"greatest({nxt}, sched.first_run)"


REPLAY_CASES = f"""ct AS (SELECT cv.*, {_run('row_insertion_dttm')} AS run FROM cv, sched
   WHERE {_run('row_insertion_dttm')} <= sched.last_run),
cr AS (SELECT * FROM (SELECT ct.*, row_number() OVER (PARTITION BY case_no, status, last_modified_timestamp, run
   ORDER BY row_insertion_dttm, CASE WHEN feed = 'realtime' THEN 1 ELSE 0 END) AS rn FROM ct) WHERE rn = 1 AND {REF_OK}),
rfc AS (SELECT {CASE_COLS}, run AS row_insertion_dttm FROM (SELECT cr.*, row_number() OVER (
   PARTITION BY case_no, status, last_modified_timestamp ORDER BY run) AS rk FROM cr) WHERE rk = 1)"""

REPLAY_SURVEYS = f"""st AS (SELECT sr.*, {_run('row_insertion_dttm')} AS run FROM sr, sched
   WHERE {_run('row_insertion_dttm')} <= sched.last_run),
spf AS (SELECT * EXCLUDE (rn) FROM (SELECT st.*, row_number() OVER (PARTITION BY run, feed, survey_id, case_no
   ORDER BY row_insertion_dttm DESC) AS rn FROM st) WHERE rn = 1),
sea AS (SELECT spf.* FROM spf JOIN (SELECT run, case_no, min(survey_timestamp) AS m FROM spf
   WHERE survey_timestamp IS NOT NULL GROUP BY run, case_no) x
   ON spf.run = x.run AND spf.case_no = x.case_no AND spf.survey_timestamp = x.m),
sbe AS (SELECT sea.* FROM sea JOIN (SELECT run, case_no, max(q1) m1, max(q2) m2, max(q3) m3, max(q5) m5
   FROM sea GROUP BY run, case_no) y ON sea.run = y.run AND sea.case_no = y.case_no AND sea.q1 = y.m1
   AND sea.q2 = y.m2 AND sea.q3 = y.m3 AND sea.q5 = y.m5),
rfs AS (SELECT sbe.survey_id, sbe.case_no, sbe.survey_timestamp, sbe.q1, sbe.q2, sbe.q3, sbe.q4, sbe.q5,
   sbe.run AS row_insertion_dttm FROM sbe JOIN (SELECT case_no, min(run) AS r FROM sbe
   GROUP BY case_no) z ON sbe.case_no = z.case_no AND sbe.run = z.r)"""


def _lines(prefix: str) -> str:
    return f"""ln AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM daily_lines
   WHERE starts_with(file_name, '{prefix}') AND line_no <> 1),
lf AS (SELECT file_name, line_no, line, list_transform(string_split(body, chr(9)),
   lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\\1'), '')) AS f FROM ln WHERE body <> '')"""


def _ts(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


CASE_REASON = (f"(CASE WHEN len(f) <> 11 THEN 'expected 11 fields' WHEN {_num('f[1]')} IS NULL "
               f"THEN 'case_no is not an integer' WHEN {_ts('f[3]')} IS NULL "
               f"THEN 'last_modified_timestamp is not a valid time' END)")
SURVEY_REASON = (f"(CASE WHEN len(f) <> 8 THEN 'expected 8 fields' WHEN f[1] IS NULL THEN 'survey_id is empty' "
                 f"WHEN {_num('f[2]')} IS NULL THEN 'case_no is not an integer' END)")

CASE_MESSAGE_KEYS = ("['case_no','created_employee_key','call_center_id','status','category','sub_category',"
                     "'communication_mode','country_cd','product_code','last_modified_timestamp','create_timestamp']")
SURVEY_MESSAGE_KEYS = "['survey_id','case_no','survey_timestamp','Q1','Q2','Q3','Q4','Q5']"


def _objects(topic: str) -> str:
    return f"""mv AS (SELECT topic, partition_no, offset_no, value,
   CASE WHEN regexp_matches(value, '^\\s*\\{{') THEN '[' || value || ']' ELSE value END AS w FROM tm
   WHERE topic = '{topic}' AND value IS NOT NULL),
mo AS (SELECT topic, partition_no, offset_no, unnest(CAST(json_extract(w, '$[*]') AS VARCHAR[])) AS obj FROM mv
   WHERE json_valid(value) AND coalesce(CASE WHEN json_valid(w) THEN json_type(w) END, '') = 'ARRAY'),
mk AS (SELECT *, json_keys(obj) AS ks FROM mo WHERE obj IS NOT NULL AND json_type(obj) <> 'NULL')"""


def _jx(k: str) -> str:
    return f"json_extract_string(obj, '$.\"{k}\"')"


def case_message_rows() -> str:
    return f"""SELECT topic, partition_no, offset_no, {_num(_jx('case_no'))} AS case_no,
 {_ts(_jx('create_timestamp'))} AS create_timestamp, {_ts(_jx('last_modified_timestamp'))} AS last_modified_timestamp,
 {_num(_jx('created_employee_key'))} AS created_employee_key, {_jx('call_center_id')} AS call_center_id,
 {_jx('status')} AS status, {_jx('category')} AS category, {_jx('sub_category')} AS sub_category,
 {_jx('communication_mode')} AS communication_mode, {_jx('country_cd')} AS country_cd,
 {_num(_jx('product_code'))} AS product_code FROM mk
 WHERE json_type(obj) = 'OBJECT' AND list_has_all(ks, {CASE_MESSAGE_KEYS})
   AND {_num(_jx('case_no'))} IS NOT NULL AND {_ts(_jx('last_modified_timestamp'))} IS NOT NULL"""


def survey_message_rows() -> str:
    return f"""SELECT topic, partition_no, offset_no, {_jx('survey_id')} AS survey_id,
 {_num(_jx('case_no'))} AS case_no, {_ts(_jx('survey_timestamp'))} AS survey_timestamp,
 {_jx('Q1')} AS q1, {_jx('Q2')} AS q2, {_jx('Q3')} AS q3, {_jx('Q4')} AS q4, {_jx('Q5')} AS q5 FROM mk
 WHERE json_type(obj) = 'OBJECT' AND list_has_all(ks, {SURVEY_MESSAGE_KEYS})
   AND {_jx('survey_id')} IS NOT NULL AND {_num(_jx('case_no'))} IS NOT NULL"""


def _backfill() -> str:
    sched = ("bs AS (SELECT date_trunc('day', min(row_insertion_dttm)) + INTERVAL 1 DAY AS first_run, "
             "date_trunc('month', max(row_insertion_dttm)) + INTERVAL 1 MONTH AS last_run FROM cv)")
    allv = f"""av AS (SELECT {CASE_COLS}, row_insertion_dttm AS t FROM (SELECT cv.*, row_number() OVER (
   PARTITION BY case_no, status, last_modified_timestamp ORDER BY row_insertion_dttm,
   CASE WHEN feed = 'realtime' THEN 1 ELSE 0 END) AS rn FROM cv) WHERE rn = 1 AND {REF_OK})"""
    runs = "runs AS (SELECT unnest(generate_series(first_run, last_run, INTERVAL 1 DAY)) AS ts FROM bs)"
    return _with(CV, sched, allv, LOOKUP, runs) + f"""
SELECT (SELECT count(*) FROM av WHERE av.t <= runs.ts) AS all_cases,
 (SELECT {_packed("priority || ',' || n")} FROM (SELECT lk.priority, count(*) AS n FROM av
   JOIN lk ON av.category = lk.category_key AND av.sub_category = lk.sub_category_key
   WHERE av.t <= runs.ts GROUP BY lk.priority)) AS priority_wise_case_count,
 (SELECT {_packed("status || ':' || n")} FROM (SELECT status, count(*) AS n FROM av
   WHERE av.t > runs.ts - INTERVAL 1 DAY AND av.t <= runs.ts GROUP BY status)) AS case_by_status,
 runs.ts AS ts FROM runs"""


def _middle(src: str, where: str = "") -> str:
    return (f"mid AS (SELECT date_trunc('day', make_timestamp((epoch_us(min(row_insertion_dttm)) + "
            f"epoch_us(max(row_insertion_dttm))) // 2)) AS m FROM {src} {where})")


QUERIES: dict[str, str] = {
    "case_current_state": _with(CV, CASE_ASOF, CURRENT) + f"SELECT cur.{CASE_COLS.replace(', ', ', cur.')}, "
    "vc.version_count FROM cur JOIN vc ON cur.case_no = vc.case_no",
    "open_backlog_by_priority": _with(CV, CASE_ASOF, CURRENT) + """SELECT p.priority, count(*) AS open_cases FROM cur
 LEFT JOIN categories c ON cur.category = c.category_key AND cur.sub_category = c.sub_category_key
 LEFT JOIN priorities p ON c.priority = p.priority_key WHERE lower(trim(cur.status)) = 'open' GROUP BY p.priority""",
    "status_counts_by_hour": _with(CV, CASE_ASOF, FV) + "SELECT date_trunc('hour', t) AS hour_start, status, "
    "count(*) AS case_count FROM fv GROUP BY ALL",
    "survey_response_rate_by_call_center": _with(CV, SR, BOTH_ASOF, CURRENT, FS) + """SELECT cur.call_center_id,
 count(*) AS cases, count(s.case_no) AS surveyed, CAST(count(s.case_no) AS DOUBLE) / count(*) AS response_rate
 FROM cur LEFT JOIN (SELECT DISTINCT case_no FROM fs) s ON cur.case_no = s.case_no GROUP BY cur.call_center_id""",
    "late_landing_report": _with(CV) + """SELECT feed, CAST(row_insertion_dttm AS DATE) AS landing_date,
 count(*) AS row_count, count(*) FILTER (WHERE lag > 172800) AS late_count, max(lag) AS max_lag_seconds
 FROM (SELECT feed, row_insertion_dttm, CAST(floor((epoch_us(row_insertion_dttm) - epoch_us(last_modified_timestamp))
 / 1000000.0) AS BIGINT) AS lag FROM cv) GROUP BY ALL""",
    "repeated_messages": _with(TM) + """SELECT topic, value, count(*) AS copies,
 count(DISTINCT CAST(partition_no AS VARCHAR) || ':' || CAST(offset_no AS VARCHAR)) AS offsets,
 min(msg_ts) AS first_msg_ts FROM tm WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1""",
    "load_priorities": dimension_load("priorities", "priority_key"),
    "load_categories": f"""SELECT *, {TODAY} AS row_insertion_dttm FROM categories c
 WHERE category_key IS NOT NULL AND sub_category_key IS NOT NULL
 AND (category_key, sub_category_key) IN (SELECT (category_key, sub_category_key) FROM categories
   GROUP BY category_key, sub_category_key HAVING count(*) = 1)
 AND (priority IS NULL OR priority IN (SELECT priority_key FROM priorities))""",
    "load_questions": dimension_load("questions", "question_id"),
    "load_calendar": dimension_load("calendar_days", "calendar_date"),
    "load_countries": dimension_load("countries", "id", "(alpha_2 IS NULL OR alpha_2 IN (SELECT alpha_2 FROM "
                                     "countries WHERE alpha_2 IS NOT NULL GROUP BY alpha_2 HAVING count(*) = 1))"),
    "load_call_centers": dimension_load("call_centers", "call_center_id"),
    "load_employees": dimension_load("employees", "emp_key",
                                     "(hire_date IS NULL OR hire_date IN (SELECT calendar_date FROM calendar_days))"),
    "load_products": dimension_load("products", "product_id"),
    "category_priority_orphans": """SELECT category_key, sub_category_key, priority FROM categories
 WHERE priority IS NOT NULL AND priority NOT IN (SELECT priority_key FROM priorities WHERE priority_key IS NOT NULL)""",
    "employee_calendar_orphans": """SELECT emp_key, hire_date FROM employees WHERE hire_date IS NOT NULL
 AND hire_date NOT IN (SELECT calendar_date FROM calendar_days WHERE calendar_date IS NOT NULL)""",
    "landing_latest_cases": _with(CV) + """SELECT * EXCLUDE (rn) FROM (SELECT cv.*, row_number() OVER (
 PARTITION BY feed, case_no, last_modified_timestamp ORDER BY row_insertion_dttm DESC) AS rn FROM cv) WHERE rn = 1""",
    "landing_latest_surveys": _with(SR) + """SELECT * EXCLUDE (rn) FROM (SELECT sr.*, row_number() OVER (
 PARTITION BY feed, survey_id, case_no ORDER BY row_insertion_dttm DESC) AS rn FROM sr) WHERE rn = 1""",
    "load_fact_case": _with(CV, CASE_ASOF, FV) + f"SELECT {CASE_COLS}, runat.a AS row_insertion_dttm FROM fv, runat",
    "fact_case_duplicate_keys": _with(CV) + """SELECT case_no, status, last_modified_timestamp, count(*) AS row_count,
 count(DISTINCT feed) AS feed_count FROM cv GROUP BY case_no, status, last_modified_timestamp HAVING count(*) > 1""",
    "fact_case_orphans": _with(CV) + """SELECT * FROM (SELECT case_no, last_modified_timestamp, feed,
 (created_employee_key IS NOT NULL AND created_employee_key NOT IN (SELECT emp_key FROM employees WHERE emp_key IS NOT NULL)) AS bad_employee,
 (call_center_id IS NOT NULL AND call_center_id NOT IN (SELECT call_center_id FROM call_centers WHERE call_center_id IS NOT NULL)) AS bad_call_center,
 (category IS NOT NULL AND category NOT IN (SELECT category_key FROM categories WHERE category_key IS NOT NULL)) AS bad_category,
 (product_code IS NOT NULL AND product_code NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS bad_product
 FROM cv) WHERE bad_employee OR bad_call_center OR bad_category OR bad_product""",
    "landing_high_water_marks": _with(CV, SR, BOTH_ASOF) + """SELECT 'case' AS source, feed,
 CAST(max(row_insertion_dttm) AS DATE) AS last_modified_date, max(row_insertion_dttm) AS last_modified_ts
 FROM cv, runat WHERE row_insertion_dttm <= runat.a GROUP BY feed
 UNION ALL SELECT 'survey', feed, CAST(max(row_insertion_dttm) AS DATE), max(row_insertion_dttm)
 FROM sr, runat WHERE row_insertion_dttm <= runat.a GROUP BY feed""",
    "case_delta_since_mark": _with(CV, CASE_ASOF, _middle("cv", "WHERE feed = 'daily'")) + """SELECT cv.* FROM cv,
 runat, mid WHERE feed = 'daily' AND row_insertion_dttm > mid.m AND row_insertion_dttm <= runat.a""",
    "load_fact_survey": _with(SR, SURVEY_ASOF, FS) + f"SELECT {SURVEY_COLS}, runat.a AS row_insertion_dttm FROM fs, runat",
    "case_priority_lookup": _with(LOOKUP) + "SELECT * FROM lk",
    "earliest_surveys": _with(SR) + """SELECT sr.* FROM sr JOIN (SELECT case_no, min(survey_timestamp) AS m FROM sr
 WHERE survey_timestamp IS NOT NULL GROUP BY case_no) x ON sr.case_no = x.case_no AND sr.survey_timestamp = x.m""",
    "best_surveys": _with(SR) + """SELECT sr.* FROM sr JOIN (SELECT case_no, max(q1) m1, max(q2) m2, max(q3) m3,
 max(q5) m5 FROM sr GROUP BY case_no) y ON sr.case_no = y.case_no AND sr.q1 = y.m1 AND sr.q2 = y.m2
 AND sr.q3 = y.m3 AND sr.q5 = y.m5""",
    "best_surveys_numeric": _with(SR) + f"""SELECT sr.* EXCLUDE (n1, n2, n3, n5) FROM (SELECT sr.*, {_num('q1')} AS n1,
 {_num('q2')} AS n2, {_num('q3')} AS n3, {_num('q5')} AS n5 FROM sr) sr JOIN (SELECT case_no, max({_num('q1')}) m1,
 max({_num('q2')}) m2, max({_num('q3')}) m3, max({_num('q5')}) m5 FROM sr GROUP BY case_no) y
 ON sr.case_no = y.case_no AND sr.n1 = y.m1 AND sr.n2 = y.m2 AND sr.n3 = y.m3 AND sr.n5 = y.m5""",
    "survey_answer_bands": _with(SR) + "SELECT survey_id, case_no, " + ", ".join(
        f"{v} AS {k}" for k, v in BANDS.items()) + " FROM sr",
    "survey_sentiment": _with(SR) + f"SELECT survey_id, case_no, {SENTIMENT} AS sentiment FROM sr",
    "surveys_by_sentiment": _with(SR, SURVEY_ASOF, FS) + f"SELECT {SENTIMENT} AS sentiment, count(*) AS "
    "response_count FROM fs GROUP BY 1",
    "total_surveys": _with(SR, SURVEY_ASOF, FS) + "SELECT count(*) AS total_survey FROM fs",
    "sentiment_by_call_center": _with(CV, SR, BOTH_ASOF, CURRENT, FS) + f"""SELECT cur.call_center_id,
 {SENTIMENT} AS sentiment, count(*) AS response_count FROM fs LEFT JOIN cur ON fs.case_no = cur.case_no GROUP BY 1, 2""",
    "total_cases": _with(CV, CASE_ASOF, FV) + "SELECT count(*) AS all_cases FROM fv",
    "cases_by_priority": _with(CV, CASE_ASOF, FV, LOOKUP) + """SELECT lk.priority, count(*) AS total_cases FROM fv
 JOIN lk ON fv.category = lk.category_key AND fv.sub_category = lk.sub_category_key GROUP BY lk.priority""",
    "cases_by_status": _with(CV, CASE_ASOF, FV) + f"""SELECT status, count(*) AS case_count FROM fv, runat
 WHERE t > {PERIOD_START['week']} AND t <= runat.a GROUP BY status""",
    "cases_by_severity": _with(CV, CASE_ASOF, FV, LOOKUP) + """SELECT lk.priority, lk.severity, count(*) AS total_cases
 FROM fv JOIN lk ON fv.category = lk.category_key AND fv.sub_category = lk.sub_category_key GROUP BY 1, 2""",
    "parse_case_messages": _with(TM, _objects("crm.cases")) + case_message_rows(),
    "parse_survey_messages": _with(TM, _objects("crm.surveys")) + survey_message_rows(),
}

for _p in ("hour", "day", "week", "month"):
    QUERIES[f"case_kpi_{_p}"] = case_kpi(_p)
    QUERIES[f"survey_kpi_{_p}"] = survey_kpi(_p)
QUERIES["fact_case_rerun"] = QUERIES["load_fact_case"]
QUERIES["fact_survey_rerun"] = QUERIES["load_fact_survey"]

_CASE_FILE_ROWS = f"""SELECT {_num('f[1]')} AS case_no, {_ts('f[2]')} AS create_timestamp,
 {_ts('f[3]')} AS last_modified_timestamp, {_num('f[4]')} AS created_employee_key, f[5] AS call_center_id,
 f[6] AS status, f[7] AS category, f[8] AS sub_category, f[9] AS communication_mode, f[10] AS country_cd,
 {_num('f[11]')} AS product_code, file_name, line_no FROM lf WHERE {CASE_REASON} IS NULL"""
QUERIES["land_case_files"] = _with(_lines("cases/"), f"acc AS ({_CASE_FILE_ROWS})") + f"""SELECT {CASE_COLS},
 {TODAY} AS row_insertion_dttm FROM (SELECT acc.*, row_number() OVER (PARTITION BY case_no, last_modified_timestamp
 ORDER BY file_name DESC, line_no DESC) AS rn FROM acc) WHERE rn = 1"""
_SURVEY_FILE_ROWS = f"""SELECT f[1] AS survey_id, {_num('f[2]')} AS case_no, {_ts('f[3]')} AS survey_timestamp,
 CAST({_num('f[4]')} AS VARCHAR) AS q1, f[5] AS q2, f[6] AS q3, f[7] AS q4, f[8] AS q5, file_name, line_no
 FROM lf WHERE {SURVEY_REASON} IS NULL"""
QUERIES["land_survey_files"] = _with(_lines("surveys/"), f"acc AS ({_SURVEY_FILE_ROWS})") + f"""SELECT {SURVEY_COLS},
 {TODAY} AS row_insertion_dttm FROM (SELECT acc.*, row_number() OVER (PARTITION BY survey_id, case_no
 ORDER BY file_name DESC, line_no DESC) AS rn FROM acc) WHERE rn = 1"""
QUERIES["daily_file_rejects"] = (
    "SELECT * FROM (" + _with(_lines("cases/")) + f"SELECT file_name, line_no, line, {CASE_REASON} AS reason FROM lf) "
    "WHERE reason IS NOT NULL UNION ALL SELECT * FROM (" + _with(_lines("surveys/"))
    + f"SELECT file_name, line_no, line, {SURVEY_REASON} AS reason FROM lf) WHERE reason IS NOT NULL")


def _rejects(topic: str, keys: str, bad: str) -> str:
    return f"""SELECT topic, partition_no, offset_no, value, rejected_objects FROM (
 SELECT mv.topic, mv.partition_no, mv.offset_no, mv.value,
  CASE WHEN coalesce(CASE WHEN json_valid(mv.w) THEN json_type(mv.w) END, '') <> 'ARRAY' THEN 0
       ELSE (SELECT count(*) FROM (SELECT unnest(CAST(json_extract(CASE WHEN json_valid(mv.w) THEN mv.w ELSE '[]' END, '$[*]')
             AS VARCHAR[])) AS obj) o
             WHERE obj IS NOT NULL AND json_type(obj) <> 'NULL'
               AND (json_type(obj) <> 'OBJECT' OR NOT list_has_all(json_keys(obj), {keys}) OR {bad})) END
  AS rejected_objects,
  coalesce(CASE WHEN json_valid(mv.w) THEN json_type(mv.w) END, '') <> 'ARRAY' AS invalid FROM mv) WHERE invalid OR rejected_objects > 0"""


def _mv(topic: str) -> str:
    return (f"SELECT topic, partition_no, offset_no, value, CASE WHEN regexp_matches(value, '^\\s*\\{{') "
            f"THEN '[' || value || ']' ELSE value END AS w FROM tm WHERE topic = '{topic}' AND value IS NOT NULL")


QUERIES["message_rejects"] = (
    "SELECT * FROM (" + _with(TM, f"mv AS ({_mv('crm.cases')})") + _rejects(
        "crm.cases", CASE_MESSAGE_KEYS,
        f"({_num(_jx('case_no'))} IS NULL OR {_ts(_jx('last_modified_timestamp'))} IS NULL)") + ") UNION ALL "
    "SELECT * FROM (" + _with(TM, f"mv AS ({_mv('crm.surveys')})") + _rejects(
        "crm.surveys", SURVEY_MESSAGE_KEYS, f"({_jx('survey_id')} IS NULL OR {_num(_jx('case_no'))} IS NULL)") + ")")

QUERIES["new_surveys"] = _with(
    SR, _middle("sr"), survey_selection("fs", "FROM sr, mid WHERE row_insertion_dttm <= mid.m"),
    survey_selection("fs2", "FROM sr, mid WHERE row_insertion_dttm > mid.m")) + f"""SELECT {SURVEY_COLS} FROM fs2
 WHERE case_no NOT IN (SELECT case_no FROM fs WHERE case_no IS NOT NULL)"""

QUERIES["batch_kpi_entry"] = _with(CV, SR, BOTH_ASOF, FV, FS, LOOKUP) + f"""
SELECT 'day' AS period, (SELECT count(*) FROM fv) AS all_cases,
 (SELECT {_packed("priority || ',' || n")} FROM (SELECT lk.priority, count(*) AS n FROM fv
   JOIN lk ON fv.category = lk.category_key AND fv.sub_category = lk.sub_category_key GROUP BY lk.priority))
   AS priority_wise_case_count,
 (SELECT {_packed("status || ':' || n")} FROM (SELECT status, count(*) AS n FROM fv, runat
   WHERE t > {PERIOD_START['day']} AND t <= runat.a GROUP BY status)) AS case_by_status,
 (SELECT count(*) FROM fs) AS total_survey,
 (SELECT {_packed("sentiment || ':' || n")} FROM (SELECT {SENTIMENT} AS sentiment, count(*) AS n FROM fs, runat
   WHERE t > {PERIOD_START['day']} AND t <= runat.a GROUP BY 1)) AS survey_resp_type_count,
 (SELECT a FROM runat) AS ts"""


def _keyed(table: str, written: str, visible_keys: str) -> str:
    return f"SELECT '{table}' AS table, ({written}) AS rows_written, (SELECT count(*) FROM ({visible_keys})) AS rows_visible"


_CASE_MSG_KEYS = "(" + _with(TM, _objects("crm.cases")) + "SELECT case_no, last_modified_timestamp FROM (" \
    + case_message_rows() + "))"
_SURVEY_MSG_KEYS = "(" + _with(TM, _objects("crm.surveys")) + "SELECT survey_id, case_no FROM (" \
    + survey_message_rows() + "))"

QUERIES["kpi_rows_to_keyed_store"] = _with(CV, SR) + " UNION ALL ".join([
    _keyed("case_daily", "SELECT count(*) FROM cv WHERE feed = 'daily'",
           "SELECT DISTINCT case_no, last_modified_timestamp FROM cv WHERE feed = 'daily'"),
    _keyed("case_realtime", f"SELECT (SELECT count(*) FROM cv WHERE feed = 'realtime') + (SELECT count(*) FROM {_CASE_MSG_KEYS})",
           "SELECT case_no, last_modified_timestamp FROM cv WHERE feed = 'realtime' UNION "
           f"SELECT case_no, last_modified_timestamp FROM {_CASE_MSG_KEYS}"),
    _keyed("survey_daily", "SELECT count(*) FROM sr WHERE feed = 'daily'",
           "SELECT DISTINCT survey_id, case_no FROM sr WHERE feed = 'daily'"),
    _keyed("survey_realtime", f"SELECT (SELECT count(*) FROM sr WHERE feed = 'realtime') + (SELECT count(*) FROM {_SURVEY_MSG_KEYS})",
           "SELECT survey_id, case_no FROM sr WHERE feed = 'realtime' UNION "
           f"SELECT survey_id, case_no FROM {_SURVEY_MSG_KEYS}"),
    "SELECT 'case_kpi_day', 1, 1",
    "SELECT 'survey_kpi_day', 1, 1",
])

QUERIES["compact_landing_tables"] = _with(CV, SR) + " UNION ALL ".join(
    f"""SELECT '{source}' AS source, feed, CAST(row_insertion_dttm AS DATE) AS landing_date, count(*) AS rows_before,
 count(*) FILTER (WHERE rn = 1) AS rows_after FROM (SELECT *, row_number() OVER (PARTITION BY feed, {key}
   ORDER BY row_insertion_dttm DESC) AS rn FROM {table}) GROUP BY ALL"""
    for source, table, key in (("case", "cv", "case_no, last_modified_timestamp"), ("survey", "sr", "survey_id, case_no")))

QUERIES["sla_breaches_by_call_center"] = _with(CV, CASE_ASOF, CURRENT, """ct AS (SELECT case_no,
 min(create_timestamp) AS started, min(last_modified_timestamp) FILTER (WHERE lower(trim(status)) = 'closed') AS resolved
 FROM cl GROUP BY case_no)""") + f"""SELECT call_center_id, priority_key, count(*) AS total_cases,
 count(resolved) AS resolved_cases, count(*) FILTER (WHERE epoch_us(coalesce(resolved, runat.a)) - epoch_us(started)
   > {_num('sla')} * 3600000000) AS breached_cases,
 avg((epoch_us(resolved) - epoch_us(started)) / 3600000000.0) AS avg_resolution_hours
 FROM runat, cur JOIN ct ON cur.case_no = ct.case_no AND started IS NOT NULL
 JOIN categories c ON cur.category = c.category_key AND cur.sub_category = c.sub_category_key
 JOIN priorities p ON c.priority = p.priority_key GROUP BY ALL"""


def _in_range(label: str) -> str:
    r = f"{label}_response_range"
    return (f"(CASE WHEN contains({r}, '-') THEN {_num('answer')} BETWEEN CAST(split_part({r}, '-', 1) AS BIGINT) "
            f"AND CAST(split_part({r}, '-', 2) AS BIGINT) ELSE trim(answer) = {r} END)")


QUERIES["question_scorecard_by_department"] = _with(CV, SR, BOTH_ASOF, CURRENT, FS, "an AS (" + " UNION ALL ".join(
    f"SELECT case_no, 'Q{i}' AS question_id, q{i} AS answer FROM fs" for i in range(1, 6)) + ")", f"""bd AS (
 SELECT department, question_id, CASE WHEN {_in_range('negative')} THEN 'negative' WHEN {_in_range('neutral')}
  THEN 'neutral' WHEN {_in_range('positive')} THEN 'positive' ELSE 'unbanded' END AS band
 FROM an JOIN questions USING (question_id) LEFT JOIN cur ON an.case_no = cur.case_no
 LEFT JOIN products ON product_id = product_code)""") + "SELECT department, question_id, " + ", ".join(
    f"count(*) FILTER (WHERE band = '{b}') AS {b}_count" for b in ("negative", "neutral", "positive", "unbanded")) \
    + " FROM bd GROUP BY ALL"

QUERIES["survey_sentiment_by_manager"] = "WITH RECURSIVE " + _with(CV, SR, BOTH_ASOF, CURRENT, FS, f"""team AS (
 SELECT emp_key, manager FROM employees WHERE manager IS NOT NULL UNION
 SELECT team.emp_key, e.manager FROM team JOIN employees e ON team.manager = e.emp_key WHERE e.manager IS NOT NULL),
es AS (SELECT created_employee_key AS emp_key, {SENTIMENT} AS sentiment FROM fs JOIN cur ON fs.case_no = cur.case_no)
""").removeprefix("WITH ") + """SELECT team.manager AS emp_key, count(DISTINCT team.emp_key) AS team_size,
""" + ", ".join(f"count(*) FILTER (WHERE sentiment = '{s}') AS {s}_count" for s in ("positive", "neutral", "negative")) \
    + """ FROM team JOIN employees m ON team.manager = m.emp_key LEFT JOIN es ON team.emp_key = es.emp_key
 GROUP BY team.manager"""
