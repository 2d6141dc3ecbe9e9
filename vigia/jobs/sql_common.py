"""SQL fragments shared by the expected-result statements the tests compare jobs with.

They are written for DuckDB over the raw tables registered as views under
their own names, and state the expected result independently of Spark.
"""

from vigia.jobs.params import AUDIT_END, AUDIT_START

# Strict dd/MM/yyyy event date of the log's date text.
EVENT_DATE_SQL = (
    "CASE WHEN length(date_text) = 10 AND regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN try_strptime(date_text, '%d/%m/%Y')::DATE END"
)

LOOKUP_KEY_SQL = (
    "coalesce(actor, '') || coalesce(actor_name, '') || coalesce(subject_name, '') "
    "|| coalesce(subject_id, '') || coalesce(date_text, '')"
)

LOG_COLS_SQL = (
    "seq, actor, actor_name, subject_name, subject_id, date_text, time_text, note, file, "
    "loaded_at, loaded_by, active"
)

# Every log row with its event date and key, date text still with '/'.
PARSED_LOG_CTE = f"""parsed AS (
  SELECT CAST(seq AS BIGINT) AS seq, actor, actor_name, subject_name, subject_id, date_text,
         time_text, note, file, loaded_at, loaded_by, CAST(active AS INTEGER) AS active,
         {EVENT_DATE_SQL} AS event_date, {LOOKUP_KEY_SQL} AS lookup_key
  FROM lookup_log)"""


def conformed_cte(start: str = AUDIT_START, end: str = AUDIT_END, name: str = "conformed") -> str:
    """CTE of conformed log rows in an inclusive window."""
    return f"""{name} AS (
  SELECT seq, actor, actor_name, subject_name, subject_id, replace(date_text, '/', '-') AS date_text,
         time_text, note, file, loaded_at, loaded_by, active, event_date, lookup_key
  FROM parsed WHERE event_date BETWEEN DATE '{start}' AND DATE '{end}')"""


WATCHLIST_CTE = """watchlist AS (
  SELECT nome AS employee_name, cargo AS title, cpf AS tax_id, status_fa AS status,
         status_igi AS access_status, empresa AS company,
         regexp_replace(replace(replace(cpf, '.', ''), '-', ''), '^0+', '') AS tax_id_norm
  FROM staff_roster
  WHERE starts_with(upper(coalesce(cargo, '')), 'DIR') OR starts_with(upper(coalesce(cargo, '')), 'MEMBRO')
     OR starts_with(upper(coalesce(cargo, '')), 'PRES'))"""

GOLD_COLS_SQL = (
    "c.event_date, c.seq, c.actor, c.actor_name, c.subject_name, c.subject_id, c.date_text, "
    "c.time_text, c.note, c.file, c.loaded_at, c.loaded_by, c.active, c.lookup_key"
)

QUALIFYING_SQL = "w.access_status IS NOT NULL AND w.access_status <> 'DESLIGADO COMPLETAMENTE'"
