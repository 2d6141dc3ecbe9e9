"""Default run parameters of the packaged jobs.

Operators never read the clock: a run's window and dates are arguments. The
packaged jobs default to the full audit span of the access log (September to
December 2026) and to its last day as the alert date.
"""

AUDIT_START = "2026-09-01"
AUDIT_END = "2026-12-31"
AS_OF = "2026-12-31"
ALERT_DAYS = 1
REPORT_ROOT = "/reports/consultas"
REPORT_TITLE = "Consultas de CPF de executivos "
MIGRATION_MONTH = ("2026-12-01", "2026-12-31")
