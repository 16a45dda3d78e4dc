"""Parameters for the standard reports."""

from __future__ import annotations

from datetime import date, datetime

from caseflow.operators.filters import Scope
from caseflow.operators.logs import LogSearch

# As-of timestamp for the reports, and the latest extract date as of that time.
NOW = datetime(2025, 6, 30, 12)
LATEST_EXTRACT = datetime(2025, 6, 30)

# Balances for periods ending after this date are considered recent.
BALANCE_CUTOFF = date(2024, 3, 31)

# The application's typical request scope and the orgs it reports on.
SCOPE = Scope(org="CF", elevel=2, level_value=21, days=730)
REPORTING_ORGS = ("CF", "CP", "AD", "SI")

# Catalog table name for the materialized view.
VIEW_NAME = "activity_view"

# Request scopes compared before a cutover. They cover four orgs, four levels and an empty result.
CUTOVER_SCOPES = {
    1: Scope("CF", 2, 21, 730),
    2: Scope("CF", 0, 0, 90),
    3: Scope("CP", 2, 22, 365),
    4: Scope("CP", 4, 2613, 730),
    5: Scope("AD", 0, 0, 30),
    6: Scope("SI", 6, 261337, 730),
    7: Scope("AD", 2, 19, 0),
}

# Module status (a digit) and codes that define the cohort whose history is dumped for inspection.
COHORT_STATUS = "0"
COHORT_CODES = (26133700, 26133799)

# Search criteria for the daily loader's log events.
DAILY_LOADER = LogSearch(
    origin={
        "index_name": "kube_test",
        "cluster_name": "north",
        "namespace": "cases",
        "container_name": "loader",
    },
    pod_prefix="loader-daily",
    term="dailyLogger",
)

# Sentinel values for a null prediction class and cycle in replica comparisons.
REPLICA_SENTINELS = {"predcd": "X", "pred_updt_cyc": -1}
