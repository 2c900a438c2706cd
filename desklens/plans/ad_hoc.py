"""Run ad hoc SQL queries against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from desklens.plans.build import publish_staging_view
from desklens.sources.schemas import RAW_TABLES
from desklens.sources.warehouse import Warehouse

# Current ticket and comment counts by team and status. The placeholders are schema names.
CURRENT_WORKLOAD_SQL = """
WITH teams AS (
    SELECT agent_id, max_by(h.team, struct(h.effective_from, h.history_id)) AS assigned_team
    FROM {staging}.stg_agent_team_history h JOIN {staging}.stg_agents USING (agent_id)
    WHERE h.is_current
    GROUP BY agent_id
),
threads AS (
    SELECT ticket_id, count(*) AS comments, max(created_at) AS last_comment_at
    FROM {live}.comments
    GROUP BY ticket_id
),
by_agent AS (
    SELECT
        if(s.ticket_id IS NULL, f.agent_id, s.agent_id) AS agent_id,
        if(s.ticket_id IS NULL, f.status, s.status) AS status,
        count(*) AS tickets,
        count(s.ticket_id) AS changed_tickets,
        sum(t.comments) AS comments,
        max(t.last_comment_at) AS last_comment_at
    FROM {marts}.fct_tickets f
    FULL JOIN {live}.ticket_state s ON s.ticket_id = f.ticket_id
    LEFT JOIN threads t ON t.ticket_id = coalesce(s.ticket_id, f.ticket_id)
    WHERE s.is_deleted IS NOT TRUE
    GROUP BY ALL
)
SELECT
    assigned_team,
    status,
    sum(tickets) AS tickets,
    sum(changed_tickets) AS changed_tickets,
    coalesce(sum(comments), 0) AS comments,
    max(last_comment_at) AS last_comment_at
FROM by_agent LEFT JOIN teams USING (agent_id)
GROUP BY assigned_team, status
"""


def run_query(statement: str, warehouse: Warehouse) -> DataFrame:
    """Register all warehouse tables and staging views in the catalog, then run a SQL statement.

    Live tables include all batches committed at the time of the call.
    """
    for (layer, table), catalog_name in warehouse.attach_all().items():
        if layer == "raw" and table in RAW_TABLES:
            publish_staging_view(table, catalog_name, warehouse)
    return warehouse.spark.sql(statement)
