SELECT
    ticket_id,
    update_id AS last_update_id,
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    op = 'delete' AS is_deleted,
    status, priority, agent_id,
    count(DISTINCT update_id) OVER (PARTITION BY ticket_id) AS versions,
    bool_or(is_escalated IS TRUE) OVER (PARTITION BY ticket_id) AS ever_escalated
FROM ticket_updates u
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY u.updated_at DESC, update_id DESC) = 1
