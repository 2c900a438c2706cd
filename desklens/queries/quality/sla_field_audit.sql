-- uses: ticket_durations stg_tickets
WITH compared AS (
    SELECT
        ticket_id,
        d.sla_target_hours AS expected_target_hours,
        d.first_response_hours AS expected_response_hours,
        d.resolution_hours AS expected_resolution_hours,
        d.sla_breached AS expected_breached,
        if(isnan(raw.sla_target_hours), NULL, raw.sla_target_hours)
            IS DISTINCT FROM d.sla_target_hours AS target_differs,
        (s.first_response_hours IS NULL) <> (d.first_response_hours IS NULL)
            OR (abs(s.first_response_hours - d.first_response_hours) > 0.015) IS TRUE
            AS response_differs,
        (s.resolution_hours IS NULL) <> (d.resolution_hours IS NULL)
            OR (abs(s.resolution_hours - d.resolution_hours) > 0.015) IS TRUE
            AS resolution_differs,
        s.sla_breached IS DISTINCT FROM d.sla_breached AS breach_differs
    FROM ticket_durations d JOIN stg_tickets s USING (ticket_id) JOIN tickets raw USING (ticket_id)
)
FROM compared WHERE target_differs OR response_differs OR resolution_differs OR breach_differs
