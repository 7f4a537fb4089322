-- The ten overdue tickets with the earliest deadlines.
-- uses: ticket_summary
SELECT
    ticket_id, subject, status_label, priority_label, created_date, due_by, hours_since_created,
    row_number() OVER (ORDER BY due_by, ticket_id)::INTEGER AS row_no
FROM ticket_summary
WHERE is_resolution_sla_breached
QUALIFY row_no <= 10
