-- Each ticket with its age and flags. Rounding whole tenths keeps halves exact.
-- uses: judged_tickets
SELECT
    ticket_id, subject, status_label, priority_label, source_label, ticket_type, category,
    sub_category, requester_id, responder_id, group_id, department_id, is_escalated, created_at,
    created_date: created_at::DATE,
    updated_at, due_by, first_response_due_by,
    hours_since_created: round((epoch_us(run_time) - epoch_us(created_at)) / 360e6)::BIGINT / 10,
    is_open,
    is_resolution_sla_breached: is_overdue,
    is_first_response_sla_breached: is_response_late,
    _gold_built_at: run_time
FROM judged_tickets
