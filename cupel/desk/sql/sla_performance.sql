-- SLA counts per period and slice. A ticket is listed once for each row that it belongs to.
-- uses: judged_tickets
WITH in_slices AS (
    SELECT *, NULL::BIGINT AS slice_group, NULL::VARCHAR AS slice_category FROM judged_tickets
    UNION ALL
    SELECT *, group_id, NULL FROM judged_tickets WHERE group_id IS NOT NULL
    UNION ALL
    SELECT *, NULL, category FROM judged_tickets WHERE category IS NOT NULL
),
in_periods AS (SELECT *, unnest(['week', 'month']) AS unit FROM in_slices WHERE is_finished)
SELECT
    date_trunc(unit, created_at)::DATE AS period_start,
    unit || 'ly' AS period_type,
    slice_group AS group_id,
    slice_category AS category,
    count(*) AS total_tickets,
    count(*) FILTER (is_met) AS resolution_sla_met,
    count(*) FILTER (NOT is_met) AS resolution_sla_breached,
    round(1000 * resolution_sla_met / total_tickets) / 10 AS resolution_sla_pct,
    count(*) FILTER (NOT is_response_late) AS first_response_sla_met,
    count(*) FILTER (is_response_late) AS first_response_sla_breached,
    round(1000 * first_response_sla_met / total_tickets) / 10 AS first_response_sla_pct,
    TIMESTAMP '2025-06-30 07:00:00' AS _gold_built_at
FROM in_periods
GROUP BY period_start, period_type, slice_group, slice_category
