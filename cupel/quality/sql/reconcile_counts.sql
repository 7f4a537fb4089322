-- Six pairs of counts that should agree.
-- uses: ticket_summary, daily_metrics, sla_performance, staff_exclusions, staff_xref
SELECT *, actual_count - expected_count AS difference, actual_count = expected_count AS is_match
FROM (
    SELECT
        'bronze_to_silver' AS check_name,
        (SELECT count(DISTINCT ticket_id) FROM bronze_tickets) AS expected_count,
        (SELECT count(*) FROM silver_tickets) AS actual_count
    UNION ALL
    SELECT 'silver_to_summary', (SELECT count(*) FROM silver_tickets), count(*) FROM ticket_summary
    UNION ALL
    SELECT
        'silver_to_daily',
        (SELECT count(*) FROM silver_tickets),
        coalesce(sum(tickets_created), 0)::BIGINT
    FROM daily_metrics
    UNION ALL
    SELECT
        'silver_to_sla',
        (SELECT count(*) FROM silver_tickets WHERE status_code IN (4, 5)),
        coalesce(sum(total_tickets), 0)::BIGINT
    FROM sla_performance
    WHERE period_type = 'monthly' AND coalesce(group_id::VARCHAR, category) IS NULL
    UNION ALL
    SELECT
        'users_to_staff',
        (SELECT count(DISTINCT trim(id, ' ')) FROM raw_users),
        (SELECT count(*) FROM staff_golden_record) + (SELECT count(*) FROM staff_exclusions)
    UNION ALL
    SELECT 'staff_to_xref', (SELECT count(*) FROM staff_incremental_merge), count(*) FROM staff_xref
)
