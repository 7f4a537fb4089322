-- The overall SLA rows of the latest twelve months and ten weeks.
-- uses: sla_performance
SELECT period_type, period_start, total_tickets, resolution_sla_pct, first_response_sla_pct
FROM sla_performance
WHERE coalesce(group_id::VARCHAR, category) IS NULL AND period_start <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY period_type ORDER BY period_start DESC)
    <= if(period_type = 'monthly', 12, 10)
