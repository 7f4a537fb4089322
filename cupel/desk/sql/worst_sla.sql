-- The five groups and five categories with the lowest compliance, from their monthly rows.
-- uses: sla_performance
WITH slices AS (
    SELECT
        if(group_id IS NULL, 'category', 'group') AS slice_type,
        coalesce(group_id::VARCHAR, category) AS slice_value,
        sum(total_tickets)::BIGINT AS total_tickets,
        sum(resolution_sla_met)::BIGINT AS resolution_sla_met,
        round(1000 * sum(resolution_sla_met) / sum(total_tickets)) / 10 AS resolution_sla_pct
    FROM sla_performance
    WHERE period_type = 'monthly' AND slice_value IS NOT NULL
    GROUP BY slice_type, slice_value
)
SELECT *, row_number() OVER (
    PARTITION BY slice_type ORDER BY resolution_sla_pct, total_tickets DESC, slice_value
)::INTEGER AS row_no
FROM slices
QUALIFY row_no <= 5
