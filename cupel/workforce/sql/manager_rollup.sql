-- Sums over all pairs of a manager and a report at any depth.
-- uses: manager_chains, staff_golden_record, role_holders
WITH own AS (
    SELECT
        ms_graph_id AS person,
        is_active,
        count(*) FILTER (is_unfinished AND user_role = 'requester') AS requested,
        count(*) FILTER (is_unfinished AND user_role = 'agent') AS assigned
    FROM staff_golden_record
    LEFT JOIN role_holders USING (ms_graph_id)
    GROUP BY ALL
)
SELECT
    above AS ms_graph_id,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(*) AS total_reports,
    count(*) FILTER (is_active) AS active_reports,
    sum(requested)::BIGINT AS open_tickets_requested,
    sum(assigned)::BIGINT AS open_tickets_assigned
FROM manager_chains
JOIN own USING (person)
WHERE person <> above
GROUP BY above
