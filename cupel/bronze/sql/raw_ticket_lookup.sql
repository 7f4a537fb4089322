-- Every landed version of ticket 1.
-- uses: bronze_tickets
SELECT _airbyte_ab_id, _airbyte_emitted_at, ticket_id, subject, status, created_at
FROM bronze_tickets
WHERE regexp_full_match(ticket_id, '\s*\+?0*1\s*')
