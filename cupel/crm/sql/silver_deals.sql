-- Each deal with its owner's staff key.
-- uses: latest_deals, xref_all_systems
SELECT
    deal_id, deal_name, amount, stage, close_date,
    owner_staff_id: staff_id,
    owner_ms_graph_id: ms_graph_id,
    _source_updated_at: _airbyte_extracted_at,
    _loaded_at: TIMESTAMP '2025-06-30 07:00:00'
FROM latest_deals
LEFT JOIN xref_all_systems ON source_user_id = hubspot_owner_id AND source_system = 'hubspot'
