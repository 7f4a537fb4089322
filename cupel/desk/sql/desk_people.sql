-- The staff member behind each mapped service-desk account.
-- uses: xref_all_systems, dim_staff
SELECT source_user_id AS account_id, dim_staff.*
FROM xref_all_systems
JOIN dim_staff USING (staff_id)
WHERE source_system = 'freshservice'
