-- The golden record with full names and the manager's name and email.
-- uses: staff_golden_record
SELECT
    s.ms_graph_id, s.staff_id, s.erp_employee_id, s.email,
    s.first_name, s.last_name, s.display_name,
    s.first_name || ' ' || s.last_name AS full_name,
    s.job_title, s.department, s.manager_staff_id,
    boss.display_name AS manager_display_name,
    boss.email AS manager_email,
    s.phone, s.is_active, s._loaded_at, s._updated_at
FROM staff_golden_record AS s
LEFT JOIN staff_golden_record AS boss ON boss.staff_id = s.manager_staff_id
