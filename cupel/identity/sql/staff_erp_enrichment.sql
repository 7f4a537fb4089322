-- The golden record with the fields of each person's latest ERP line.
-- uses: staff_golden_record
WITH lines AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE hire_date), ' '), ''), hire_date FROM erp_employees
)
SELECT
    s.ms_graph_id,
    s.email,
    coalesce(erp.erp_employee_id, s.erp_employee_id) AS erp_employee_id,
    coalesce(erp.job_title, s.job_title) AS job_title,
    coalesce(erp.department, s.department) AS department,
    coalesce(s.phone, erp.phone) AS phone,
    erp.hire_date,
    erp.email IS NOT NULL AS has_erp_match
FROM staff_golden_record AS s
LEFT JOIN lines AS erp ON lower(erp.email) = s.email
QUALIFY row_number() OVER (
    PARTITION BY s.ms_graph_id
    ORDER BY erp.hire_date DESC, erp.erp_employee_id DESC, erp.job_title DESC,
        erp.department DESC, erp.phone DESC
) = 1
