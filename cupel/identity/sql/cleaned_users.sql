-- Every raw directory row in the golden record's terms; a greater recency is a later version.
SELECT
    trim(id, ' ') AS ms_graph_id,
    regexp_replace(
        md5('staff:' || ms_graph_id), '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-3\3-8\4-\5'
    ) AS staff_id,
    nullif(trim(employeeId, ' '), '') AS erp_employee_id,
    lower(trim(if(trim(mail, ' ') <> '', mail, userPrincipalName), ' ')) AS email,
    nullif(trim(givenName, ' '), '') AS first_name,
    nullif(trim(surname, ' '), '') AS last_name,
    nullif(trim(displayName, ' '), '') AS display_name,
    nullif(trim(jobTitle, ' '), '') AS job_title,
    nullif(trim(department, ' '), '') AS department,
    nullif(trim(try_cast(manager AS JSON) ->> '$.id', ' '), '') AS manager_id,
    trim(if(trim(mobilePhone, ' ') <> '', mobilePhone, businessPhones[1]), ' ') AS phone,
    coalesce(accountEnabled, true) AS is_active,
    _airbyte_extracted_at AS _source_updated_at,
    userPrincipalName AS user_principal_name,
    CASE
        WHEN userPrincipalName IS NULL THEN 'no_login'
        WHEN contains(userPrincipalName, '#EXT#') THEN 'external'
        WHEN userType = 'Guest' THEN 'guest'
    END AS exclusion,
    row_number() OVER (ORDER BY _airbyte_extracted_at, _airbyte_raw_id) AS recency
FROM raw_users
