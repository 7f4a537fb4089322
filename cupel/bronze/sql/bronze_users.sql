-- Raw directory users under snake_case names.
SELECT
    _airbyte_raw_id, _airbyte_extracted_at, _airbyte_meta,
    user_id: id, given_name: givenName, surname, display_name: displayName,
    mail, user_principal_name: userPrincipalName, mail_nickname: mailNickname,
    job_title: jobTitle, department, company_name: companyName, employee_id: employeeId,
    office_location: officeLocation, mobile_phone: mobilePhone, business_phones: businessPhones,
    street_address: streetAddress, city, state, postal_code: postalCode, country,
    user_type: userType, account_enabled: accountEnabled, manager,
    created_date_time: createdDateTime, last_password_change: lastPasswordChangeDateTime,
    preferred_language: preferredLanguage, identities
FROM raw_users
