-- The export reads back as the table itself.
SELECT * FROM raw_users
