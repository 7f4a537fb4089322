-- The stream ends with the golden record of a full load.
-- uses: staff_golden_record
SELECT * EXCLUDE (_loaded_at, _updated_at) FROM staff_golden_record
