-- The twenty extracted fields of every bronze ticket, one row each.
-- uses: bronze_tickets
SELECT column_name, cell
FROM (SELECT COLUMNS('^[a-z]') FROM bronze_tickets)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
