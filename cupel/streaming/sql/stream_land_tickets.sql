-- Landing the stream gives every fetched ticket once.
-- uses: fetched_tickets
SELECT * FROM fetched_tickets
