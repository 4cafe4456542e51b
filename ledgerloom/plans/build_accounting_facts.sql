-- The published columns of the enriched fact table.
-- uses: facts
SELECT * FROM facts
