-- Measures per posted document status, keyed by the enriched status key.
-- uses: facts
SELECT r.ad_ref_list_id, r.value, r.name AS label, sum(f.amtacctcr) AS credit, sum(f.amtacctdr) AS debit,
       sum(f.amtacctcr) - sum(f.amtacctdr) AS balance
FROM facts f
JOIN ad_ref_list r ON r.ad_ref_list_id = f.status_key
    AND r.ad_reference_id = 131 AND r.value IN ('CO', 'CL', 'RE', 'VO')
GROUP BY r.ad_ref_list_id, r.value, r.name
