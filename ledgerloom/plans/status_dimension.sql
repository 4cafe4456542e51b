-- Posted document statuses of the status reference list.
SELECT ad_ref_list_id, value, name AS label,
       CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM ad_ref_list WHERE ad_reference_id = 131 AND value IN ('CO', 'CL', 'RE', 'VO')
