-- Brand (1000015), then origin (1000001) of every order line, joined by a comma and a blank.
SELECT l.c_orderline_id,
       string_agg(a.ai_value, ', ' ORDER BY a.at_value = '1000001', a.ai_value) AS attributes
FROM (SELECT unnest(lines) AS l FROM c_order), unnest(l.attributes) AS u(a)
WHERE a.at_value IN ('1000015', '1000001') AND a.ai_value IS NOT NULL
GROUP BY ALL
