-- Partner-day goods consolidated over runs of consecutive equal keys in print order.
WITH g AS (
    SELECT *, CAST(datepromised AS DATE) AS day FROM checkup_line
    WHERE reportdocumenttype = 'WH' AND linetype = 'G'
),
o AS (
    SELECT *, row_number() OVER w AS seq,
           CASE WHEN row_number() OVER w > 1 AND lag(productvalue) OVER w IS NOT DISTINCT FROM productvalue AND lag(attributes) OVER w IS NOT DISTINCT FROM attributes AND lag(pricelist) OVER w IS NOT DISTINCT FROM pricelist AND lag(priceactual) OVER w IS NOT DISTINCT FROM priceactual AND lag(uomsymbol) OVER w IS NOT DISTINCT FROM uomsymbol AND lag(capacity) OVER w IS NOT DISTINCT FROM capacity AND lag(container) OVER w IS NOT DISTINCT FROM container THEN 0 ELSE 1 END AS start
    FROM g
    WINDOW w AS (PARTITION BY c_bpartner_id, day ORDER BY productname NULLS LAST, attributes NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, container NULLS LAST, capacity NULLS LAST, productvalue NULLS LAST, qtyentered NULLS LAST, c_orderline_id NULLS LAST)
),
r AS (
    SELECT *, sum(start) OVER (PARTITION BY c_bpartner_id, day ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
    FROM o
),
l AS (
    SELECT *, max(seq) OVER (PARTITION BY c_bpartner_id, day, run) AS last_seq FROM r
)
SELECT c_bpartner_id, day, CAST(10 * run AS INTEGER) AS position,
       any_value(productvalue) AS productvalue,
       max(productname) FILTER (WHERE seq = last_seq) AS productname,
       max(ean) FILTER (WHERE seq = last_seq) AS ean,
       any_value(attributes) AS attributes, any_value(uomsymbol) AS uomsymbol, any_value(pricelist) AS pricelist,
       any_value(priceactual) AS priceactual, any_value(capacity) AS capacity, any_value(container) AS container,
       sum(qtyentered) AS qtyentered, sum(qtyenteredtu) AS qtyenteredtu
FROM l GROUP BY c_bpartner_id, day, run
