-- Packaging of warehouse records consolidated per partner and promised day.
WITH p AS (
    SELECT DISTINCT c_bpartner_id, CAST(datepromised AS DATE) AS day, productvalue, productname, ean, pricelist,
           priceactual, qtyenteredtu, qtyordered, uomsymbol
    FROM checkup_line WHERE reportdocumenttype = 'WH' AND linetype = 'P'
),
grp AS (
    SELECT c_bpartner_id, day, productvalue, pricelist, priceactual, uomsymbol, sum(qtyordered) AS qtyordered, sum(qtyenteredtu) AS qtyenteredtu,
           max(productname) AS productname
    FROM p GROUP BY c_bpartner_id, day, productvalue, pricelist, priceactual, uomsymbol
),
named AS (
    SELECT grp.*, (SELECT max(x.ean) FROM p x WHERE x.c_bpartner_id = grp.c_bpartner_id AND x.day = grp.day AND x.productvalue IS NOT DISTINCT FROM grp.productvalue AND x.pricelist IS NOT DISTINCT FROM grp.pricelist AND x.priceactual IS NOT DISTINCT FROM grp.priceactual AND x.uomsymbol IS NOT DISTINCT FROM grp.uomsymbol AND x.productname = grp.productname) AS ean FROM grp
)
SELECT c_bpartner_id, day,
       CAST(10 * row_number() OVER (PARTITION BY c_bpartner_id, day ORDER BY productname NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, productvalue NULLS LAST) AS INTEGER) AS position,
       productvalue, productname, ean, uomsymbol, pricelist, priceactual, qtyordered, qtyenteredtu
FROM named
