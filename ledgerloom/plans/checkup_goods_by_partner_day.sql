-- Goods of warehouse records consolidated per c_bpartner_id, day.
WITH g AS (
    SELECT *, CAST(datepromised AS DATE) AS day FROM checkup_line
    WHERE reportdocumenttype = 'WH' AND linetype = 'G'
),
grp AS (
    SELECT c_bpartner_id, day, productvalue, attributes, pricelist, priceactual, uomsymbol, capacity, container, sum(qtyentered) AS qtyentered, sum(qtyenteredtu) AS qtyenteredtu,
           max(productname) AS productname
    FROM g GROUP BY c_bpartner_id, day, productvalue, attributes, pricelist, priceactual, uomsymbol, capacity, container
),
named AS (
    SELECT grp.*, (SELECT max(x.ean) FROM g x WHERE x.c_bpartner_id = grp.c_bpartner_id AND x.day = grp.day AND x.productvalue IS NOT DISTINCT FROM grp.productvalue AND x.attributes IS NOT DISTINCT FROM grp.attributes AND x.pricelist IS NOT DISTINCT FROM grp.pricelist AND x.priceactual IS NOT DISTINCT FROM grp.priceactual AND x.uomsymbol IS NOT DISTINCT FROM grp.uomsymbol AND x.capacity IS NOT DISTINCT FROM grp.capacity AND x.container IS NOT DISTINCT FROM grp.container AND x.productname = grp.productname) AS ean FROM grp
)
SELECT c_bpartner_id, day,
       CAST(10 * row_number() OVER (PARTITION BY c_bpartner_id, day ORDER BY productname NULLS LAST, attributes NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, container NULLS LAST, capacity NULLS LAST, productvalue NULLS LAST) AS INTEGER) AS position,
       productvalue, productname, ean, attributes, uomsymbol, pricelist, priceactual, capacity, container,
       qtyentered, qtyenteredtu
FROM named
