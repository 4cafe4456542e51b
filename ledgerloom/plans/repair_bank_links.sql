-- Bank facts with a line reference: payment and partner from the reference, else the line, else 100.
-- uses: facts
, refs AS (
    SELECT r.ref_id, arg_min(r.p, r.line_id) AS p, arg_min(r.bp, r.line_id) AS bp
    FROM (
        SELECT c_bankstatementline_id AS line_id,
               unnest(refs).c_bankstatementline_ref_id AS ref_id,
               unnest(refs).c_payment_id AS p,
               unnest(refs).c_bpartner_id AS bp
        FROM c_bankstatementline
    ) r
    WHERE r.ref_id IS NOT NULL
    GROUP BY r.ref_id
),
t AS (
    SELECT f.fact_acct_id, f.c_payment_id, f.c_bpartner_id,
           coalesce(rf.p, l.c_payment_id, 100) AS tp, coalesce(rf.bp, l.c_bpartner_id, 100) AS tbp
    FROM facts f
    JOIN c_bankstatementline l ON l.c_bankstatementline_id = f.c_bankstatementline_id
    LEFT JOIN refs rf ON rf.ref_id = f.c_bankstatementline_ref_id
    WHERE f.ad_table_id = 540392 AND f.c_bankstatementline_ref_id IS NOT NULL
)
SELECT fact_acct_id, tp AS c_payment_id, tbp AS c_bpartner_id FROM t
WHERE (c_payment_id IS NOT NULL AND c_payment_id <> tp) OR (c_bpartner_id IS NOT NULL AND c_bpartner_id <> tbp)
