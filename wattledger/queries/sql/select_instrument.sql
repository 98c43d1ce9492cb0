SELECT e.source AS billing_node, kind AS instrument_type, instrument_node, status, payment_date, paid_total,
       coalesce(paid_interest, 0) + coalesce(paid_fine, 0) AS penalties, paid_total - penalties AS net_paid,
       count(*) OVER billing AS candidates, @count(lower(status) = 'paid') OVER billing AS paid_candidates
FROM load_edges e
JOIN instrument_nodes i ON target = instrument_node AND starts_with(target, kind || '#')
WHERE starts_with(e.source, 'billing#')
WINDOW billing AS (PARTITION BY e.source)
QUALIFY row_number() OVER (
    billing ORDER BY (lower(status) = 'paid') IS TRUE DESC, payment_date DESC, i.create_at DESC, i._ingested_at DESC,
                     kind, instrument_node, bank_slip_id, pix_id
) = 1
