SELECT source AS billing_node, target AS charge_node, slips, pixs, greatest(slips, 1) + greatest(pixs, 1) AS legacy_rows
FROM load_edges JOIN source_degrees USING (source)
WHERE starts_with(source, 'billing#') AND starts_with(target, 'charge#')
