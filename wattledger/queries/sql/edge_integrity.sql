WITH e AS (SELECT source, target, regexp_extract(target, '^(charge|boleto|pix)#', 1) AS kind FROM load_edges),
     n AS (SELECT entity, source AS node, billing_id FROM finance_records)
SELECT 'bad_source_prefix' AS problem, source, target FROM e WHERE NOT starts_with(source, 'billing#')
UNION SELECT 'bad_target_prefix', source, target FROM e WHERE kind = ''
UNION SELECT 'missing_source', source, target FROM e ANTI JOIN n ON node = source AND entity = 'billing'
UNION SELECT 'missing_target', source, target FROM e ANTI JOIN n ON node = target AND entity = kind WHERE kind <> ''
UNION SELECT 'contradicts_key', source, target FROM e JOIN n ON node = target AND entity = kind
      WHERE source <> 'billing#' || billing_id
UNION SELECT 'billing_without_edge', node, NULL FROM n ANTI JOIN e ON node = source WHERE entity = 'billing'
UNION SELECT entity || '_without_edge', NULL, node FROM n ANTI JOIN e ON node = target WHERE entity <> 'billing'
