SELECT * FROM (
    SELECT entity, entity_id,
           unnest(['discount', 'expected_total', 'paid_total', 'paid_vs_expected', 'negative_principal']) AS rule,
           unnest([amount, expected_total, paid_total, paid_total, paid_total - paid_interest - paid_fine]) AS actual,
           unnest([amount_without_discounts - temporary_discount_amount, amount + expected_interest + expected_fine,
                   amount + paid_interest + paid_fine, if(entity = 'billing', expected_total, NULL),
                   if(entity IN ('boleto', 'pix'), 0, NULL)]) AS expected
    FROM finance_records
)
WHERE if(rule = 'negative_principal', actual < expected, actual <> expected)
