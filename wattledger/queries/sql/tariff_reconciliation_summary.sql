SELECT count(*) AS row_count, @count(NOT discount_off) AS discount_passes, @count(NOT official_off) AS official_passes,
       @count(NOT gross_off) AS gross_passes, @count(NOT fee_off) AS fee_passes
FROM tariff_checks
