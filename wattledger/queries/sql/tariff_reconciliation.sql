SELECT installation, accrual_month, CAST(CAST(COLUMNS('expected_.*') AS VARCHAR) AS DOUBLE) AS "\0",
       coalesce(COLUMNS('.*_off$'), false) AS "\0"
FROM tariff_checks WHERE official_off OR gross_off
